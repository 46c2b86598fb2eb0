"""Readers for the service's tables and request logs."""
