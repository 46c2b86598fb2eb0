"""Reusable DataFrame operators: joins, rankings and graph iterations."""
