"""End-to-end jobs, one module per area of the service."""
