"""dinegrid: batch and streaming Spark jobs for a restaurant discovery, ordering and
face check-in service.

Every job takes whole tables (or streams) and answers all requests in them at once:
one HTTP call of the online service is one row of a request table here.
"""

__version__ = "0.1.0"
