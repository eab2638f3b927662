"""Hotel reservation analytics on Spark.

Checks and loads daily booking exports into an append-only fact table,
quarantines rejected lines with their reasons, halts days with too many
rejects, and reports on the fact with built-in DataFrame operations.
"""

__version__ = "0.1.0"
