"""Column profiling for raw and Silver tables.

Wide tables are unpivoted into (column, value) pairs and counted in one pre-aggregated shuffle,
which avoids a separate job or distinct aggregate per column.
"""
