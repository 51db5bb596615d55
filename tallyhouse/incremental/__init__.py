"""Incremental updates of stored models from new deliveries.

Each job finds the keys affected by new rows, recomputes them with the same functions as the full
build, and rewrites only the month partitions that contain them. The result therefore matches a full
rebuild, even with late-arriving or out-of-order data.
"""
