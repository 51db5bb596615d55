"""Tallyhouse: a business-payments warehouse on Apache Spark.

Each domain package contains DataFrame transformations and a ``jobs`` module whose functions read
an input directory, apply the transformations and write any output that must be persisted.
"""

__version__ = "0.1.0"
