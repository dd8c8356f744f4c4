"""Sales consolidation, reporting and stock planning for a restaurant chain, built on PySpark."""

__version__ = "0.1.0"
