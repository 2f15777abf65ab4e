"""Grouped statistics for Spark, with analyses of rent burden, commuting and transit."""

__version__ = "0.1.0"
