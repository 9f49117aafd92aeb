"""Amberline: a rule-driven data-quality monitor that runs on Spark.

Rules are rows in a catalog table, each with a SQL query that returns a single number. A run finds
the refreshed tables, evaluates their rules, grades each result Red, Amber or Green, and rolls the
grades up to column and table level, retaining the full history.
"""

__version__ = "0.2.0"
