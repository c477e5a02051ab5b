"""Rule-driven routing of change data into dimension tables, built on PySpark."""

__version__ = "0.2.0"
