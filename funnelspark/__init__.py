"""Sales funnel and e-commerce data warehouse jobs for PySpark."""

__version__ = "0.1.0"
