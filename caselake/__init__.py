"""A PySpark data lake for disease case records, with raw, trusted and refined zones."""

__version__ = "0.1.0"
