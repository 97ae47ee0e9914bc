"""A star-schema warehouse for marketplace orders, built and queried with PySpark."""

__version__ = "0.1.0"
