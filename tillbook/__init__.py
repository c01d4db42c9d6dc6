"""Order intake, stock allocation and profit reporting for a shop, built on PySpark."""

__version__ = "0.1.0"
