"""A sales data mart and weekly demand forecaster for water depots, built on PySpark."""

__version__ = "0.1.0"
