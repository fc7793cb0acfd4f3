"""Spark jobs that clean a product catalogue and predict late orders and house value bands."""

__version__ = "0.1.0"
