"""A Spark warehouse for yearly data on colleges: loads, quality checks, reports and analyses."""

__version__ = "0.1.0"
