"""Rent-arrears analytics for social landlords, built on Spark."""

__version__ = "0.1.0"
