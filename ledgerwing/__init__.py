"""Retail analytics and flight-duration audits on Apache Spark."""

__version__ = "0.1.0"
