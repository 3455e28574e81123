"""Subscription revenue and usage auditing on Apache Spark."""

__version__ = "0.1.0"
