"""Fraud analytics for insurance claims on Apache Spark."""

__version__ = "0.1.0"
