"""Martwright: warehouse loads, dimensional models, data tests and reports on Apache Spark."""

__version__ = "0.1.0"
