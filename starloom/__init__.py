"""Starloom: validated star-schema warehouses, business reports and risk models on Apache Spark."""

__version__ = "0.1.0"
