"""Ingest, clean, link, audit and publish data about Brazilian financial institutions on Spark."""

__version__ = "0.1.0"
