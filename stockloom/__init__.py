"""A Spark inventory data warehouse for a retail chain with a click-and-collect web shop."""

__version__ = "0.1.0"
