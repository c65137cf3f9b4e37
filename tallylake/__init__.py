"""A Spark lakehouse for analysing a recurring survey alongside official statistics."""

__version__ = "0.1.0"
