"""Load, audit and analyse wiki edit events with Spark."""

__version__ = "0.1.0"
