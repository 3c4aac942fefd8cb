"""Profile, clean and forecast the daily sales of a store chain on Apache Spark."""

__version__ = "0.1.0"
