"""Change data capture, SCD Type 2 history, date dimensions and contact marts on Apache Spark."""

__version__ = "0.1.0"
