"""Hospital visit analytics on Spark: from raw CSV deliveries to a star schema and its reports."""

__version__ = "0.1.0"
