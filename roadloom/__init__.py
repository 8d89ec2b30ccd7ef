"""Road-traffic analytics on Spark: feeds, a Bronze/Silver lake, a star schema and reports."""

__version__ = "0.1.0"
