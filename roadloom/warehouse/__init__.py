"""The Gold layer: a star schema stored in Parquet or in a relational database."""
