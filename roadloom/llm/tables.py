"""Read the corpus tables, each stored as a `NAME.parquet` file or directory under one data directory.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `pages`: `page_id`, `url`, `html`
- `benchmark`: `item_id`, `text`
- `labels`: `doc_id`, and `quality` and `toxic` as 0 or 1
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all of its stored columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")
