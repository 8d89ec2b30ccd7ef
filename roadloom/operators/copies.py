"""Expand rows with a count column into duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = MAX_COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Rows with more than `chunk_size` copies are first split into chunks and repartitioned across the cluster.
    """
    num_copies = F.col(count_col)
    chunks = (
        df.filter(num_copies > chunk_size)
        .withColumn("_before", _explode_range(num_copies, chunk_size))
        .withColumn(
            count_col, F.least(num_copies - F.col("_before"), F.lit(chunk_size))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .drop("_before")
    )
    unchunked = df.filter(num_copies.between(1, chunk_size))
    return (
        unchunked.unionByName(chunks)
        .withColumn(count_col, _explode_range(num_copies, 1))
        .drop(count_col)
    )


def _explode_range(end: Column, step: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), end - 1, F.lit(step).cast("long"))
    )
