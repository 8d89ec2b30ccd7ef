"""Skew-aware joins between feed data and lookup tables of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.sources.sizes import fits_broadcast

# Skewed keys are salted into buckets of about 1 / SKEW_BUCKETS of all rows. This also bounds the number of such keys.
SKEW_BUCKETS = 1000

# Salt buckets per key for streams, where key frequencies cannot be counted in advance.
STREAM_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, has_busy_keys: bool = True
) -> DataFrame:
    """Left-join a batch or streaming `df` to a static `lookup` table that has one row per `key`.

    A small table is broadcast. A larger one uses a salted join: rows for skewed keys are replicated, and each
    input partition joins one replica. Pass `has_busy_keys=False` to skip salting if `df` is already aggregated by key.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    if not has_busy_keys:
        return df.join(lookup, key, "left")
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_salts", F.lit(STREAM_SALT_BUCKETS))
            for side in (df, lookup)
        )
    else:
        skewed_keys = F.broadcast(_find_skewed_keys(df, key))
        df, lookup = (
            side.join(skewed_keys, key, "left").fillna({"_salts": 1})
            for side in (df, lookup)
        )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    salted = df.withColumn("_salt", F.spark_partition_id() % F.col("_salts")).drop(
        "_salts"
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def _find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in `_salts`."""
    # The largest rollup count is the grand total, and every skewed key is among the next `SKEW_BUCKETS` rows.
    counts = df.rollup(key).count().orderBy(F.desc("count"))
    top_counts = counts.limit(SKEW_BUCKETS + 1).toArrow()
    total = max(top_counts["count"].to_pylist(), default=1)
    num_salts = (
        F.ceil(F.col("count") * SKEW_BUCKETS / total).cast("int").alias("_salts")
    )
    return (
        df.sparkSession.createDataFrame(top_counts, counts.schema)
        .select(key, num_salts)
        .filter(F.col("_salts") > 1)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
