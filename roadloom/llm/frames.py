"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.functions.common import evaluate_once

# The hottest join keys are salted. Any key beyond this limit has less than 1 / `MAX_HOT_KEYS` of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT_BUCKET = 256
MAX_SALT_BUCKETS = 10_000


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row."""
    temp_column = unique_column_name(df, "fields")
    return flatten_struct(
        df.withColumn(temp_column, evaluate_once(struct_expr)), temp_column
    )


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns of the same name."""
    return df.withColumns(
        {
            field: F.col(struct_column)[field]
            for field in df.schema[struct_column].dataType.names
        }
    ).drop(struct_column)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key. Rows with the same ID and text get the same key."""
    return F.struct(
        F.xxhash64(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text"),
    )


def join_annotations(
    docs_df: DataFrame,
    join_key: Column,
    annotations_df: DataFrame,
    output_column: str,
    how: str,
) -> DataFrame:
    """Join narrow annotations (one per `row_key`) onto wide document rows as the struct `output_column`.

    Annotations grow with the corpus, so they are never broadcast. Documents are shuffled once, but not sorted.
    """
    struct_df = annotations_df.select(F.struct("*").alias(output_column)).hint(
        "shuffle_hash"
    )
    return docs_df.join(struct_df, join_key == F.col(output_column)["row_key"], how)


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates, salting hot keys to handle skew.

    `groups_df` has one row per `join_key`, with the group size in `count`. A large group's aggregate
    is replicated across salt buckets, and each input partition joins to one bucket.
    """
    num_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys_df = (
        groups_df.filter(F.col("count") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("count"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    salted_df = df.join(
        F.broadcast(hot_keys_df.select(join_key, num_buckets.alias("_piece"))),
        join_key,
        "left",
    ).withColumn("_piece", F.spark_partition_id() % F.coalesce("_piece", F.lit(1)))
    replicated_df = groups_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_piece"], how).drop("_piece")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by content hash, so the result is deterministic across runs."""
    row_hash = F.xxhash64(*df.columns)
    # Pre-filter so the data that tasks send to the final limit stays proportional to the sample size.
    candidates_df = df.filter(
        F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows * 1.2
    ).distinct()
    return candidates_df.orderBy(row_hash).limit(max_rows)


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, avoiding Python workers. Requires at least one row."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
