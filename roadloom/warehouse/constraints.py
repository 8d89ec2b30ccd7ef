"""Schema defaults and integrity constraints, applied in Spark so that one invalid row cannot fail a whole load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.warehouse.model import Field, Table

_INTEGER_BITS = {"smallint": 16, "int": 32}


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns. Missing columns get their defaults; explicit nulls are preserved."""
    input_columns = set(df.columns)
    missing_fields = [
        field
        for field in table.fields
        if field.name not in input_columns and not field.computed
    ]
    df = df.withColumns({field.name: _default_value(field) for field in missing_fields})
    df = df.withColumns(
        {field.name: field.computed() for field in table.fields if field.computed}
    )
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.kind}) AS `{field.name}`"
            for field in table.fields
        )
    )


def with_rule_violations(
    df: DataFrame, table: Table, finite_only: bool = False
) -> DataFrame:
    """Add `broken_rules`: a sorted, comma-separated list of the rules each row violates, empty for valid rows."""
    input_columns = set(df.columns)
    violations: dict[str, list[str]] = {}
    for field in table.fields:
        if field.name in input_columns:
            for violation_type, condition in _violation_conditions(
                field, finite_only
            ).items():
                violations.setdefault(
                    f"{field.subject or field.name}_{violation_type}", []
                ).append(condition)
    rule_exprs = [
        F.expr(f"IF({' OR '.join(conditions)}, '{rule}', NULL)")
        for rule, conditions in sorted(violations.items())
    ]
    return df.withColumn("broken_rules", F.concat_ws(",", *rule_exprs))


def is_valid_row() -> Column:
    """Return whether a row checked by `with_rule_violations` has no violations."""
    return F.col("broken_rules") == ""


def split_by_rules(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows. Rejected rows include `broken_rules`."""
    checked_df = with_rule_violations(df, table)
    return checked_df.filter(is_valid_row()).drop("broken_rules"), checked_df.filter(
        ~is_valid_row()
    )


def has_non_null_key(key_columns: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_columns))


def duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain a null."""
    key_counts = (
        df.filter(has_non_null_key(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter(F.col("row_count") > 1)


def has_duplicate_keys(
    checked_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> bool:
    """Check for duplicate keys across valid and existing rows. Unlike `flag_duplicate_keys`, this shuffles only keys."""
    keys = (
        checked_df.filter(is_valid_row())
        .select(*key_columns)
        .unionByName(existing_df.select(*key_columns))
    )
    return not duplicate_keys(keys, key_columns).isEmpty()


def flag_duplicate_keys(
    checked_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Flag a unique key violation on valid rows that duplicate an existing row or an earlier one in hash order."""
    is_candidate = is_valid_row() & has_non_null_key(key_columns)
    existing_keys = (
        existing_df.filter(has_non_null_key(key_columns))
        .select(*key_columns, F.lit(True).alias("_is_taken"))
        .distinct()
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(F.xxhash64(*checked_df.columns))
        )
        > 1
    )
    violation = F.when(
        F.isnotnull("_is_taken") | is_duplicate, unique_key_rule_name(key_columns)
    ).otherwise("")
    flagged_df = (
        checked_df.filter(is_candidate)
        .join(existing_keys, list(key_columns), "left")
        .withColumn("broken_rules", violation)
    )
    return checked_df.filter(~is_candidate).unionByName(flagged_df.drop("_is_taken"))


def unique_key_rule_name(key_columns: Sequence[str]) -> str:
    """Return the rule name for a unique key constraint."""
    return f"{'_'.join(key_columns)}_repeated"


def find_orphaned_keys(
    df: DataFrame, parent_df: DataFrame, foreign_key: str, *aggregates: Column
) -> DataFrame:
    """Return non-null foreign keys missing from `parent_df`, with their `row_count` and any extra aggregates."""
    key_counts = (
        df.filter(F.isnotnull(foreign_key))
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return key_counts.join(parent_df.select(foreign_key), foreign_key, "left_anti")


def _default_value(field: Field) -> Column:
    return (
        field.default()
        if callable(field.default)
        else F.lit(field.default).cast(field.kind)
    )


def _violation_conditions(field: Field, finite_only: bool) -> dict[str, str]:
    quoted_name = f"`{field.name}`"
    conditions = {}
    if field.required:
        conditions["missing"] = f"{quoted_name} IS NULL"
    if field.width:
        conditions["too_long"] = f"length({quoted_name}) > {field.width}"
    if finite_only and field.kind == "double":
        conditions["not_finite"] = f"abs({quoted_name}) >= double('infinity')"
    if field.allowed:
        conditions["out_of_range"] = (
            f"{quoted_name} NOT IN ({', '.join(map(str, field.allowed))})"
        )
    elif field.kind in _INTEGER_BITS:
        limit = 2 ** (_INTEGER_BITS[field.kind] - 1)
        conditions["overflow"] = f"{quoted_name} NOT BETWEEN {-limit} AND {limit - 1}"
    return conditions
