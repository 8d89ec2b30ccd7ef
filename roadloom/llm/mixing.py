"""Mix sources according to target weights, with exact token budgets.

Each document gets a pseudorandom hash key. A source is repeated for as many full epochs as its budget allows,
then read in key order until the budget is exhausted. The cutoff is found with prefix sums, first across key
ranges and then within the range containing it, so no task processes a whole source and no text is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.llm.frames import (
    shuffle_partitions,
    unique_column_name,
    text_or_empty,
    flatten_struct,
)
from roadloom.operators.joins import join_lookup
from roadloom.operators.numbering import with_global_row_number
from roadloom.sources.storage import materialize

_RANGES_PER_PARTITION = 4
_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, splitting on ASCII whitespace. Null text has 0 words."""
    return F.regexp_count(text_or_empty(text), F.lit(f"{_WORD}+")).cast("bigint")


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    cycle_index = (F.col("rank") - 1) % len(cycle)
    ranked = with_global_row_number(sources, "rank", ["is_null", "source"])
    return ranked.select(
        "source", F.get(F.lit(list(cycle)), cycle_index.cast("int")).alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add `source_size`, the source's token `target`, and `taken`, the tokens sampled from the row over all epochs.

    The budget is `budget_fraction` of the total `size`, split across sources by `weights` (`source`, `weight`).
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed. Each source
    contributes its target, rounded to whole tokens.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null or negative sizes count as 0. Rows with the same source, id and size
    get equal allocations, rounded down at the cutoff. The result is deterministic for a given `seed`,
    regardless of partitioning.
    """
    source_key = _source_join_key(source)
    tokens = F.greatest(F.col(size).cast("bigint"), F.lit(0))
    sort_key = F.struct(
        F.xxhash64(id_column, tokens, F.lit(seed)).alias("key"), tokens.alias("size")
    )
    range_bits = (
        shuffle_partitions(docs.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    key_range = F.shiftright(sort_key["key"], 64 - range_bits)
    doc_keys = materialize(
        docs.select(
            source_key.alias("group"), key_range.alias("range"), sort_key.alias("place")
        ),
        "mix-keys",
    )

    ranges = doc_keys.groupBy("group", "range").agg(F.sum("place.size").alias("tokens"))
    ranges = materialize(
        ranges.withColumn("before", _tokens_before("range")), "mix-ranges"
    )
    sources = ranges.groupBy("group").agg(F.sum("tokens").alias("source_size"))
    targets = _targets(sources, weights, budget_fraction, max_epochs)
    plans = targets.join(
        _compute_epoch_cutoffs(doc_keys, ranges, targets), "group", "left"
    )

    plan = F.col("plan")
    temp_column = unique_column_name(docs, "outcome")
    partial_tokens = (
        F.when(sort_key < plan["cut"], tokens)
        .when(sort_key == plan["cut"], plan["at_cut"])
        .otherwise(0)
    )
    sampled_tokens = plan["epochs"] * tokens + partial_tokens
    plans = materialize(plans.select("group", F.struct("*").alias("plan")), "mix-plans")
    planned_docs = join_lookup(
        docs.select(F.struct("*").alias("doc"), source_key.alias("group")),
        plans,
        "group",
    )
    allocation = F.struct(
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        sampled_tokens.alias("taken"),
    )
    return flatten_struct(
        planned_docs.select("doc.*", allocation.alias(temp_column)), temp_column
    )


def expand_epochs(
    planned_docs: DataFrame, size: str = "size", text: str = "text"
) -> DataFrame:
    """Expand a mixture plan over `word_count` sizes into one row per sampled document and zero-based `epoch`.

    `taken` becomes each output row's word count. The document at the budget cutoff is truncated to that length.
    """
    num_words = F.col(size)
    sampled_words = F.col("taken")
    epochs = F.explode(
        F.sequence(F.lit(0), F.ceil(sampled_words / num_words).cast("int") - 1)
    )
    truncated_text = F.regexp_substr(
        text, F.format_string(f"^(?:{_BLANK}*+{_WORD}++){{%d}}+", sampled_words)
    )
    return (
        planned_docs.filter(sampled_words > 0)
        .withColumn("epoch", epochs)
        .withColumn(
            "taken", F.least(num_words, sampled_words - F.col("epoch") * num_words)
        )
        .withColumn(
            text,
            F.when(sampled_words < num_words, truncated_text).otherwise(F.col(text)),
        )
    )


def _source_join_key(source: str) -> Column:
    """Wrap the source column in a struct to get a null-safe join key."""
    return F.struct(F.col(source).cast("string").alias("source"))


def _tokens_before(order_by: str) -> Column:
    return F.sum("tokens").over(Window.partitionBy("group").orderBy(order_by)) - F.col(
        "tokens"
    )


def _targets(
    sources: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token `target`, split into full `epochs` and a remainder (`rest`).

    Targets are the weights scaled by a common factor, capped at `max_epochs` times the source size.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key("source").alias("group"))
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(sources.join(source_weights, "group", "left"), "mix-sources")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    max_tokens = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = max_tokens <= weight * scale
        remaining_budget = F.sum("source_size") * budget_fraction - F.sum(
            F.when(is_capped, max_tokens).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return (
        sources.withColumn("target", F.least(weight * scale, max_tokens.cast("double")))
        .withColumns(
            {
                "budget": F.round("target").cast("bigint"),
                "epoch": F.greatest("source_size", F.lit(1)),
            }
        )
        .selectExpr(
            "group",
            "source_size",
            "target",
            "budget DIV epoch AS epochs",
            "budget % epoch AS rest",
        )
    )


def _compute_epoch_cutoffs(
    doc_keys: DataFrame, ranges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the sort key where each source's partial epoch ends (`cut`) and the tokens per row there (`at_cut`)."""
    contains_cutoff = "before <= rest AND rest < before + tokens"
    join_key = F.struct("group", "range").alias("slot")
    cutoff_ranges = (
        ranges.join(targets, "group")
        .filter(contains_cutoff)
        .select(join_key, F.expr("rest - before AS rest"))
    )
    return (
        doc_keys.groupBy("group", "range", "place")
        .agg(F.sum("place.size").alias("tokens"), F.count("*").alias("rows"))
        .select("*", join_key)
        .join(materialize(cutoff_ranges, "mix-cuts"), "slot")
        .withColumn("before", _tokens_before("place"))
        .filter(contains_cutoff)
        .selectExpr("group", "place AS cut", "(rest - before) DIV rows AS at_cut")
    )
