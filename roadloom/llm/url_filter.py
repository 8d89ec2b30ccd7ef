"""Match URLs against allow and block rules with a sort-merge range join, using only built-in functions.

Host keys reverse the domain labels, so every parent domain's key is a prefix of the host's. One prefix join finds
the rule hosts matching each address, and a second finds those hosts' path rules. Rules are never broadcast or
collected per host, so the rule table can be as large as the crawl.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.llm.frames import (
    join_skewed_groups,
    unique_column_name,
    text_or_empty,
    flatten_struct,
)
from roadloom.llm.prefix_join import join_prefixes
from roadloom.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path")

# Separates the host from the path in a join key; it cannot appear in either.
_SEPARATOR = "?"


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule`, and the `verdict`.

    `rules_df` must have `RULE_COLUMNS`. A rule matches its host and all subdomains when its path is a prefix of
    the URL's. The longest combined host and path takes precedence, then the longer host, then block over allow.
    If no rule matches, `rule` is null and the verdict is `default`. Rules with no host, or with a verdict other
    than allow or block, are ignored. A rule with no path matches all paths.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased; the path runs from there
    to `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages_df.select(
        F.struct("*").alias("page"),
        F.struct(_ascii_lower(host).alias("host"), path.alias("path")).alias("address"),
    )
    addresses_df = materialize(parsed_df.groupBy("address").count(), "addresses")
    best_rules_df = _select_best_rules(addresses_df, _normalize_rules(rules_df))
    verdicts_df = materialize(
        addresses_df.join(best_rules_df, "address", "left"), "verdicts"
    )

    temp_col = unique_column_name(pages_df, "judgement")
    result = F.struct(
        "address.host",
        "address.path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
    return flatten_struct(
        join_skewed_groups(parsed_df, verdicts_df, "address").select(
            "page.*", result.alias(temp_col)
        ),
        temp_col,
    )


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    grouped = valid_df.groupBy(
        _ascii_lower(F.col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    return grouped.agg(
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )


def _select_best_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each `address` that matches any rule."""
    # Include the path in the probe key from the first join on, to spread a hot host across range partitions.
    host_probes_df = addresses_df.select(
        _host_path_key("address.host", "address.path").alias("key"),
        F.col("address").alias("probe"),
    )
    domains_df = rules_df.select(
        _host_key("host").alias("key"), F.col("host").alias("entry")
    ).distinct()
    path_probes_df = join_prefixes(host_probes_df, domains_df).select(
        _host_path_key("entry", "probe.path").alias("key"), "probe"
    )

    rule = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    entries_df = rules_df.select(
        _host_path_key("host", "path").alias("key"), ranked_rule.alias("entry")
    )
    matches_df = join_prefixes(materialize(path_probes_df, "probes"), entries_df)
    best_rules_df = matches_df.groupBy(F.col("probe").alias("address")).agg(
        F.max("entry").alias("best")
    )
    return best_rules_df.select("address", "best.rule", "best.verdict")


def _host_key(host_col: str) -> Column:
    """Convert `www.example.com` to `com.example.www.`; the trailing dot stops `com.example` matching `com.examples`."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _host_path_key(host_col: str, path_col: str) -> Column:
    return F.concat(_host_key(host_col), F.lit(_SEPARATOR), path_col)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
