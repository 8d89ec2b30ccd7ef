"""Compare URL classification with a brute-force reference that evaluates every rule."""

import random
import re

from roadloom.llm.url_filter import classify_urls
from tests.llm.corpus import frame, collect_ordered, lower

RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "a.com/no-scheme",
    "://",
    "http://a",
    "HTTP://B.A/X",
    "http://ab.a?x=/x",
    "http://a.a#/x",
    "http://a.a./x",
    "http://.a/x",
    "http://user@b.a:80/x",
    "http://É.a/é/😀",
    "x?y=http://b/x://a/",
    "http://a\n.b/x\ny",
    "http://a/" + "x" * 50_000,
]


def evaluate_url_rules(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_classification_matches_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/", "/xy", "/é"], k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    urls = (
        EDGE_CASE_URLS
        + ["https://{}{}?q=1".format(*generate_host_and_path()) for _ in range(3000)]
        + ["http://b.a/x"] * 1500
    )
    classified_df = classify_urls(
        frame(spark, "pages", enumerate(urls)),
        spark.createDataFrame(rules, RULES_SCHEMA),
    )
    assert collect_ordered(classified_df, "host", "path", "rule", "verdict") == [
        evaluate_url_rules(url, rules) for url in urls
    ]


def test_handles_conflicting_rules_and_null_fields(spark):
    rules = [
        ("allow", "Tied.org", "/"),
        ("block", "tied.org", "/"),
        ("allow", "pathless.org", None),
        ("allow", None, "/"),
        (None, "org", "/"),
    ]
    pages_df = frame(
        spark,
        "pages",
        enumerate(["http://tied.org/", "http://pathless.org", "http://untied.org/"]),
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert collect_ordered(classified_df, "rule", "verdict") == [
        ("tied.org/", "block"),
        ("pathless.org", "allow"),
        (None, "block"),
    ]


def test_allows_all_urls_without_rules(spark):
    classified_df = classify_urls(
        frame(spark, "pages", [(0, "http://a/")]),
        spark.createDataFrame([], RULES_SCHEMA),
    )
    assert collect_ordered(classified_df, "rule", "verdict") == [(None, "allow")]
