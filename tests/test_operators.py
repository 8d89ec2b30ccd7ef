"""Test the generic operators against brute-force results, using settings that force multi-task execution."""

import itertools
import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadloom.operators import clustering
from roadloom.operators.clustering import cluster_events
from roadloom.operators.components import connected_components
from roadloom.operators.copies import repeat_rows
from roadloom.operators.joins import join_lookup
from roadloom.operators.numbering import (
    with_global_row_number,
    with_group_row_number,
    with_preceding_max,
)
from roadloom.operators.percentiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    with_cumulative_counts,
)
from roadloom.operators.proximity import join_containing_boxes, join_within
from roadloom.operators.runs import find_runs
from roadloom.sources.sizes import fits_broadcast
from roadloom.sources.storage import materialize
from tests.comparison import assert_same_rows
from tests.rows import great_circle_metres, collect_tuples

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_components(nodes, edges):
    """Compute connected components by repeatedly merging node sets."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def collect_components(labelled_nodes):
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def generate_edge_case_positions(rng, count, spread_degrees):
    """Yield random (lat, lon) pairs near the equator, the antimeridian, a high latitude and both poles."""
    for _ in range(count):
        lat, lon, lon_spread = rng.choice(
            [(0, 0, 1), (40, 180, 1), (84, -180, 10), (90, 0, 1e5), (-90, 0, 1e5)]
        )
        lat += rng.uniform(-spread_degrees, spread_degrees)
        lon += rng.uniform(-spread_degrees, spread_degrees) * lon_spread
        yield math.copysign(180, lat) - lat if abs(lat) > 90 else lat, (
            lon + 180
        ) % 360 - 180


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_find_runs_is_independent_of_block_width(spark, block_width):
    rng, rows, expected = random.Random(3), [], []
    for key, repeat_probability in (
        ("flapping", 0.3),
        ("calm", 0.9),
        ("constant", 1.0),
    ):
        position, state, runs = -40, None, []
        for _ in range(150):
            step = rng.choice([1, 1, 1, 2, 3]) if repeat_probability < 1 else 1
            position += step
            state = (
                state if rng.random() < repeat_probability else rng.choice([None, 1, 2])
            )
            rows.append((key, position, state))
            if not runs or runs[-1][0] != state or step > 2:
                runs.append((state, []))
            runs[-1][1].append(position)
        for (state, run), next_run in itertools.zip_longest(runs, runs[1:]):
            if len(run) >= 2:
                expected.append(
                    (key, state, run[0], run[-1], len(run), next_run and next_run[1][0])
                )
    series_df = spark.createDataFrame(rows, "key string, position long, state int")
    runs_df = find_runs(
        series_df,
        "key",
        "position",
        block_width=block_width,
        alike=["state"],
        max_step=2,
        keep=F.col("length") >= 2,
    )
    assert_same_rows(
        collect_tuples(
            runs_df, "key", "state", "first", "last", "length", "next_first"
        ),
        expected,
    )


def test_percentiles_from_histograms_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-5, 9) for _ in range(size)]
        for size in (1, 2, 3, 20, 21, 400)
    }
    df = spark.createDataFrame(
        [(size, value) for size, values in groups.items() for value in values],
        "size int, value int",
    )
    cumulative_df = with_cumulative_counts(
        df.groupBy("size", "value").count(), ["size"], "value"
    )
    percentiles_df = cumulative_df.groupBy("size").agg(
        *(
            interpolated_percentile("value", p).alias(f"at {100 * p:g}")
            for p in (0, 0.5, 0.95, 1)
        ),
        nearest_rank_percentile("value", 0.85).alias("ranked"),
    )
    expected = [
        (
            size,
            *map(float, np.quantile(values, [0, 0.5, 0.95, 1])),
            int(np.quantile(values, 0.85, method="inverted_cdf")),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(collect_tuples(percentiles_df), expected)


@pytest.mark.parametrize("radius_m, spread_degrees", [(300, 0.006), (900_000, 12)])
def test_radius_join_finds_all_pairs_including_at_poles_and_antimeridian(
    spark, radius_m, spread_degrees
):
    rng = random.Random(5)
    boundary_coords = [
        (90.0, 0.0),
        (-90.0, 180.0),
        (40.0, 180.0),
        (40.0, -180.0),
        (0.0, 0.0),
    ]
    places, sites = (
        [*generate_edge_case_positions(rng, 200, spread_degrees), *boundary_coords]
        for _ in range(2)
    )
    invalid_coords = [
        (None, 0.0),
        (0.0, math.nan),
        (90.001, 0.0),
        (40.0, 180.001),
        (math.inf, 0.0),
    ]

    def create_indexed_df(positions, schema):
        return spark.createDataFrame(
            [(n, *position) for n, position in enumerate(positions + invalid_coords)],
            schema,
        )

    pairs_df = join_within(
        create_indexed_df(places, "place int, lat double, lon double"),
        create_indexed_df(sites, "site int, site_lat double, site_lon double"),
        radius_m,
    )
    expected = [
        (p, s)
        for p, place in enumerate(places)
        for s, site in enumerate(sites)
        if great_circle_metres(place, site) <= radius_m
    ]
    assert len(expected) > 500
    assert_same_rows(collect_tuples(pairs_df, "place", "site"), expected)


def test_bounding_box_join_handles_all_box_sizes(spark):
    rng = random.Random(6)
    places = [
        (n, rng.randint(-8, 8) / 16, rng.randint(-8, 8) / 16) for n in range(150)
    ] + [(150, 1e9, -1e9)]
    boxes = [(0, -math.inf, -math.inf, math.inf, math.inf)]
    for name in range(1, 80):
        _, south, west = rng.choice(places)
        height, width = (
            rng.choice([-0.1, 0.0, 1e-6, 1 / 16, 0.3, 40.0]) for _ in range(2)
        )
        boxes.append((name, south, west, south + height, west + width))
    joined_df = join_containing_boxes(
        spark.createDataFrame(
            [*places, (151, None, 0.0), (152, math.nan, 0.0)],
            "place int, lat double, lon double",
        ),
        spark.createDataFrame(
            boxes,
            "name int, min_lat double, min_lon double, max_lat double, max_lon double",
        ),
    )
    expected = [
        (p, name)
        for p, lat, lon in places
        for name, s, w, n, e in boxes
        if s <= lat <= n and w <= lon <= e
    ]
    assert_same_rows(collect_tuples(joined_df, "place", "name"), expected)


def test_connected_components_handles_chain_and_star_graphs_across_tasks(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "800"})
    rng = random.Random(7)
    nodes = rng.sample(range(-(2**61), 2**61), 900)
    chain_nodes = nodes[:400]
    star_nodes = nodes[400:700]
    other_nodes = nodes[700:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [(src, dst, rng.randrange(9)) for src, dst in edges * 2],
        "src long, dst long, region long",
    )
    components_df = connected_components(edges_df, edges_per_task=150)
    iteration_dirs = {Path(path).parent for path in components_df.inputFiles()}
    assert 2 < len(iteration_dirs) < 15
    expected = compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        collect_tuples(components_df),
        [(node, min(group)) for group in expected for node in group],
    )


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(8)
    places = [
        *generate_edge_case_positions(rng, 500, 0.012),
        *generate_edge_case_positions(rng, 150, 0.0008),
    ]
    events = [
        (n, rng.choice("ab"), rng.choice([0, 0, 0, 1, 3, 4]), *place)
        for n, place in enumerate(places)
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(events, 2)
        if a[1] == b[1]
        and abs(a[2] - b[2]) <= 1
        and great_circle_metres(a[3:], b[3:]) <= 400
    ]
    events_df = spark.createDataFrame(
        events, "event int, kind string, slot long, lat double, lon double"
    )
    clustered_df = cluster_events(events_df, 400, max_slot_gap=1, by=["kind"])
    expected = compute_expected_components(range(len(events)), edges)
    assert 50 < len(expected) < 400
    assert (
        collect_components(collect_tuples(clustered_df, "event", "cluster")) == expected
    )


def test_dense_clusters_just_beyond_radius_are_separated_without_pairwise_join(
    spark, monkeypatch
):
    edge_counts = []

    def materialize_spy(df, label):
        df = materialize(df, label)
        edge_counts.extend([df.count()] if label == "links" else [])
        return df

    monkeypatch.setattr(clustering, "materialize", materialize_spy)
    # Two 20 m squares of 50,000 distinct positions each, 403 m apart.
    events_df = spark.range(100_000).selectExpr(
        "0L AS slot",
        "30 + rand(1) * 0.00018 + id % 2 * 0.0038D AS lat",
        "31 + rand(2) * 0.0002 AS lon",
    )
    clustered_df = cluster_events(events_df, 400, max_slot_gap=0, by=[])
    assert (
        collect_tuples(clustered_df.groupBy("cluster").count(), "count")
        == [(50_000,)] * 2
    )
    assert sum(edge_counts) < 10_000


def test_global_and_group_row_numbers_are_consecutive_across_partitions(
    spark, configure
):
    configure(NO_COALESCING)
    rng = random.Random(9)
    rows = [(rng.choice("aaaaaabc"), value) for value in rng.sample(range(5000), 600)]
    df = spark.createDataFrame(rows, "city string, value int")
    numbered_df = with_global_row_number(df, "number", ["value"], after=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        collect_tuples(numbered_df, "number", "value"),
        enumerate(sorted(value for _, value in rows), start=11),
    )
    by_city = itertools.groupby(sorted(rows), key=lambda row: row[0])
    expected = [
        (*row, rank)
        for _, city_rows in by_city
        for rank, row in enumerate(city_rows, start=1)
    ]
    assert_same_rows(
        collect_tuples(
            with_group_row_number(df, "rank", "city", ["value"]),
            "city",
            "value",
            "rank",
        ),
        expected,
    )


def test_join_lookup_salts_skewed_key_when_table_is_too_large_to_broadcast(
    spark, configure
):
    skewed_df = spark.range(0, 4000, numPartitions=8).select(
        F.greatest(F.col("id") - 3990, F.lit(0)).alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(key, f"name {key}") for key in range(5)], "key long, name string"
    )
    assert fits_broadcast(lookup_df)
    broadcast_rows = collect_tuples(join_lookup(skewed_df, lookup_df, "key"))

    configure({"spark.sql.autoBroadcastJoinThreshold": "10", **NO_COALESCING})
    assert not fits_broadcast(lookup_df)
    salted_df = join_lookup(skewed_df, lookup_df, "key")
    assert collect_tuples(salted_df) == broadcast_rows
    assert (
        salted_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    assert join_lookup(skewed_df.filter("key < 0"), lookup_df, "key").isEmpty()


def test_preceding_max_spans_partitions(spark, configure):
    configure(NO_COALESCING)
    values = random.Random(10).choices(range(-500, 500), k=200)
    df = spark.createDataFrame(list(enumerate(values)), "place int, value long")
    expected = enumerate([None, *itertools.accumulate(values[:-1], max)])
    assert_same_rows(
        collect_tuples(
            with_preceding_max(df, "before", "value", order_by="place"),
            "place",
            "before",
        ),
        expected,
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = [0, 1, 6, 7, 8, 14, 100]
    repeated_df = repeat_rows(
        spark.createDataFrame([(n, n) for n in counts], "name int, copies long"),
        "copies",
        7,
    )
    assert_same_rows(
        collect_tuples(repeated_df), [(n,) for n in counts for _ in range(n)]
    )
    partition_assignments = collect_tuples(
        repeated_df.withColumn("task", F.spark_partition_id())
    )
    assert (
        len(
            {
                partition_id
                for name, partition_id in partition_assignments
                if name == 100
            }
        )
        > 1
    )
