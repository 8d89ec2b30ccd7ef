"""Near-duplicate detection using bottom-k MinHash, with every match verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, whose sketch is the set's k smallest hashes.
2. An inverted index on sketch values generates candidates. Matching nodes share most of their sketches,
   so they still share a posting list after prefix filtering to the rarest values, which excludes boilerplate.
3. The leader of each posting list is its most representative node. Lists with the same leader form a group.
4. Groups are split into bounded-size blocks that each include the leader. Within a block, sketch overlap and
   the union-sketch estimate select the pairs to verify. Each task emits only a spanning forest of the matches.
5. In multi-block groups, most members are now either connected to the leader or have too many unique
   shingles to match anything. Any remaining members are compared with the rest in pairs of blocks.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.llm.frames import (
    join_skewed_groups,
    join_annotations,
    row_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from roadloom.llm.sketches import SketchBlock, SimilarityConfig, shingle_sets
from roadloom.llm.tasks import map_text_groups, make_text_udf
from roadloom.operators.components import connected_components, node_id
from roadloom.sources.storage import materialize

# Target number of documents per block. A document with more than `_USUAL_SHINGLES` shingles counts as several.
BLOCK_DOCUMENTS = 400
_USUAL_SHINGLES = 1000

_SKETCH = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "sketch": pa.list_(pa.int64()),
    }
)
_OUTCOME = pa.schema(
    {name: pa.int64() for name in ("leader", "node", "root", "n_shingles")}
    | {"witnesses": pa.list_(pa.int64())}
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Null text or text without words has no
    shingles and matches nothing. Duplicate rows get the same result. Null ids sort last.
    """
    sketches, nodes = _label_nodes(docs, similarity, id_column, text, block_documents)
    components = materialize(
        _summarize_components(nodes).select("component", "first.id", "count"),
        "components",
    )
    min_ids = join_skewed_groups(
        nodes.selectExpr("fingerprint", "component", "count AS copies"),
        components,
        "component",
    )
    min_ids = materialize(
        min_ids.selectExpr("fingerprint", "id AS least_id", "copies AS count"),
        "named-nodes",
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("id")
    )
    return join_skewed_groups(
        sketches.select("id", "n_shingles", "fingerprint"), min_ids, "fingerprint"
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, unchanged: one per component, even if that row is duplicated."""
    sketches, nodes = _label_nodes(docs, similarity, id_column, text, block_documents)
    kept_keys = (
        _summarize_components(nodes)
        .select("first.row_key")
        .union(sketches.filter("n_shingles = 0").select("row_key"))
    )
    key_counts = materialize(
        sketches.groupBy("row_key").count().join(kept_keys, "row_key", "left_semi"),
        "keepers",
    )
    key = row_key(id_column, text)
    temp_column = unique_column_name(docs, "keeper")
    unique_docs = join_annotations(
        docs, key, key_counts.filter("count = 1"), temp_column, "left_semi"
    )
    duplicate_keys = key_counts.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_annotations(docs, key, duplicate_keys, temp_column, "inner")
        .dropDuplicates([temp_column])
        .drop(temp_column)
    )


def _label_nodes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text: str,
    block_documents: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches, and one node per distinct shingle set labelled with its `component`."""

    def compute_sketches(texts: pa.Array) -> list[tuple]:
        hash_sets = shingle_sets(texts, similarity.shingle_words)
        return [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                hashes[: similarity.sketch_size],
            )
            for hashes in hash_sets
        ]

    docs = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))
    docs = docs.withColumn("row_key", row_key("id", "text"))
    sketches = materialize(
        with_struct_fields(docs, make_text_udf(compute_sketches, _SKETCH)("text")).drop(
            "text"
        ),
        "sketches",
    )
    distinct_sets = sketches.groupBy("fingerprint", "n_shingles").agg(
        F.count("*").alias("count"),
        F.min(F.struct(F.isnull("id").alias("is_nameless"), "id", "row_key")).alias(
            "first"
        ),
        F.first("sketch").alias("sketch"),
    )
    nodes = materialize(
        distinct_sets.withColumn("node", node_id(F.monotonically_increasing_id())),
        "nodes",
    )

    members = _group_members(_prefix_filter_postings(nodes, similarity))
    candidates = _with_texts(docs, nodes, members, block_documents)
    block_results = materialize(
        _verify_blocks(_assign_initial_blocks(candidates), similarity), "links"
    )
    unresolved = _find_unresolved_candidates(
        block_results.filter(F.col("witnesses").isNotNull()), similarity
    )
    if not unresolved.filter("root != leader").isEmpty():
        block_results = block_results.union(
            _verify_blocks(
                _block_pairs(unresolved, candidates, block_documents), similarity
            )
        )

    edges = block_results.filter("node != root").selectExpr(
        "node AS src", "root AS dst", "leader AS region"
    )
    labelled = nodes.drop("sketch").join(connected_components(edges), "node", "left")
    return sketches, materialize(
        labelled.withColumn("component", F.coalesce("component", "node")),
        "labelled-nodes",
    )


def _summarize_components(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("count")
    )


def _prefix_filter_postings(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep each node's rarest postings, enough that any two matching nodes share at least one.

    If two sketches share at least m values, the rarest of them is not among the m - 1 most common of either.
    """
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    value_counts = materialize(
        postings.groupBy("value").count().filter("count > 1"), "list-lengths"
    )
    shared_values = (
        join_skewed_groups(postings, value_counts, "value")
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("lists"),
            F.sum("count").alias("typicality"),
        )
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    max_unshared = F.floor(size * (100 - percent) / percent)
    min_sketch_overlap = F.greatest(
        F.lit(similarity.least_shared()), similarity.sketch_size - max_unshared
    )
    prefix_length = (
        F.size("lists") - F.least(F.ceil(size * percent / 100), min_sketch_overlap) + 1
    ).cast("int")
    prefix_value = F.explode(
        F.slice("lists.value", 1, F.greatest(prefix_length, F.lit(0)))
    )
    return materialize(
        shared_values.select(
            "node", "n_shingles", "typicality", prefix_value.alias("value")
        ),
        "postings",
    )


def _group_members(postings: DataFrame) -> DataFrame:
    """Pair each node with every distinct `leader` of its posting lists."""
    rank = F.struct("typicality", -F.col("n_shingles"), "node")
    leaders = postings.groupBy("value").agg(
        F.max_by("node", rank).alias("leader"), F.count("*").alias("count")
    )
    members = join_skewed_groups(
        postings, materialize(leaders.filter("count > 1"), "leaders"), "value"
    )
    return materialize(
        members.select("leader", "node", "n_shingles").distinct(), "members"
    )


def _with_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, block_documents: int
) -> DataFrame:
    """Return each node that belongs to a group, with its `groups` and a representative `text`."""
    groups = members.groupBy("leader").agg(
        F.count("*").alias("count"), _block_count(block_documents).alias("blocks")
    )
    node_groups = (
        join_skewed_groups(members, groups, "leader")
        .groupBy("node")
        .agg(F.collect_list(F.struct("leader", "blocks")).alias("groups"))
    )
    candidate_keys = materialize(
        node_groups.join(nodes.select("node", "first.row_key"), "node"), "wanted"
    )
    candidate_docs = join_annotations(
        docs, F.col("row_key"), candidate_keys, "wanted", "inner"
    ).dropDuplicates(["row_key"])
    return materialize(
        candidate_docs.select("wanted.node", "wanted.groups", "text"), "candidates"
    )


def _block_count(block_documents: int, where: Column | bool = True) -> Column:
    """Return an aggregate expression for the number of blocks needed by the group members matching `where`."""
    weight = F.least(
        F.greatest(F.col("n_shingles") / _USUAL_SHINGLES, F.lit(1)),
        F.lit(block_documents),
    )
    return F.ceil(
        F.sum(F.when(F.lit(where), F.ceil(weight)).otherwise(0)) / block_documents
    )


def _assign_initial_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each member to one block of its group and replicate the leader to all of them."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod("node", "blocks"))
    return candidates.select("node", "text", F.inline("groups")).select(
        "leader",
        F.explode(
            F.when(F.col("node") == F.col("leader"), all_blocks).otherwise(
                assigned_block
            )
        ).alias("block"),
        "node",
        F.col("node").alias("root"),
        (F.col("blocks") > 1).alias("needs_witnesses"),
        "text",
    )


def _verify_blocks(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify matches within each block and assign each component one `root`: the leader, if it is a member."""
    min_overlap = similarity.least_shared()

    def verify_block(members: Iterator[tuple]) -> Iterator[dict]:
        rows, hash_sets = zip(*members)
        block = SketchBlock(hash_sets, similarity, min_overlap)
        roots = block.merge_linked([row["root"] for row in rows])
        witnesses = (
            block.witnesses() if rows[0]["needs_witnesses"] else [None] * len(rows)
        )
        for row, shingles, root, row_witnesses in zip(
            rows, hash_sets, roots, witnesses
        ):
            yield row | {
                "root": root,
                "n_shingles": len(shingles),
                "witnesses": row_witnesses,
            }

    def compute_shingles(texts: pa.Array) -> Iterator:
        return shingle_sets(texts, similarity.shingle_words)

    leader_first = [F.col("root") != F.col("leader"), "node"]
    return map_text_groups(
        blocks,
        ["leader", "block"],
        leader_first,
        compute_shingles,
        verify_block,
        _OUTCOME,
    )


def _find_unresolved_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-block groups that share enough shingles to match the group's smallest eligible member."""
    by_shingle = members.select(
        "leader", "node", F.explode("witnesses").alias("shingle")
    ).groupBy("leader", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("leader", "node").agg(
        F.count("*").alias("own")
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    shared_count = size - F.coalesce("own", F.lit(0))
    eligible = (
        members.drop("witnesses")
        .join(unique_counts, ["leader", "node"], "left")
        .filter(100 * shared_count >= percent * size)
    )
    eligible = materialize(eligible.distinct(), "crowds")
    min_sizes = eligible.groupBy("leader").agg(
        F.min(size).alias("smallest"), F.count("*").alias("count")
    )
    min_union_size = size + F.col("smallest") - shared_count
    unresolved = join_skewed_groups(eligible, min_sizes, "leader").filter(
        100 * shared_count >= percent * min_union_size
    )
    return materialize(
        unresolved.select("leader", "node", "root", "n_shingles"), "undecided"
    )


def _block_pairs(
    unresolved: DataFrame, candidates: DataFrame, block_documents: int
) -> DataFrame:
    """Pair each block of members not connected to their leader with every block in the same group."""
    is_unlinked = F.col("root") != F.col("leader")
    unlinked_blocks = F.col("loose_blocks")
    linked_blocks = F.col("settled_blocks")
    groups = unresolved.groupBy("leader").agg(
        F.count("*").alias("count"),
        _block_count(block_documents, is_unlinked).alias("loose_blocks"),
        _block_count(block_documents, ~is_unlinked).alias("settled_blocks"),
    )
    texts = candidates.filter(F.array_max("groups.blocks") > 1).select("node", "text")
    assigned_block = F.when(is_unlinked, F.pmod("node", unlinked_blocks)).otherwise(
        unlinked_blocks + F.pmod("node", linked_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_unlinked, unlinked_blocks + linked_blocks).otherwise(unlinked_blocks)
        - 1,
    )
    members = join_skewed_groups(
        unresolved, groups.filter(unlinked_blocks > 0), "leader"
    ).join(texts, "node")
    return members.withColumn("partner", F.explode(partner_blocks)).select(
        "leader",
        F.sort_array(F.array(assigned_block, "partner")).alias("block"),
        "node",
        "root",
        F.lit(False).alias("needs_witnesses"),
        "text",
    )
