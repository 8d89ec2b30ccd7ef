"""Compare near-duplicate connected components with a brute-force all-pairs reference."""

import random

import pyarrow as pa
import pytest

from roadloom.llm import near_duplicates
from roadloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from roadloom.llm.sketches import SketchBlock, SimilarityConfig, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    edited,
    frame,
    collect_ordered,
    generate_text,
    shingles,
)


def generate_edge_case_corpus() -> list[str | None]:
    base_text = generate_text("base", 200)
    short_text = generate_text("short", 60)
    long_text = generate_text("long", 120_000)
    edit_chain = [generate_text("chain", 120)]
    for step in range(40):
        edit_chain.append(edited(edit_chain[-1], step, 1))
    # Pairs that are similar to each other but far from their cluster's centre.
    outliers = [
        edited(edited(base_text, f"far {pair}", 7), variant, 1)
        for pair in range(12)
        for variant in range(2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *outliers,
        *(edited(base_text, seed, seed % 7, ["x", "y"]) for seed in range(150)),
        *(
            " ".join(short_text.split()[:length])
            for length in (4, 5, 6, 8, 9, 12, 14, 20, 21, 24, 37, 44, 60)
        ),
        *(
            f"{generate_text('template', 80)} {generate_text(seed, 3 + seed)}"
            for seed in range(40)
        ),
        long_text,
        edited(long_text, 0, 100).upper().replace("Ö", "ö").replace("É", "é"),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, block_documents", [(85, 400), (85, 12), (80, 12)])
def test_components_match_all_pairs_reference(spark, percent, block_documents):
    texts = generate_edge_case_corpus()
    result_df = find_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(percent),
        block_documents=block_documents,
    )
    component_ids = components(texts, percent)
    expected = [
        (len(shingles(text)), component_ids[i], component_ids[i] == i)
        for i, text in enumerate(texts)
    ]
    assert collect_ordered(result_df, "n_shingles", "component_id", "kept") == expected


def test_large_near_duplicate_and_template_groups_skip_block_pair_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_block_pairs")
    near_copies = [
        edited(generate_text("copied", 300), seed, 1) for seed in range(1500)
    ]
    templated_texts = [
        f"{generate_text('form', 100)} {' '.join(f'field{seed}-{i}' for i in range(12))}"
        for seed in range(1500)
    ]
    result_df = find_near_duplicates(
        documents(spark, near_copies + templated_texts), SimilarityConfig(85)
    )
    assert collect_ordered(result_df, "component_id") == [0] * 1500 + list(
        range(1500, 3000)
    )


@pytest.mark.parametrize("kept_words, is_linked", [(21, True), (20, False)])
def test_similarity_threshold_is_inclusive(kept_words, is_linked):
    text = generate_text("edge", 24)
    config = SimilarityConfig(85)
    doc_shingles = list(
        shingle_sets(pa.array([text, " ".join(text.split()[:kept_words])]), 5)
    )
    assert SketchBlock(doc_shingles, config, config.least_shared()).merge_linked(
        [7, 8]
    ) == [7, 7 if is_linked else 8]


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    expected = [(5, first), (None, second), (9, third), (1, None), (2, "")]
    rows = [(None, first), (9, edited(first, 0, 1)), (5, first), *expected]
    actual = (
        drop_near_duplicates(frame(spark, "documents", rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger sketches"):
        SimilarityConfig(percent=10, sketch_size=16)
