from collections import Counter, defaultdict

import numpy as np
import pytest

from flowcast.llm import queries
from flowcast.llm.mixing import golden_stride, mix_sources
from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SOURCES = ["hot"] * 6 + ["Z", "a", "é", None]
ROWS = [(n, generate_text(n, 1 + n % 23), SOURCES[n % 10]) for n in range(150)] + [
    (None, "no id", "a"),
    (200, None, "a"),
    (201, " \n", "blank"),
    (202, generate_text(0, 3_000), "hot"),
    *3 * [(203, "one row thrice", "Z")],
]


def compute_capped_targets(sizes, weights, budget):
    """Allocate the budget by weight, iteratively capping each source at twice its size."""
    capped = set()
    while True:
        remaining_budget = budget - 2 * sum(sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_sources_reach_targets_with_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        table(spark, ROWS, SCHEMA), "size", "target", "row_id", "key"
    )
    mix = queries.build_default_mix(docs_df)
    results = collect_records(mix.words_taken())
    expected_sizes = [
        (doc_id, len((text or "").split()), source) for doc_id, text, source in ROWS
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in results
    ) == Counter(expected_sizes)

    source_sizes, sampled_words = Counter(), Counter()
    for row in results:
        source_sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    weights = dict(
        zip(["Z", "a", "blank", "hot", "é", None], [5, 2, 1] * 2, strict=True)
    )
    targets = compute_capped_targets(source_sizes, weights, 1.5 * source_sizes.total())
    for row in results:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)

    sampled_docs_df = mix.whole_documents(docs_df)
    assert sampled_docs_df.columns == docs_df.columns
    expected_counts = Counter()
    for row in results:
        expected_counts[row["doc_id"]] += row["size"] and int(
            row["taken"] / row["size"] + 0.5
        )
    assert (
        Counter(row["doc_id"] for row in collect_records(sampled_docs_df))
        == expected_counts
    )


def test_slots_have_equal_block_sizes_and_interleave_sources(spark):
    rows = [(n, generate_text(n, 5 + n % 17), "abc"[n % 3]) for n in range(300)]
    mix = mix_sources(
        table(spark, rows, SCHEMA), {"a": 3, "b": 1}, budget=0.5, block_words=10
    )
    pieces_by_slot = defaultdict(list)
    for piece in sorted(
        collect_records(mix.pieces), key=lambda piece: (piece["slot"], piece["offset"])
    ):
        assert piece["offset"] == sum(
            previous["n_words"] for previous in pieces_by_slot[piece["slot"]]
        )
        pieces_by_slot[piece["slot"]].append(piece)
    assert list(pieces_by_slot) == list(range(len(pieces_by_slot)))
    assert (
        sum(
            sum(p["n_words"] for p in pieces) != 10
            for pieces in pieces_by_slot.values()
        )
        <= 2
    )

    sources = [
        "".join({piece["source"] for piece in pieces})
        for pieces in pieces_by_slot.values()
    ]
    assert set(sources) == {"a", "b"}
    for end in range(len(sources)):
        assert abs(sources[:end].count("b") - end / 4) < 3


def test_result_is_independent_of_skew_splitting_and_join_strategy(spark, request):
    expected = collect_sorted_rows(
        queries.build_default_mix(table(spark, ROWS, SCHEMA, 1)).words_taken()
    )
    request.getfixturevalue("tiny_blocks")
    request.getfixturevalue("no_broadcast")
    assert_rows(
        queries.build_default_mix(table(spark, ROWS[::-1], SCHEMA, 5)).words_taken(),
        expected,
    )


@pytest.mark.parametrize("slots", [1, 2, 3, 10, 360, 4096, 100_003])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_stride(slots) % slots
    assert sorted(points) == list(range(slots))
    is_below_cutoff = points < slots * 0.3
    assert np.abs(
        np.cumsum(is_below_cutoff - is_below_cutoff.mean())
    ).max() <= 1 + np.log(slots)


def test_input_without_words_produces_empty_mix(spark):
    assert_rows(queries.build_default_mix(table(spark, [], SCHEMA)).words_taken(), [])
    null_text_mix = queries.build_default_mix(table(spark, [(1, None, None)], SCHEMA))
    assert_rows(null_text_mix.words_taken(), [(1, 0, 0, 0.0, 0, None)])


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, [], SCHEMA), {"a": -1})
