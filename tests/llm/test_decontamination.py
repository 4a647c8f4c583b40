import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowcast.llm import queries, queries_sql
from flowcast.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    remove_contaminated,
)
from flowcast.llm.suffix_array import SEPARATOR_ID, build_suffix_array
from tests.llm.support import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


@given(st.lists(st.sampled_from([SEPARATOR_ID, 1, 1, 1, 2]), max_size=60))
def test_suffix_array_is_sorted(word_ids):
    word_ids = [*word_ids, SEPARATOR_ID]
    symbols = [
        (word_id, position if word_id == SEPARATOR_ID else 0)
        for position, word_id in enumerate(word_ids)
    ]
    expected = sorted(range(len(word_ids)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(word_ids)).tolist() == expected


def find_overlaps_brute_force(words, items, window):
    matched_positions = set()
    matched_item_ids = set()
    longest_match = (0, None)
    for start in range(len(words)):
        for item_id, item_words in items:
            for item_start in range(len(item_words)):
                pairs = [
                    *zip(words[start:], item_words[item_start:], strict=False),
                    (0, 1),
                ]
                length = next(
                    n
                    for n, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                )
                if length >= min(window, len(item_words)):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.add(str(item_id))
                    longest_match = (
                        (length, start) if length > longest_match[0] else longest_match
                    )
    return len(matched_positions), sorted(matched_item_ids), *longest_match


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "part_bytes": 120}])
def test_overlaps_match_brute_force_across_shard_and_part_sizes(spark, sizes):
    rng = random.Random(4)
    docs = [(n, rng.choices("aabbcx", k=n % 40)) for n in range(200)]
    items = [(n % 11, rng.choices("abc", k=3 + n)) for n in range(13)] + [
        (20, ["a"] * 9)
    ]
    results_by_id = collect_by_id(
        find_contamination(
            table(spark, [(n, ", ".join(words).upper()) for n, words in docs]),
            table(spark, [(n, " ".join(words)) for n, words in items], ITEM_SCHEMA),
            ContaminationRule(window=5, **sizes),
        )
    )
    for doc_id, words in docs:
        metric_columns = ("n_hit", "item_ids", "longest_match", "longest_start")
        assert tuple(
            results_by_id[doc_id][name] for name in metric_columns
        ) == find_overlaps_brute_force(words, items, 5)


def test_query_matches_sql(spark, small_dir):
    result = queries.contamination(spark, small_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_matches_sql(result, small_dir, queries_sql.CONTAMINATION_SQL)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    passage = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, f"{passage} {generate_text(1, 247)}"),
        (1, f"{passage} {generate_text(1, 248)}"),
    ]
    rows += [(2, None), (3, ""), (None, "Ä_B"), (None, "ä b")]
    rows += [(5, f"{generate_text(2, 100_000)} {passage}"), (6, passage), (6, passage)]
    items = [
        (7, passage),
        (7, passage),
        (None, "Ä b!"),
        (8, None),
        (9, "..."),
        (10, "q12 Ä"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "spans", "n_hit", "contaminated"
    )
    benchmark_df = add_conflicting_columns(table(spark, items, ITEM_SCHEMA), "doc_id")
    result_df = find_contamination(docs_df, benchmark_df)
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "size(item_ids)", "contaminated"
        ),
        [
            (1, 260, 13, 1, True),
            (1, 261, 13, 1, False),
            (2, 0, 0, 0, False),
            (3, 0, 0, 0, False),
        ]
        + [(None, 2, 2, 1, True), (None, 2, 0, 0, False), (5, 100_013, 13, 1, False)]
        + 2 * [(6, 13, 13, 1, True)],
    )
    decontaminated_df = remove_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows(
        decontaminated_df.select("doc_id", "text"), [rows[n] for n in (1, 2, 3, 5, 6)]
    )


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_rows(remove_contaminated(docs_df, benchmark_df.limit(0)), [(1, "a b")])
    assert_rows(find_contamination(docs_df.limit(0), benchmark_df), [])
