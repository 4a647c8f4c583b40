import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowcast.llm.arrays import find_all, prefix_scan, with_text_slicer
from flowcast.llm.tables import materialize
from flowcast.llm.words import split_words, slice_by_size, iter_text_chunks
from tests.llm.support import collect_records, table
from tests.support import get_executed_plan


@given(st.lists(st.none() | st.text("ab é\n\t", max_size=12)), st.integers(0, 3))
def test_split_words_matches_per_text_split(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    expected = [(text or "").encode().split() for text in texts[offset:]]
    assert words.values.to_pylist() == [word for text in expected for word in text]
    assert words.sum_by_text(np.ones(len(words.values), int)).tolist() == list(
        map(len, expected)
    )


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 10)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.lists(st.none() | st.text("a", max_size=99))))
def test_text_chunks_preserve_content_and_order(text_batches):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_text_chunks(batches, 100)]
    assert sum(chunks, []) == sum(text_batches, [])
    assert all(1 <= len(chunk) <= 4 for chunk in chunks)


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [
        [n * 7 % 11 + n // 300 for n in range(size)]
        for size in (0, 1, 255, 256, 257, 1000)
    ]
    arrays_df = table(spark, [(values,) for values in arrays], "n ARRAY<INT>")
    results = arrays_df.select(
        "n", prefix_scan(F.col("n")), prefix_scan(F.col("n"), F.greatest)
    ).collect()
    assert len(results) == len(arrays)
    for values, running_sums, running_maxima in results:
        assert running_sums == list(accumulate(values, initial=0))
        assert running_maxima == list(accumulate(values, max, initial=0))


def test_match_offsets_and_slices_use_code_points(spark):
    text = "12 \N{GRINNING FACE}é 345\N{BOM}6 x 7"
    pattern = "\N{BOM}?[0-9]+"
    matches_df = table(spark, [(1, text)]).select(
        "text", find_all(F.col("text"), pattern).alias("at")
    )
    substrings = with_text_slicer(
        F.col("text"),
        lambda slice_text: F.transform("at", lambda m: slice_text(m.start, m.end)),
    )
    [row] = collect_records(matches_df.select("at", substrings.alias("cuts")))
    assert [(m["start"], m["end"]) for m in row["at"]] == [
        m.span() for m in re.finditer(pattern, text)
    ]
    assert row["cuts"] == re.findall(pattern, text)


def test_materialized_table_is_broadcast_only_when_small(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(materialize(df).join_to(df, ["id"]))
    assert "SortMergeJoin" in get_executed_plan(
        materialize(df, F.lit(1 << 30)).join_to(df, ["id"])
    )
    assert materialize(df.where("false")).size == 0
