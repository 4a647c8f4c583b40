"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its input documents into shards, builds a suffix array per shard, and searches it
for every suffix of the benchmark. The corpus is never shuffled, so a passage shared by many
documents cannot become a hot key. A benchmark too large to send to the tasks is searched in parts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
*window* is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.suffix_array import SEPARATOR_ID, search_suffixes, build_suffix_array
from flowcast.llm.tables import (
    DOCUMENT_KEY,
    Batches,
    select_keyed_rows,
    select_keyed_texts,
    map_texts,
    materialize,
)
from flowcast.llm.words import TokenizedTexts, counts_to_offsets, ranges, split_words
from flowcast.operators.ordered import OrderedRows

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_MATCH_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, n_words BIGINT, "
    "longest STRUCT<length: BIGINT, start: BIGINT>, "
    "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, item_id: STRING>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a document as contaminated if matching windows cover at least 1/``one_in`` of its words.

    ``shard_bytes`` is the amount of document text per suffix array, and ``part_bytes`` is the
    amount of the benchmark searched per corpus scan. A shard is never smaller than the part, so
    searching its suffix array costs no more than building it. Neither size affects the result.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = 2 << 20
    part_bytes: int = 16 << 20


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), SEPARATORS)


class _Numbered(NamedTuple):
    """Texts encoded as token IDs, each terminated by a separator, with their start offsets."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts, vocabulary: pa.Array) -> "_Numbered":
        """Encode tokens as IDs. Out-of-vocabulary words cannot match, so they become separators."""
        token_ids = (
            pc.index_in(tokens.values, vocabulary)
            .fill_null(SEPARATOR_ID - 1)
            .to_numpy()
            + 1
        )
        token_ids = token_ids.astype(np.min_scalar_type(len(vocabulary)))
        bounds = tokens.bounds + np.arange(len(tokens.bounds))
        return cls(np.insert(token_ids, tokens.bounds[1:], SEPARATOR_ID), bounds)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _search_shard(
    shard: _Numbered, items: _Numbered, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search a shard for all suffixes of the benchmark items.

    Returns two arrays: the length of the longest match at each position where a window matches,
    and the start, end and item index of each span covered by an item's windows, sorted by start.
    """
    shard_size = len(shard.words)
    suffix_array = build_suffix_array(shard.words)
    window_sizes = np.minimum(items.lengths, window)
    match_lengths = np.zeros(shard_size, np.int64)
    occurrences = [np.empty(0, np.int64)]
    for length, starts, low, high in search_suffixes(
        shard.words, suffix_array, items.words
    ):
        item_idx = items.text_at(starts)
        # Identical patterns share a suffix array range. Deduplicate to visit each range only once.
        covers_window = window_sizes[item_idx] <= length
        range_starts, unique_idx = np.unique(low[covers_window], return_index=True)
        match_lengths[
            suffix_array[ranges(range_starts, (high - low)[covers_window][unique_idx])]
        ] = length

        is_window = window_sizes[item_idx] == length
        range_starts, unique_idx = np.unique(
            (item_idx * shard_size + low)[is_window], return_index=True
        )
        item_idx, ranks = np.divmod(
            ranges(range_starts, (high - low)[is_window][unique_idx]), shard_size
        )
        occurrences.append(item_idx * shard_size + suffix_array[ranks])

    starts = np.sort(np.concatenate(occurrences))
    ends = starts + window_sizes[starts // shard_size]
    is_span_start = starts > np.append(-1, ends)[:-1]
    item_idx, starts = np.divmod(starts[is_span_start], shard_size)
    spans = np.stack([starts, ends[np.roll(is_span_start, -1)] % shard_size, item_idx])
    return match_lengths, spans[:, np.argsort(starts, kind="stable")]


def _scan_benchmark_part(
    texts: DataFrame, part: pa.Table, rule: ContaminationRule
) -> DataFrame:
    """Match the corpus against one part of the benchmark, returning one row per document."""
    item_ids = part["item_id"].combine_chunks()
    item_tokens = _tokenize(part["text"].combine_chunks())
    vocabulary = item_tokens.values.unique()
    items = _Numbered.of(item_tokens, vocabulary)

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            shard = _Numbered.of(_tokenize(batch["text"]), vocabulary)
            match_lengths, (starts, ends, item_idx) = _search_shard(
                shard, items, rule.window
            )
            doc_starts = shard.bounds[:-1]
            shard_size = len(match_lengths)

            sort_keys = np.arange(shard_size) - match_lengths * shard_size
            neg_lengths, positions = np.divmod(
                np.minimum.reduceat(sort_keys, doc_starts), shard_size
            )
            longest = pa.StructArray.from_arrays(
                [-neg_lengths, positions - doc_starts], ["length", "start"]
            )
            doc_offsets = doc_starts[shard.text_at(starts)]
            spans = pa.StructArray.from_arrays(
                [starts - doc_offsets, ends - doc_offsets, item_ids.take(item_idx)],
                ["start", "end", "item_id"],
            )
            span_counts = np.bincount(shard.text_at(starts), minlength=len(batch))
            match_columns = {
                "n_words": shard.lengths,
                "longest": longest,
                "spans": pa.ListArray.from_arrays(
                    counts_to_offsets(span_counts), spans
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | match_columns
            )

    return map_texts(
        texts, scan_batches, _MATCH_SCHEMA, max(rule.shard_bytes, part.nbytes)
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct items in one or more parts, each at most one item over ``part_bytes``."""
    items = benchmark.selectExpr(
        "nvl(string(item_id), '') AS item_id", "string(text) AS text"
    )
    item_bytes = F.octet_length("text") + F.octet_length("item_id")
    items = materialize(items.where("text != ''").distinct(), item_bytes)
    if items.memory <= part_bytes:
        yield items.rows.toArrow()
        return
    ordered = OrderedRows.of(
        items.rows.withColumn("draw", F.xxhash64("*")), [], ["draw"]
    )
    partitioned = ordered.running_total(item_bytes, "before", "total").rows()
    partitioned = materialize(
        partitioned.selectExpr("item_id", "text", f"before div {part_bytes} AS part")
    ).rows
    for part_idx in range(partitioned.agg(F.max("part")).first()[0] + 1):
        yield partitioned.where(F.col("part") == part_idx).toArrow()


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. The spans must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc[0], span["end"])
        return F.array(end, acc[1] + end - F.greatest(acc[0], span["start"]))

    return F.aggregate(spans, F.expr("array(0L, 0L)"), merge_span, lambda acc: acc[1])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Each output row has the document key, ``n_words``, the ``spans`` covered by each item's windows,
    ``n_hit`` (the number of words in any span), the sorted ``item_ids``, the ``contaminated`` flag,
    and the length and start of the longest verbatim match that contains a window. Positions are
    zero-based word offsets, and ties for the longest match resolve to the earliest one.

    Null and empty texts have no words and match nothing; long texts are not truncated. A null
    document ID stays null, and a null item ID is treated as the empty string. Duplicate documents
    each get a row, and item IDs are deduplicated. Other columns are ignored. An empty corpus
    produces no rows, and an empty benchmark produces no matches.
    """
    texts = select_keyed_texts(docs)
    parts = _split_benchmark(benchmark, rule.part_bytes)
    matches = _scan_benchmark_part(texts, next(parts), rule)
    # Scan and materialize the remaining parts eagerly so that only one is in memory at a time.
    if extra_matches := [
        materialize(
            _scan_benchmark_part(texts, part, rule).where("size(spans) > 0")
        ).rows
        for part in parts
    ]:
        merged = (
            reduce(DataFrame.union, extra_matches)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.expr("max_by(longest, (longest.length, -longest.start)) AS other"),
                F.flatten(F.collect_set("spans")).alias("more"),
            )
        )
        is_longer = (
            "array(other.length, -other.start) > array(longest.length, -longest.start)"
        )
        matches = materialize(merged, F.length(F.to_json("more"))).join_to(
            matches, DOCUMENT_KEY, "left"
        )
        matches = matches.withColumn(
            "longest", F.expr(f"if({is_longer}, other, longest)")
        )
        matches = matches.withColumn("spans", F.expr("nvl(concat(spans, more), spans)"))

    matches = matches.withColumn("spans", F.expr("sort_array(spans)"))
    matches = matches.withColumn(
        "spans", F.expr("filter(spans, (s, i) -> i = 0 OR s != spans[i - 1])")
    )
    return matches.withColumn("n_hit", _count_covered_words(F.col("spans"))).selectExpr(
        *[*DOCUMENT_KEY, "n_words", "spans", "n_hit"],
        "sort_array(array_distinct(spans.item_id)) AS item_ids",
        f"n_hit > 0 AND {rule.one_in} * n_hit >= n_words AS contaminated",
        "longest.length AS longest_match",
        "if(longest.length > 0, longest.start, NULL) AS longest_start",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, rule)
        .where("contaminated")
        .select(*DOCUMENT_KEY)
    )
    clean_docs = materialize(contaminated_keys.distinct()).join_to(
        select_keyed_rows(docs), DOCUMENT_KEY, "anti"
    )
    return clean_docs.select("document.*")
