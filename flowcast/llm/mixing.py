"""Mix data sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one fixed-size block of words. Slot ``i`` of ``n`` maps
to the point ``i * stride mod n``, where ``stride / n`` approximates the inverse golden ratio, and
is assigned to the source whose cumulative weight range contains that point. The points form a
permutation, so each source gets exactly its block count, and any contiguous range of slots is close
to the target proportions. A source's k-th slot holds the k-th block of its shuffled documents.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.tables import (
    DOCUMENT_KEY,
    MaterializedTable,
    document_key,
    select_keyed_rows,
    materialize,
)
from flowcast.operators.ordered import OrderedRows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_NUM_STRIDE_CANDIDATES = 64
_POINT_CELLS = 4096


class Mix(NamedTuple):
    """Metadata for a data mix, without the document text.

    ``documents`` holds each input row's ``size`` and its source's ``source_size`` and ``target``.
    ``pieces`` defines the training order: each row places ``n_words`` words of a document, starting
    at ``first_word``, at ``offset`` within ``slot``. Both reference the input row by its document
    key and ``row_id``.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document with the number of words sampled from it across all epochs."""
        word_counts = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "row_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples at least half of its words.

        Only the document at which a source reaches its target can be partially sampled. Rows with
        the same id, text and source are interchangeable.
        """
        join_keys = [*DOCUMENT_KEY, "source"]
        key_bytes = F.octet_length("source")
        rows = select_keyed_rows(docs).withColumn(
            "source", F.col("document.source").cast("string")
        )
        duplicate_keys = materialize(
            self.documents.groupBy(join_keys).count().where("count > 1"), key_bytes
        )
        if duplicate_keys.size:
            deduplicated = duplicate_keys.join_to(
                rows, join_keys, "semi"
            ).dropDuplicates(join_keys)
            rows = duplicate_keys.join_to(rows, join_keys, "anti").unionByName(
                deduplicated
            )

        by_doc_epoch = self.pieces.groupBy("row_id", "epoch", "size", *join_keys)
        selected = by_doc_epoch.agg(F.sum("n_words").alias("words")).where(
            "2 * words >= size"
        )
        return (
            materialize(selected.select(join_keys), key_bytes)
            .join_to(rows, join_keys)
            .select("document.*")
        )


def golden_stride(num_slots: int) -> int:
    """Return a stride coprime to ``num_slots`` that spreads consecutive slots evenly.

    The discrepancy of the resulting sequence is bounded by the sum of the partial quotients of
    ``stride / num_slots``, so this picks the stride near the golden section with the smallest sum.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal_stride - _NUM_STRIDE_CANDIDATES, 1),
        ideal_stride + _NUM_STRIDE_CANDIDATES,
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _build_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, weight and ``source_id`` (its rank by code point, nulls last)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("is_null", F.isnull("source"))
    ranked = (
        OrderedRows.of(totals, [], ["is_null", "source"])
        .number("source_id", "count")
        .rows()
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0))
    else:
        weight = F.lit(list(weights))[(F.col("source_id") % len(weights)).cast("int")]
    columns = [
        "source",
        "source_id",
        "source_size",
        weight.cast("double").alias("weight"),
    ]
    return materialize(ranked.select(*columns)).rows


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_epochs`` cap.

    This is water-filling: sources reach their cap in order of size per unit of weight. Assuming
    that a prefix of them is capped gives a candidate number of words per unit of weight for the
    rest, and the correct value is the maximum over all prefixes.
    """
    [(total_words,)] = sources.selectExpr("nvl(sum(source_size), 0)").collect()
    weighted_sources = sources.where("weight > 0").withColumn(
        "fill", F.expr("source_size / weight")
    )
    running_totals = (
        OrderedRows.of(weighted_sources, [], ["fill", "source_id"])
        .running_total(F.col("source_size"), "full_size", "all_size")
        .running_total(F.col("weight"), "full_weight", "all_weight")
        .rows()
    )
    remaining_words = budget * total_words - max_epochs * F.col("full_size")
    words_per_weight = F.try_divide(remaining_words, F.expr("all_weight - full_weight"))
    [(water_level,)] = running_totals.agg(F.max(words_per_weight)).collect()
    target = F.least(
        F.col("weight") * (water_level or 0.0), F.col("source_size") * float(max_epochs)
    )
    return sources.withColumn("target", target)


def _with_blocks(sources: DataFrame, block_words: int) -> MaterializedTable:
    """Add each source's rounded target (``words``), block count and range of schedule points."""
    sources = sources.withColumn("words", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", F.expr(f"(words + {block_words - 1}) div {block_words}")
    )
    ordered = OrderedRows.of(sources, [], ["source_id"])
    sources = ordered.running_total(F.col("blocks"), "first_point", "slots").rows()
    return materialize(sources, F.octet_length("source"))


def _schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_id`` and a ``block``, its rank within that source."""
    [(num_slots,)] = sources.selectExpr("nvl(max(slots), 0)").collect()
    cell_size = num_slots // _POINT_CELLS + 1
    source_ranges = sources.where("blocks > 0").selectExpr(
        "source_id",
        "first_point",
        "blocks",
        f"explode(sequence(first_point div {cell_size}, (first_point + blocks - 1) div {cell_size})) AS cell",
    )
    point_expr = f"bigint(cast(id AS DECIMAL(19)) * {golden_stride(num_slots)} % {max(num_slots, 1)})"
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    slots = (
        materialize(source_ranges)
        .join_to(points.withColumn("cell", F.expr(f"point div {cell_size}")), ["cell"])
        .where("point BETWEEN first_point AND first_point + blocks - 1")
        .select("slot", "source_id")
    )
    return (
        OrderedRows.of(slots, ["source_id"], ["slot"])
        .number("block", "n")
        .rows()
        .drop("n")
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's documents into pieces at block boundaries, reshuffling every epoch."""
    doc_epochs = (
        documents.where("size > 0 AND words > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (words - 1) div source_size))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOCUMENT_KEY))
        .select(
            "row_id",
            *DOCUMENT_KEY,
            "source",
            "source_id",
            "size",
            "words",
            "epoch",
            "draw",
        )
    )
    # Materialize because the ordering reads these rows four times. When fused with the epoch
    # explode, its generated code also costs the JIT compiler about 300 MB of off-heap memory.
    ordered = OrderedRows.of(
        materialize(doc_epochs).rows, ["source_id"], ["epoch", "draw", "row_id"]
    )
    block_range_expr = f"sequence(start div {block_words}, (end - 1) div {block_words})"
    return (
        ordered.running_total(F.col("size"), "start", "available")
        .rows()
        .where("start < words")
        .withColumn("end", F.expr("least(start + size, words)"))
        .withColumn("block", F.explode(F.expr(block_range_expr)))
        .withColumn("begin", F.expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            *["source_id", "block", "row_id", *DOCUMENT_KEY, "source", "size", "epoch"],
            f"begin % {block_words} AS offset",
            "begin - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - begin AS n_words",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` times the corpus word count, using each document up to ``max_epochs`` times.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence of weights is
    instead assigned round-robin to the sources, sorted by code point with nulls last. Each source
    contributes its target, rounded to a whole word. No step collects the sources to the driver or
    processes a large source in a single task.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Every row counts as a document, even with a null or
    duplicate id. Documents are ordered by a seeded hash of id and text, so only duplicate rows tie
    and the result is deterministic. Other columns are ignored, and empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "Weights and budget must not be negative, nor epochs and blocks empty"
        )

    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            *document_key(),
            F.col("source").cast("string").alias("source"),
            word_count.alias("size"),
        )
    ).rows
    targets = _with_targets(
        _build_source_weights(doc_sizes, weights), budget, max_epochs
    )
    sources = _with_blocks(targets, block_words)
    documents = sources.join_to(doc_sizes, ["source"])
    slots = _schedule(sources.rows).hint("merge")
    return Mix(
        documents,
        _split_into_blocks(documents, block_words, seed).join(
            slots, ["source_id", "block"]
        ),
    )
