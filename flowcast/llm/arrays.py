"""Column expressions that find and slice text spans in roughly linear time."""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BITS = 8
_BLOCK = 1 << _BLOCK_BITS


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _index_range(length: Column) -> Column:
    return F.transform(F.array_repeat(F.lit(0), length), lambda _, index: index)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return zero followed by the running aggregates of an array of non-negative numbers.

    Appending to an array copies it, so the scan runs within small blocks first.
    """

    def scan(numbers: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(numbers, F.array(F.lit(0).cast("long")), append_next)

    def scan_blocks(numbers: Column) -> Column:
        def scan_block(block: Column) -> Column:
            indices = _index_range(
                F.least(F.lit(_BLOCK), F.size(numbers) - block * _BLOCK)
            )
            return scan(
                F.transform(indices, lambda index: numbers[block * _BLOCK + index])
            )

        def merge_blocks(blocks: Column) -> Column:
            def prefix_at(offsets: Column, index: Column) -> Column:
                block = F.shiftright(index, _BLOCK_BITS)
                return combine(offsets[block], blocks[block][index % _BLOCK])

            indices = _index_range(F.size(numbers) + 1)
            totals = F.transform(blocks, lambda block: F.element_at(block, -1))
            return bind(
                scan(totals),
                lambda offsets: F.transform(indices, lambda i: prefix_at(offsets, i)),
            )

        block_indices = _index_range(F.shiftright(F.size(numbers), _BLOCK_BITS) + 1)
        return bind(F.transform(block_indices, scan_block), merge_blocks)

    return bind(values, scan_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches as ``start``, ``end`` and ``value``, with 0-based code point offsets."""

    def add_offsets(values: Column) -> Column:
        def combined_length(gap: Column, value: Column) -> Column:
            return F.length(gap) + F.coalesce(F.length(value), F.lit(0))

        def make_match(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        lengths = F.zip_with(F.split(text, pattern), values, combined_length)
        end_offsets = F.when(F.size(values) > 0, prefix_scan(lengths))
        return bind(
            end_offsets,
            lambda ends: F.transform(values, lambda v, i: make_match(v, ends[i + 1])),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_text_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Call ``body`` with a function of ``(start, end)`` that slices the text by code point.

    ``substring`` scans from the start of the text on every call. With fixed-width UTF-32 encoding,
    the cost of a slice depends only on its length.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        span_bytes = utf32.substr(
            (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: body(lambda *span: slice_text(utf32, *span)),
    )
