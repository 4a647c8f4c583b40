"""Pack token ids into fixed-length sequences, splitting only documents that exceed that length.

A long document is split into full-length pieces and a remainder. Pieces are hash-partitioned into
shards, and each shard is packed with best-fit decreasing: longest piece first, each into the
fullest sequence it fits in (Ding et al., *Fewer Truncations Improve Language Modeling*, 2024).
"""

import base64
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.tables import (
    DOCUMENT_KEY,
    Batches,
    select_keyed_texts,
    map_texts,
    get_shuffle_partitions,
    materialize,
)
from flowcast.llm.words import counts_to_offsets, ranges
from flowcast.sources.outputs import publish_table

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

SEQUENCE_SCHEMA = (
    "shard INT, sequence INT, n_tokens INT, input_ids BINARY, position_ids BINARY, "
    "cu_seqlens ARRAY<INT>, doc_ids ARRAY<BIGINT>, text_hashes ARRAY<BIGINT>, pieces ARRAY<BIGINT>"
)

# Limits the encoder's input size. Chunks end on a pre-tokenization boundary where possible.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,65536}(?:\Z|(?<=\S)(?=[ \n]))|.{1,65536}", re.DOTALL
)
_CHUNK_BYTES = 1 << 20
# A row whose duplicates exceed this fraction of a shard is salted across multiple shards.
_SKEW_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE tokenizer built from a tiktoken rank file.

    The id after the highest rank is both the end-of-document token and the padding token.
    """

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str) -> "BytePairTokenizer":
        return cls(Path(path).read_bytes())

    @property
    def end_id(self) -> int:
        return max(map(int, self.rank_lines.split()[1::2])) + 1

    def encoding(self) -> tiktoken.Encoding:
        fields = self.rank_lines.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )


def get_storage_dtype(max_value: int) -> np.dtype:
    """Return the little-endian dtype for ids and positions: uint16 if they fit, else uint32."""
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


class _CapacitySegmentTree:
    """Open sequences, indexed by remaining capacity.

    The tree has a leaf for every possible capacity, and each node stores the largest capacity
    available in its subtree, so a best-fit lookup takes time independent of the sequence count.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def put(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and capacity, or ``None`` if none fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity


def pack_best_fit(sizes: Sequence[int], length: int) -> list[int]:
    """Return each piece's sequence id, using best-fit bin packing in the given order."""
    capacity_tree = _CapacitySegmentTree(length)
    num_sequences = 0
    assignments = []
    for size in sizes:
        sequence_id, capacity = capacity_tree.take_tightest(size) or (
            num_sequences,
            length,
        )
        capacity_tree.put(sequence_id, capacity - size)
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments.append(sequence_id)
    return assignments


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer: BytePairTokenizer, length: int
) -> DataFrame:
    """Return the token ``ids`` of each ``piece``, salting duplicates of skewed rows round-robin."""
    end_id = tokenizer.end_id
    id_dtype = get_storage_dtype(end_id)
    end_token = np.array([end_id], id_dtype).tobytes()
    piece_bytes = length * id_dtype.itemsize

    def tokenize_batches(batches: Batches) -> Batches:
        encode = tokenizer.encoding().encode_to_numpy
        key_counts = Counter()

        def encode_text(text: str | None) -> bytes:
            parts = [
                encode(chunk).astype(id_dtype)
                for chunk in _TEXT_CHUNK_PATTERN.findall(text or "")
            ]
            return b"".join([*parts, end_token])

        for batch in batches:
            row_indices, columns = [], defaultdict(list)
            for row_idx, row in enumerate(batch.to_pylist()):
                ids, salt = encode_text(row["text"]), 0
                if row["salts"]:
                    key = row["doc_id"], row["text_hash"]
                    key_counts[key] += 1
                    salt = (row["first_salt"] + key_counts[key]) % row["salts"]
                for piece_idx, start in enumerate(range(0, len(ids), piece_bytes)):
                    row_indices.append(row_idx)
                    columns["salt"].append(salt)
                    columns["piece"].append(piece_idx)
                    columns["ids"].append(ids[start : start + piece_bytes])
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | columns
            )

    schema = "doc_id BIGINT, text_hash BIGINT, salt BIGINT, piece BIGINT, ids BINARY"
    texts = texts.withColumn("first_salt", F.xxhash64(F.spark_partition_id()))
    return map_texts(texts, tokenize_batches, schema, _CHUNK_BYTES)


def _pack_shard(pieces: pa.Table, length: int, end_id: int) -> pa.Table:
    id_dtype = get_storage_dtype(end_id)
    size = pc.divide(pc.binary_length(pieces["ids"]), id_dtype.itemsize)
    tie_breakers = [(name, "ascending") for name in [*DOCUMENT_KEY, "piece"]]
    pieces = pieces.append_column("size", size).sort_by(
        [("size", "descending"), *tie_breakers]
    )
    sequence_ids = np.array(pack_best_fit(pieces["size"].to_pylist(), length))
    pieces = pieces.take(np.argsort(sequence_ids, kind="stable"))

    sizes = pieces["size"].to_numpy()
    piece_offsets = counts_to_offsets(np.bincount(sequence_ids))
    token_offsets = counts_to_offsets(sizes)
    token_counts = np.diff(token_offsets[piece_offsets])
    is_token = np.arange(length) < token_counts[:, None]
    input_ids = np.full(is_token.shape, end_id, id_dtype)
    input_ids[is_token] = np.frombuffer(b"".join(pieces["ids"].to_pylist()), id_dtype)
    positions = np.arange(length, dtype=get_storage_dtype(length - 1))
    position_ids = np.zeros(is_token.shape, positions.dtype)
    position_ids[is_token] = np.concatenate([positions[:size] for size in sizes])

    num_bounds = np.diff(piece_offsets) + 1
    cu_seqlens = token_offsets[ranges(piece_offsets[:-1], num_bounds)] - np.repeat(
        token_offsets[piece_offsets[:-1]], num_bounds
    )
    lineage_columns = {
        "doc_ids": "doc_id",
        "text_hashes": "text_hash",
        "pieces": "piece",
    }
    return pa.table(
        {
            "shard": pa.repeat(pieces["shard"][0], len(token_counts)),
            "sequence": np.arange(len(token_counts), dtype=np.int32),
            "n_tokens": token_counts.astype(np.int32),
            "input_ids": pa.array(map(bytes, input_ids)),
            "position_ids": pa.array(map(bytes, position_ids)),
            "cu_seqlens": pa.ListArray.from_arrays(
                counts_to_offsets(num_bounds), cu_seqlens.astype(np.int32)
            ),
        }
        | {
            name: pa.ListArray.from_arrays(
                piece_offsets, pieces[column].combine_chunks()
            )
            for name, column in lineage_columns.items()
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    length: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per packed sequence, numbered within shards of about ``shard_bytes`` of text.

    ``input_ids`` and ``position_ids`` are rows of the shard's two matrices. Each holds ``length``
    values of the dtype given by ``get_storage_dtype``; the first ``n_tokens`` are not padding.
    Positions reset at each segment, and ``cu_seqlens`` holds the segment boundaries. Segment ``i``
    is piece ``pieces[i]`` of the document identified by ``doc_ids[i]`` and ``text_hashes[i]``.

    Packing is lossless: a document's pieces decode to its text followed by the end-of-document
    token. A null or empty text produces only that token. Null ids are preserved, and duplicate rows
    are packed once per occurrence. Equal-length pieces are ordered by key, so the result does not
    depend on input partitioning unless duplicates of one row fill much of a shard. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    end_id = tokenizer.end_id
    total_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes")
    key_sizes = materialize(
        texts.groupBy(*DOCUMENT_KEY).agg(total_bytes, F.count("*").alias("repeats"))
    ).rows
    num_shards = math.ceil(
        (key_sizes.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
    )
    num_salts = F.least(
        "repeats", F.ceil(F.col("bytes") / (shard_bytes * _SKEW_THRESHOLD))
    ).alias("salts")
    skewed_keys = materialize(
        key_sizes.select(*DOCUMENT_KEY, num_salts).where("salts > 1")
    )

    def pack_group(pieces: pa.Table) -> pa.Table:
        return _pack_shard(pieces, length, end_id)

    pieces = _tokenize_into_pieces(
        skewed_keys.join_to(texts, DOCUMENT_KEY, "left"), tokenizer, length
    )
    shard_id = F.pmod(F.xxhash64(*DOCUMENT_KEY, "salt", "piece"), num_shards).cast(
        "int"
    )
    # Assign shards to partitions round-robin; hash partitioning would distribute them unevenly.
    sharded = pieces.withColumn("shard", shard_id)
    sharded = sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(docs)), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(pack_group, SEQUENCE_SCHEMA)


def write_packed(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write the sequences to ``output_dir`` as Parquet and return the stored table."""
    return publish_table(sequences, output_dir, compression="zstd")


def as_matrix(rows: pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode a binary ``input_ids`` or ``position_ids`` column into a matrix for training."""
    itemsize = len(rows[0].as_py()) // length if len(rows) else 2
    return np.frombuffer(b"".join(rows.to_pylist()), f"<u{itemsize}").reshape(
        -1, length
    )
