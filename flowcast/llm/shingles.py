"""Task-local word shingling, with MinHash signatures and exact pairwise Jaccard similarity.

Texts are lowercased and split on whitespace. A text shorter than the shingle width, including an
empty one, forms a single shingle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from flowcast.llm.words import (
    counts_to_offsets,
    hash_windows,
    hash_words,
    ranges,
    sorted_distinct,
    split_words,
)

_BITSET_BATCH_WORDS = 1 << 20


class Shingles(NamedTuple):
    """A batch of texts encoded as indices into ``vocabulary``. Index 0 pads short texts.

    ``starts`` holds the offset of each shingle, and ``counts`` the number of shingles per text.
    """

    vocabulary: list[bytes]
    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        words = split_words(pc.utf8_lower(texts))
        vocab, word_ids = words.distinct()
        lengths = np.diff(words.bounds)
        padding = np.maximum(width - lengths, 0)
        padded_ids = np.insert(word_ids + 1, np.repeat(words.bounds[1:], padding), 0)
        counts = lengths + padding - width + 1
        starts = ranges(counts_to_offsets(lengths + padding)[:-1], counts)
        return cls([b"", *vocab], padded_ids, starts, counts, width)

    def sketch(self, num_hashes: int, seed: int) -> tuple[list[bytes], np.ndarray]:
        """Return each text's 128-bit fingerprint and MinHash signature (16 bits per value)."""
        word_hashes = hash_words(self.vocabulary)[self.words]
        offsets = counts_to_offsets(self.counts)[:-1]
        texts = np.split(word_hashes, self.starts[offsets[1:]])
        hashes = (hash_windows(word_hashes, self.width)[self.starts] | 1).astype(
            np.uint32
        )
        multipliers = np.random.default_rng(seed).integers(
            1 << 32, size=num_hashes, dtype=np.uint32
        )
        minhashes = [
            np.minimum.reduceat(hashes * factor, offsets) >> 1
            for factor in multipliers | 1
        ]
        return list(map(xxhash.xxh3_128_digest, texts)), np.stack(minhashes, 1).astype(
            np.uint16
        )

    def _sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text id, shingle id) pairs. Ids are exact, with no hash collisions."""
        windows = sliding_window_view(self.words, self.width)[self.starts]
        binary_type = pa.binary(windows.itemsize * self.width)
        shingles = pa.Array.from_buffers(
            binary_type, len(windows), [None, pa.py_buffer(windows)]
        )
        return self._once_per_text(shingles.dictionary_encode().indices.to_numpy())

    def _once_per_text(self, shingle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        return np.divmod(sorted_distinct(text_ids << 32 | shingle_ids), 1 << 32)

    def hashed_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text id, shingle hash) pairs. Hashes are stable across tasks."""
        hashes = hash_windows(hash_words(self.vocabulary)[self.words], self.width)[
            self.starts
        ]
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        text_ids, shingle_ids = self._once_per_text(encoded.indices.to_numpy())
        return text_ids, encoded.dictionary.to_numpy()[shingle_ids]

    def least_similarity(self, sample_size: int) -> np.ndarray:
        """Return per-text bounds, where a pair's similarity is at least the smaller of its two.

        The centroid is the set of shingles found in a majority of the first ``sample_size`` texts.
        Two texts containing a and b of its c shingles share at least a + b - c. Bounds from
        separate calls can therefore be combined if they use the same sample texts.
        """
        text_ids, shingle_ids = self._sets()
        in_centroid = 2 * np.bincount(shingle_ids, text_ids < sample_size) > sample_size
        min_overlap = (
            2 * np.bincount(text_ids, in_centroid[shingle_ids]) - in_centroid.sum()
        )
        return min_overlap / (2 * np.bincount(text_ids) - min_overlap)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity per pair of text ids. A pair's ids must differ.

        Each text is encoded as a bitset over the shingles that occur in more than one text, so
        comparing near-duplicates takes only a few machine words.
        """
        text_ids, shingle_ids = self._sets()
        sizes = np.bincount(text_ids)

        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        shingle_ids = shingle_ids[is_shared[shingle_ids]]
        bit_positions = (np.cumsum(is_shared) - 1)[shingle_ids].astype(np.uint64)
        bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(bits, (text_ids, bit_positions // 64), 1 << bit_positions % 64)

        overlap = np.empty(len(left), np.int64)
        batch_size = _BITSET_BATCH_WORDS // bits.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlap[batch] = np.bitwise_count(
                bits[left[batch]] & bits[right[batch]]
            ).sum(axis=1)
        return overlap / (sizes[left] + sizes[right] - overlap)
