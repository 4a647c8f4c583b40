"""WordPiece token counting with a linear-time longest-match automaton.

The algorithm follows Song et al., *Fast WordPiece Tokenization* (2021). Only counts are needed,
so each trie node stores the number of pieces its failure link pops rather than the pieces.
"""

from collections import deque
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from flowcast.llm.tables import Batches, select_keyed_texts, map_texts
from flowcast.llm.words import split_words

# A word is one punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
WORD_PATTERN = r"[^\s\p{P}!-/:-@\[-`{-~]+|\S"

_WORD_START, _WORD_INSIDE = 0, 1
_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 18


class Vocabulary(NamedTuple):
    """Word-initial pieces (``first``) and continuation pieces (``later``)."""

    first: frozenset[str]
    later: frozenset[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece ``.model``, or a list of pieces with ``##``-prefixed continuations.

    A SentencePiece piece is word-initial if it starts with the word boundary marker, and a
    continuation otherwise. Single characters can be both.
    """
    if Path(path).suffix != ".model":
        pieces = set(Path(path).read_text(encoding="utf-8").split())
        continuations = {piece for piece in pieces if piece.startswith("##")}
        return Vocabulary(
            frozenset(pieces - continuations),
            frozenset(piece[2:] for piece in continuations),
        )

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial = (
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    )
    return Vocabulary(
        frozenset(initial), frozenset(piece for piece in pieces if piece[0] != "▁")
    )


class LongestMatchAutomaton:
    """Counts a word's greedy longest-match pieces in a single pass over its characters.

    The trie has separate roots for word-initial and continuation pieces. When a character has no
    transition, the failure link points to the suffix left after popping the longest matched pieces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.first
        }
        terminal_nodes |= {
            self._insert(_WORD_INSIDE, piece) for piece in vocabulary.later
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_INSIDE, 1
                else:
                    self._failure[node], self._popped[node] = self._follow(
                        self._failure[parent], self._popped[parent], character
                    )
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _follow(
        self, node: int | None, count: int, character: str
    ) -> tuple[int | None, int]:
        """Consume one character and return the next node (or None) and the updated piece count."""
        while node is not None:
            if child := self._children[node].get(character):
                return child, count
            node, count = self._failure[node], count + self._popped[node]
        return None, count

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching fails."""
        node, count = _WORD_START, 0
        for character in word:
            node, count = self._follow(node, count, character)
        while node not in (None, _WORD_INSIDE):
            node, count = self._failure[node], count + self._popped[node]
        return None if node is None else count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts have no length
    limit. Null and empty texts count as 0, null ids stay null, and duplicate rows are counted
    separately. Other columns are ignored, and empty input produces empty output.
    """

    def count_chunks(chunks: Batches) -> Batches:
        automaton = LongestMatchAutomaton(vocabulary)
        find_words = regex.compile(WORD_PATTERN).findall

        @lru_cache(_WORD_CACHE_SIZE)
        def get_counts(raw_word: bytes) -> tuple[int, int, int]:
            counts = [
                automaton.count(word)
                for word in find_words(raw_word.decode(errors="replace"))
            ]
            return (
                len(counts),
                sum(n_pieces or 1 for n_pieces in counts),
                counts.count(None),
            )

        for chunk in chunks:
            raw_words = split_words(chunk["text"])
            distinct_words, word_ids = raw_words.distinct()
            stats = np.array(
                [get_counts(raw_word) for raw_word in distinct_words], np.int64
            ).reshape(-1, 3)
            sums = [raw_words.sum_by_text(column[word_ids]) for column in stats.T]
            yield pa.record_batch([chunk["doc_id"], *sums], output_cols)

    output_cols = ["doc_id", "n_words", "n_tokens", "n_unknown"]
    schema = ", ".join(f"{name} BIGINT" for name in output_cols)
    return map_texts(
        select_keyed_texts(docs).drop("text_hash"), count_chunks, schema, _CHUNK_BYTES
    )
