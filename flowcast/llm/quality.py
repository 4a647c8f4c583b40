"""A quality classifier on learned subword embeddings.

The model follows Joulin et al., *Bag of Tricks for Efficient Text Classification* (2017). Words,
their character n-grams and word bigrams are hashed to rows of an embedding table. A word's
vector is the mean of its own row and those of its n-grams. A document's vector is the mean over
its words and bigrams, and a softmax layer maps it to the probability of label 1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.tables import Batches, select_keyed_texts, map_rows, map_texts
from flowcast.llm.words import TokenizedTexts, hash_windows, hash_words, split_words

_CHUNK_BYTES = 1 << 19
# Shared embedding rows: one for all repeated-word bigrams, one for all start-of-text bigrams.
_REPEAT_ROW, _OPENING_ROW = 0, 1


@dataclass(frozen=True)
class ClassifierSettings:
    """Model hyperparameters and limits on the training sample.

    The sample is the first ``max_examples`` labelled documents, ordered by a hash of their ids.
    If their total text size exceeds ``max_sample_bytes``, the longest are dropped. Training runs
    enough full epochs to reach ``updates`` steps.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    updates: int = 24_000
    learning_rate: float = 4.0
    max_examples: int = 4_000
    max_sample_bytes: int = 32 << 20
    seed: int = 0


class _Features(NamedTuple):
    """Hashed features of a word sequence, as row indices into the embedding table.

    ``places`` maps each word to its index among the distinct words. Embedding row ``rows[i]``
    contributes to distinct word ``owners[i]`` with weight ``shares[i]``. ``pair_rows`` has one
    entry per word, for the bigram ending at that word.
    """

    places: np.ndarray
    owners: np.ndarray
    rows: np.ndarray
    shares: np.ndarray
    pair_rows: np.ndarray


def _extract_features(words: TokenizedTexts, settings: ClassifierSettings) -> _Features:
    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(settings.buckets)).astype(np.int32)

    vocab, word_ids = words.distinct()
    word_hashes = hash_words(vocab)
    # The surrounding spaces act as word boundary markers in the n-grams.
    joined = b" ".join([b"", *vocab, b""]).decode(errors="replace") if vocab else ""
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_to_word = np.cumsum(code_points == ord(" ")) - 1

    feature_word_ids = [np.arange(len(vocab))]
    hashes = [word_hashes]
    for size in settings.ngram_sizes:
        ngrams = hash_windows(code_points, size)
        first = char_to_word[: len(ngrams)]
        penultimate = char_to_word[size - 2 :][: len(ngrams)]
        within_word = np.flatnonzero(first == penultimate)
        feature_word_ids.append(first[within_word])
        hashes.append(ngrams[within_word])
    feature_word_ids = np.concatenate(feature_word_ids)

    bigram_rows = np.full(len(word_ids), _OPENING_ROW, np.int32)
    bigram_buckets = to_bucket(hash_windows(word_hashes[word_ids], 2))
    bigram_rows[1:] = np.where(
        word_ids[1:] == word_ids[:-1], _REPEAT_ROW, bigram_buckets
    )
    bigram_rows[words.bounds[words.bounds < len(word_ids)]] = _OPENING_ROW
    weights = (1 / np.bincount(feature_word_ids))[feature_word_ids]
    return _Features(
        word_ids,
        feature_word_ids,
        to_bucket(np.concatenate(hashes)),
        weights,
        bigram_rows,
    )


def compute_embedding_weights(
    text: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows used by a single text and their weights in its vector."""
    features = _extract_features(split_words(text), settings)
    word_weights = features.shares * np.bincount(features.places)[features.owners]
    weights = np.concatenate([word_weights, np.ones(len(features.places))])
    rows, inverse = np.unique(
        np.concatenate([features.rows, features.pair_rows]), return_inverse=True
    )
    return rows, (np.bincount(inverse, weights) / max(weights.sum(), 1)).astype(
        np.float32
    )


@dataclass(frozen=True)
class QualityModel:
    """An embedding table and a softmax layer with one column each for labels 0 and 1."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> "_Scorer":
        """Build a scorer with one scalar per row, as averaging commutes with the output layer."""
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return _Scorer(self.settings, margins, float(self.bias[1] - self.bias[0]))


class _Scorer(NamedTuple):
    settings: ClassifierSettings
    margins: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        features = _extract_features(words, self.settings)
        word_margins = np.bincount(
            features.owners, features.shares * self.margins[features.rows]
        )
        sums = words.sum_by_text(
            word_margins[features.places] + self.margins[features.pair_rows]
        )
        margin = self.bias + sums / np.maximum(2 * np.diff(words.bounds), 1)
        return (1 + np.tanh(margin / 2)) / 2


def train(
    texts: pa.Array, targets: Sequence[float], settings: ClassifierSettings
) -> QualityModel:
    """Minimise cross-entropy by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    examples = [
        compute_embedding_weights(texts[row : row + 1], settings)
        for row in range(len(texts))
    ]
    target_probs = np.array(
        [(1 - target, target) for target in targets], np.float32
    ).reshape(-1, 2)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.standard_normal((settings.dimensions, 2), np.float32)
    bias = np.log(target_probs.sum(axis=0) + 1)

    epochs = math.ceil(settings.updates / len(examples)) if examples else 0
    order = [row for _ in range(epochs) for row in rng.permutation(len(examples))]
    for step, example_idx in enumerate(order):
        rows, weights = examples[example_idx]
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        exp_logits = np.exp(logits - logits.max())
        learning_rate = settings.learning_rate * (1 - step / len(order))
        error = learning_rate * (
            target_probs[example_idx] - exp_logits / exp_logits.sum()
        )
        embeddings[rows] = vectors + np.outer(weights, output @ error)
        # Embedding updates are sparse, but every example updates this layer, so use a smaller step.
        output += np.outer(hidden, error) / 100
        bias += error / 100
    return QualityModel(settings, embeddings, output, bias)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train on a bounded sample of full texts. ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    Text is the only input feature. Other label values, null ids and labels without a document are
    ignored. Duplicate ids use their mean label and their lexicographically smallest text. With no
    training examples, every text scores 0.5.
    """
    texts = select_keyed_texts(docs)
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
        .limit(settings.max_examples)
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    sample = (
        texts.join(F.broadcast(targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "bytes", F.sum(text_bytes).over(Window.orderBy(text_bytes, "doc_id"))
        )
        .where(F.col("bytes") <= settings.max_sample_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        sample["text"].combine_chunks(), sample["target"].to_pylist(), settings
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, per row, without a shuffle.

    Texts are never truncated. Null and empty texts are scored from the bias alone. Null ids stay
    null, and identical texts get identical scores. Other columns are ignored, and empty input
    produces empty output.
    """
    scorer = model.scorer()

    def score_chunks(chunks: Batches) -> Batches:
        for chunk in chunks:
            yield pa.record_batch(
                [chunk["doc_id"], scorer(chunk["text"])], ["doc_id", "score"]
            )

    texts = select_keyed_texts(docs).drop("text_hash")
    return map_texts(texts, score_chunks, "doc_id BIGINT, score DOUBLE", _CHUNK_BYTES)


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``score_documents`` score is at least ``threshold``, with all columns."""
    scorer = model.scorer()

    def filter_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return chunk.filter(scorer(chunk["text"]) >= threshold)

    return map_rows(docs, filter_chunk, _CHUNK_BYTES)
