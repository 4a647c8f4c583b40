"""Queries that run each operator on the full tables of a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm import pii
from flowcast.llm.chat import (
    format_conversations,
    extract_span_texts,
    parse_turns,
    text_parts,
)
from flowcast.llm.decontamination import find_contamination
from flowcast.llm.html_text import extract_text
from flowcast.llm.jaccard_join import cluster_similar_documents
from flowcast.llm.mixing import Mix, mix_sources
from flowcast.llm.neighbours import nearest_neighbours
from flowcast.llm.packing import BytePairTokenizer, pack_documents, write_packed
from flowcast.llm.quality import QualityModel, fit_classifier, score_documents
from flowcast.llm.token_counts import count_tokens, read_vocabulary
from flowcast.queries import resolve_output_path

WORD_PIECE_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.3
QUERY_EVERY, NEIGHBOURS = 20, 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").where(~is_held_out())
    return fit_classifier(load(spark, data_dir, "documents"), labels)


def build_default_mix(docs: DataFrame) -> Mix:
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and WordPiece tokens in each document."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizers))
    return count_tokens(load(spark, data_dir, "documents"), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a source mix budget of 1.5x the corpus size."""
    return build_default_mix(load(spark, data_dir, "documents")).words_taken()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, PII spans and sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PII_DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*pii.PII_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(pii.TERM_KIND)).cast("long").alias("n_term"),
        F.col("text").alias("sanitised"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns, then hash the turns and loss-span text parsed from the result.

    Each digest covers a whole conversation, so its formatted segments are concatenated here.
    """
    segments = format_conversations(
        conversations.withColumn("parts", text_parts(F.col("text")))
    )
    lines = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed_segment = F.struct(
        "segment",
        lines.alias("turns"),
        F.array_join(extract_span_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
    )
    per_conversation = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    turns = F.flatten("segments.turns")
    loss_text = F.array_join("segments.loss", "")
    return per_conversation.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        *["formatted_chars", "n_attachments", "n_tokens"],
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = load(spark, data_dir, "documents")
    return score_documents(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(load(spark, data_dir, "pages"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        *["doc_id", "n_words", "n_hit"],
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        *["contaminated", "longest_match", "longest_start"],
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = cluster_similar_documents(load(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack all documents into token id sequences, write them to ``output`` and read them back."""
    tokenizer = BytePairTokenizer.read(
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizers)
    )
    sequences = pack_documents(load(spark, data_dir, "documents"), tokenizer)
    return write_packed(sequences, resolve_output_path(spark, output))
