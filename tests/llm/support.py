"""Synthetic documents and DataFrame helpers for the corpus operator tests."""

import random

from pyspark.sql import functions as F

from flowcast.sources.tables import create_small_dataframe

WORDS = [
    f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiouäé" for c in "bdfgklmnprst"
]


def generate_text(seed, length):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def table(spark, rows, schema="doc_id BIGINT, text STRING", partitions=3):
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    names = ["text_hash", "document", "text.length", *names]
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_records(df)}
