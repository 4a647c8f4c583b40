"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, regardless of column names. Every stage processes full texts of any length and returns an
empty DataFrame for empty input. Null ids are treated like any other id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowcast.llm import queries
from flowcast.llm.decontamination import remove_contaminated
from flowcast.llm.jaccard_join import remove_near_duplicates
from flowcast.llm.packing import BytePairTokenizer, pack_documents, write_packed
from flowcast.llm.quality import filter_by_score
from flowcast.session import build_session
from flowcast.sources.workspace import new_scratch_path, scratch_scope, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null and empty texts are scored by the classifier's bias alone. Duplicate rows are kept or
    dropped together, and the threshold is inclusive.
    """
    return filter_by_score(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null and empty texts form a single group, and identical rows collapse to one. Null ids sort
    last, and ties on id are broken by the text hash.
    """
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir`` by 5% or more.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, queries.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source is close to its target.

    Texts with no words are dropped, and a null source is treated as a separate source. Duplicate
    rows are sampled individually. Sampling uses a seeded hash, so it is deterministic.
    """
    return queries.build_default_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the token ids into fixed-length sequences.

    A null or empty text yields only the end-of-text token, and duplicate rows are each packed.
    Chunks of equal length are ordered by id.
    """
    tokenizer = BytePairTokenizer.read(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_FILE)
    )
    return pack_documents(docs, tokenizer)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to scratch Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the packed sequences")
    args = parser.parse_args(argv)
    write_packed(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
