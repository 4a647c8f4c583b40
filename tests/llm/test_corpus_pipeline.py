from collections import Counter

import pytest

import corpus_pipeline
from flowcast.sources.workspace import materialize
from tests.llm.support import (
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
CLEAN = range(60)
JUNK = range(100, 130)
COPIES = range(200, 203)
LEAKED = 300


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic corpus seeded with low-quality text, duplicates and a benchmark passage."""
    texts = {n: generate_text(n, 80) for n in CLEAN}
    texts |= {n: generate_text(n, 80).replace(" ", "$$$ ") for n in JUNK}
    texts |= dict(
        zip(COPIES, [texts[0], f"{texts[1]} end", f"start {texts[1]}"], strict=True)
    )
    texts |= {
        LEAKED: f"{generate_text(300, 60)} {generate_text(999, 20)}",
        None: generate_text(301, 20_000),
        400: None,
    }
    rows = [(n, text, ["a", "b", None][(n or 0) % 3]) for n, text in texts.items()]
    labels = [(n, int(n in CLEAN)) for n in [*CLEAN, *JUNK]]
    tables = {
        "documents": add_conflicting_columns(
            table(spark, [*rows, rows[2]], SCHEMA), "score", "key", "size"
        ),
        "labels": table(spark, labels, "doc_id BIGINT, quality INT"),
        "benchmark": table(
            spark, [(1, generate_text(999, 20))], "item_id BIGINT, text STRING"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        rows.write.parquet(f"{corpus_dir}/full/{name}.parquet")
        rows.limit(0).write.parquet(f"{corpus_dir}/empty/{name}.parquet")
    return corpus_dir


def test_each_stage_outputs_expected_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/full/documents.parquet")
    columns, id_counts_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, f"{data_dir}/full"))
        assert docs_df.columns == columns
        id_counts_by_stage[name] = Counter(
            row["doc_id"] for row in collect_records(docs_df) if row["text"]
        )

    assert id_counts_by_stage["quality_classifier"] == Counter(
        [*CLEAN, 2, *COPIES, LEAKED, None]
    )
    assert id_counts_by_stage["jaccard_join"] == Counter([*CLEAN, LEAKED, None])
    assert id_counts_by_stage["decontamination"] == Counter([*CLEAN, None])
    assert set(id_counts_by_stage["source_mixing"]) <= set(
        id_counts_by_stage["decontamination"]
    )
    assert set(id_counts_by_stage["source_mixing"].values()) == {1, 2}

    corpus_pipeline.main([f"{data_dir}/full", f"{data_dir}/packed"])
    sequences_df = spark.read.parquet(f"{data_dir}/packed")
    first_segments_df = sequences_df.selectExpr(
        "inline(arrays_zip(doc_ids, pieces))"
    ).where("pieces = 0")
    assert (
        Counter(row["doc_ids"] for row in collect_records(first_segments_df))
        == id_counts_by_stage["source_mixing"]
    )


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/empty").count() == 0
