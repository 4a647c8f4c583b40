import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowcast.llm import quality, queries
from flowcast.llm.quality import (
    ClassifierSettings,
    fit_classifier,
    filter_by_score,
    score_documents,
)
from tests.llm.support import (
    collect_by_id,
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows

FAST_SETTINGS = ClassifierSettings(buckets=1 << 14, updates=1_500)
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 30).replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (n, generate_text(n, 30) if n % 3 else generate_corrupted_text(n))
        for n in range(60)
    ] + [(60, None), (None, "x")]
    labels = [(n, int(n % 3 > 0)) for n in range(61)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    return table(spark, docs), add_conflicting_columns(
        table(spark, labels, LABEL_SCHEMA), "text", "target"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_classifier(*examples, FAST_SETTINGS)


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = collect_records(queries.load(spark, medium_dir, "labels"))
    held_out = [
        (scores[row["doc_id"]], row)
        for row in labels
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean([scored["predicted"] == row["quality"] for scored, row in held_out])
        >= 0.95
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())


def test_held_out_labels_are_excluded_from_training(
    spark, examples, tmp_path, monkeypatch
):
    docs, labels = examples
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(quality, "train", lambda texts, *_: set(texts.to_pylist()))
    training_texts = queries.train_quality_model(spark, str(tmp_path))
    docs_with_id = collect_records(docs.where("doc_id IS NOT NULL"))
    assert training_texts == {
        row["text"] for row in docs_with_id if zlib.crc32(b"%d" % row["doc_id"]) % 5
    }


def test_scores_match_softmax_of_averaged_embeddings(model):
    texts = pa.array(
        [
            generate_text(70, 40),
            None,
            generate_corrupted_text(71),
            "é",
            "la la la",
            "",
            generate_text(72, 2),
        ]
    )
    for i, score in enumerate(model.scorer()(texts)):
        indices, weights = quality.compute_embedding_weights(
            texts[i : i + 1], FAST_SETTINGS
        )
        exp_logits = np.exp(
            weights @ model.embeddings[indices] @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_model_is_independent_of_partitioning(examples, model):
    refitted = fit_classifier(*(df.repartition(7) for df in examples), FAST_SETTINGS)
    assert np.array_equal(refitted.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(examples, monkeypatch):
    monkeypatch.setattr(
        quality, "train", lambda texts, *_: texts.fill_null("").to_pylist()
    )
    assert len(fit_classifier(*examples, replace(FAST_SETTINGS, max_examples=9))) == 9
    texts = fit_classifier(*examples, replace(FAST_SETTINGS, max_sample_bytes=1_000))
    assert 800 < len("".join(texts).encode()) <= 1_000


def test_handles_edge_case_rows(spark, model):
    text_with_corrupted_tail = (
        generate_text(80, 2_000) + 3_000 * f" {generate_corrupted_text(81)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, generate_corrupted_text(82)),
        (4, text_with_corrupted_tail),
        *2 * [(5, generate_text(83, 50))],
    ]
    docs = add_conflicting_columns(table(spark, rows), "score")
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_id(score_documents(docs, model)).items()
    }
    assert 0 < scores[1] == scores[2] < 1
    assert max(scores[None], scores[4]) < 0.1 < 0.9 < scores[5]
    assert_rows(
        filter_by_score(docs, model, 0.9), docs.where(F.col("doc_id") == 5).collect()
    )


def test_handles_empty_tables(spark):
    untrained = fit_classifier(
        table(spark, []), table(spark, [], LABEL_SCHEMA), FAST_SETTINGS
    )
    assert_rows(score_documents(table(spark, [(1, "any text")]), untrained), [(1, 0.5)])
    assert_rows(score_documents(table(spark, []), untrained), [])
