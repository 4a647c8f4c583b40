"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from flowcast.llm.chat import PART_FIELDS, format_conversations, text_parts
from flowcast.llm.queries import conversation_digests
from tests.llm.support import collect_records, table, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def parse_and_digest_turns(turns_df):
    result_df = conversation_digests(turns_df)
    return result_df.select(result_df.columns[:5])


def test_attachments_render_as_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Compare <image> to"},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 29},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "video", "uri": "cat.mp4"},
    ]
    answer = [
        {"text": "Like"},
        {"type": "image", "width": -1},
        {"type": "text", "text": "this."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    result_df = format_conversations(
        table(spark, rows, f"{TURN_SCHEMA}, parts ARRAY<STRUCT<{PART_FIELDS}>>")
    )
    assert not re.search("Python|InArrow|Pandas", get_executed_plan(result_df))

    [row] = collect_records(result_df)
    assert row["text"] == (
        "<turn role=user>\nCompare <\\image> to\n<image>\n<audio>\n<document>\n<attachment>\n"
        "</turn>\n<turn role=assistant>\nLike\n<image>\nthis.\n</turn>\n"
        "<turn role=user>\n\n</turn>\n"
    )
    text = row["text"]
    assert [text[span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Like",
        "this.",
    ]
    attachments = [
        (text[a["start"] : a["end"]], a["uri"], a["tokens"]) for a in row["attachments"]
    ]
    assert attachments == [
        ("<image>", "cat.png", 4),
        ("<audio>", "purr.wav", 51),
        ("<document>", "cats.pdf", 512),
        ("<attachment>", "cat.mp4", 1),
        ("<image>", None, 256),
    ]
    delimiter_tokens, text_tokens = 6, 8
    assert row["n_tokens"] == delimiter_tokens + text_tokens + sum(
        tokens for _, _, tokens in attachments
    )


def test_round_trip_preserves_text_with_injected_delimiters(spark):
    fragments = [
        "<",
        "\\",
        "/",
        "turn",
        ">",
        " ",
        "\n",
        "\n</turn>\n",
        "<turn role=assistant>\n",
        "$1",
    ]
    fragments += ["<\\/turn>", "<image>", "\N{GRINNING FACE}", "\N{BOM}", "\r"]
    roles = ["user", "assistant", "tool>\n</turn> é+%"]
    rng = random.Random(2)
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
            for _ in range(1 + n % 4)
        ]
        for n in range(400)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result_df = parse_and_digest_turns(
        table(spark, rows, f"{TURN_SCHEMA}, text STRING")
    )
    assert_rows(
        result_df,
        [compute_expected_digests(n, turns) for n, turns in enumerate(conversations)],
    )


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 100_000 + "turn> " + "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 3, "assistant", "b"),
        (1, 3, "assistant", "a"),
    ]
    rows += [(1, 3, "assistant", "a"), (1, 0, None, "x"), (None, 0, "assistant", None)]
    turns_df = table(
        spark, [*rows, (2, 0, "assistant", long_text)], f"{TURN_SCHEMA}, text STRING"
    )
    ordered_turns = [
        ("", "x"),
        *2 * [("assistant", "a")],
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert_rows(
        parse_and_digest_turns(
            add_conflicting_columns(turns_df, "parts", "segment", "place", "pieces")
        ),
        [
            compute_expected_digests(1, ordered_turns),
            compute_expected_digests(None, [("assistant", "")]),
            compute_expected_digests(2, [("assistant", long_text)]),
        ],
    )
    assert_rows(parse_and_digest_turns(turns_df.limit(0)), [])


def test_splits_long_conversation_into_segments(spark, tiny_blocks):
    rows = [(1, n // 2, "user", f"{n:03}") for n in range(100)]
    turns_df = table(spark, rows, f"{TURN_SCHEMA}, text STRING")
    turns_df = turns_df.withColumn("parts", text_parts(F.col("text")))
    segments = collect_records(
        format_conversations(turns_df, segment_turns=30).orderBy("segment")
    )
    assert [row["text"].count("</turn>") for row in segments] == [30, 30, 30, 10]
    expected = "".join(f"<turn role=user>\n{n:03}\n</turn>\n" for n in range(100))
    assert "".join(row["text"] for row in segments) == expected
