"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from flowcast.llm import queries
from flowcast.llm.pii import sanitise
from tests.llm.support import (
    collect_by_id,
    generate_text,
    collect_records,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "x",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "1.2.3.4",
        "256",
        "007",
        "é",
    ]
    fragments += [
        "4111 1111-11111111",
        "4111111111111111",
        "12345678",
        "\N{GRINNING FACE}",
        "\n",
    ]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(3_000)
    ]
    results_by_id = collect_by_id(sanitise(table(spark, rows)))
    for doc_id, text in rows:
        spans = [
            (s["kind"], s["start"], s["end"]) for s in results_by_id[doc_id]["spans"]
        ]
        assert [span for span in spans if span[0] != "term"] == find_reference_spans(
            text
        ), text


def test_query_hashes_spans_without_python_udfs(spark, small_dir):
    result_df = queries.personal_data(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    results_by_id = collect_by_id(result_df)
    for doc in collect_records(queries.load(spark, small_dir, "documents")):
        row, spans = results_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans)
        assert row["n_ip"] == sum(kind == "ip" for kind, _, _ in spans)
        assert (row["sanitised"] == doc["text"]) == (not spans)


def test_generalises_or_redacts_quasi_identifiers(spark, no_broadcast):
    clean_rows = [
        (n, f"write to the market {generate_text(n, 20)}") for n in range(200)
    ]
    padding = "x " * 100
    repeated_entity_rows = [
        (1000 + n, f"write Marlowe of Quexton, jm@example.org {padding}MARLOWE")
        for n in (0, 1)
    ]
    single_mention_rows = [(1002, "write to Zebedee, z@example.org")]
    results_by_id = collect_by_id(
        sanitise(table(spark, clean_rows + repeated_entity_rows + single_mention_rows))
    )
    assert (
        results_by_id[1000]["text"] == f"write ma* of [REDACTED], [EMAIL] {padding}ma*"
    )
    assert [span["kind"] for span in results_by_id[1001]["spans"]] == [
        "email",
        "term",
        "term",
        "term",
    ]
    assert results_by_id[1002]["text"] == "write to Zebedee, [EMAIL]"
    assert all(results_by_id[doc_id]["text"] == text for doc_id, text in clean_rows)


def test_handles_edge_case_rows(spark):
    long_runs_text = "a" * 200_000 + " @ " + "1" * 200_000 + ". +" + "2 " * 100_000
    many_emails_text = " ".join(f"u{n}@example.org" for n in range(3_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "+1 20.30.40.50 x"),
        (4, long_runs_text),
        (5, many_emails_text),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows + 2 * [(6, "a@b.c")]), "spans", "risky", "term"
    )
    masked_text = " ".join(3_000 * ["[EMAIL]"])
    expected = [
        (1, ""),
        (2, ""),
        (None, "[PHONE] x"),
        (4, long_runs_text),
        (5, masked_text),
    ]
    assert_rows(sanitise(docs_df).drop("spans"), expected + 2 * [(6, "[EMAIL]")])
    assert_rows(sanitise(table(spark, [])), [])


def test_keeps_context_terms_when_entity_appears_in_every_document(spark):
    docs_df = table(spark, [(n, "from help@example.org") for n in range(3)])
    assert {row["text"] for row in collect_records(sanitise(docs_df))} == {
        "from [EMAIL]"
    }
