"""Removing personal data, and the terms that would give it away, with SQL functions alone.

Patterns find the protected entities. Masking them is not enough where another term, such as a
surname, occurs almost only beside one of them. Following Sánchez and Batet, *C-sanitized: a
privacy model for document redaction and sanitization* (2016), a term's disclosure of an entity is
their pointwise mutual information over the entity's information content. It is 1 if every
document with the term has the entity beside it, and 0 if the two are independent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.arrays import bind, find_all, prefix_scan, with_text_slicer
from flowcast.llm.tables import DOCUMENT_KEY, select_keyed_texts, materialize
from flowcast.sources.workspace import new_scratch_path, scratch_scope

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_LETTER = r"\p{L}\p{M}"
_TERM = rf"[{_LETTER}]{{3,}}+"
_COMPLETE_TERM = rf"(?<=[^{_LETTER}]){_TERM}(?=[^{_LETTER}])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    parts = F.split(value, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_share(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    shares = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_share)
    checksum = F.aggregate(shares, F.lit(0), lambda total, share: total + share)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


# Each kind's pattern, a character that it needs, and the test that a match must pass. The patterns
# start only at the head of a run and never give characters back, which keeps long runs linear.
PII_DETECTORS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15,}+", "", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


def initials(term: Column) -> Column:
    """The class of all terms that begin with the same two letters."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term counts as giving an entity away, and what may stand in its place.

    A term and an entity co-occur in a document if the term lies within ``context`` characters of
    a mention. It is risky if that happens in ``min_documents`` or more and its disclosure reaches
    ``threshold``. It is replaced by its class, ``generalise(term)``, if that discloses less than
    ``class_threshold``, and else removed.
    """

    threshold: float = 0.9
    class_threshold: float = 0.5
    min_documents: int = 2
    context: int = 100
    generalise: Callable[[Column], Column] = initials


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def find_pii_spans(text: Column) -> Column:
    """The spans of the protected entities, by kind and then by start."""

    def spans_of(kind: str) -> Column:
        pattern, needed, is_valid = PII_DETECTORS[kind]
        matches = find_all(F.when(text.contains(needed), text).otherwise(""), pattern)
        valid = F.filter(matches, lambda match: is_valid(match["value"]))
        return F.transform(
            valid, lambda match: _make_span(kind, match, F.lit(f"[{kind.upper()}]"))
        )

    return F.concat(*map(spans_of, PII_DETECTORS))


def _extract_cooccurrences(texts: DataFrame, context: int) -> DataFrame:
    """One row per document, entity and term near it, and one with a null term per entity.

    An entity is stored as a hash, so that the shared folder gets no list of addresses.
    """
    text = F.col("text")

    def mention(cut: Callable[..., Column], span: Column) -> Column:
        start, end = span["start"] + 1, span["end"] + 1
        before = cut(F.greatest(start - context - 1, F.lit(0)), start)
        after = cut(end, end + context + 1)
        near = F.regexp_extract_all(
            F.lower(F.concat_ws(" ", before, after)), F.lit(_COMPLETE_TERM), 0
        )
        terms = F.array_append(near, F.lit(None).cast("string"))
        entity = F.xxhash64(span["kind"], F.lower(cut(start, end)))
        return F.struct(entity.alias("entity"), terms.alias("terms"))

    def mentions(spans: Column) -> Column:
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        found = with_text_slicer(
            padded, lambda cut: F.transform(spans, lambda span: mention(cut, span))
        )
        return F.when(F.size(spans) > 0, found)

    rows = texts.withColumn("row_id", F.monotonically_increasing_id())
    rows = rows.select(
        "row_id", *DOCUMENT_KEY, F.inline(bind(find_pii_spans(text), mentions))
    )
    return (
        materialize(rows)
        .rows.withColumn("term", F.explode("terms"))
        .drop("terms")
        .distinct()
    )


def _find_risky_terms(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each ``entity`` and ``term`` that gives it away, and whether the term's class does too."""
    documents = F.count("*")
    terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0))
    by_term = texts.select(F.explode(terms).alias("term")).groupBy("term")
    by_term = materialize(
        by_term.agg(documents.alias("n_term")), F.octet_length("term")
    )
    counts = materialize(
        mentions.groupBy("entity", "term").agg(documents.alias("n_pair"))
    ).rows
    by_entity = materialize(
        counts.where("term IS NULL").selectExpr("entity", "n_pair AS n_entity")
    )

    general = policy.generalise(F.col("term")).alias("class")
    pairs = counts.where("term IS NOT NULL").select("*", general)
    by_class = by_term.rows.groupBy(general).agg(F.sum("n_term").alias("n_class"))
    class_pairs = pairs.groupBy("entity", "class").agg(
        F.sum("n_pair").alias("n_class_pair")
    )

    total = texts.count()

    def disclosure(together: str, alone: str) -> Column:
        information = F.log(total / F.col("n_entity"))
        return 1 + F.try_divide(F.log(F.col(together) / F.col(alone)), information)

    risky = by_term.join_to(
        pairs.where(F.col("n_pair") >= policy.min_documents), ["term"]
    )
    risky = by_entity.join_to(risky, ["entity"])
    risky = risky.where(disclosure("n_pair", "n_term") >= policy.threshold)
    risky = materialize(by_class, F.octet_length("class")).join_to(
        risky, ["class"], "left"
    )
    risky = materialize(class_pairs, F.octet_length("class")).join_to(
        risky, ["entity", "class"], "left"
    )
    is_safe = disclosure("n_class_pair", "n_class") < policy.class_threshold
    return risky.select(
        "entity", "term", F.coalesce(~is_safe, F.lit(True)).alias("is_removed")
    )


def _build_replacement_maps(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For the documents that need any, a map from their risky terms to what replaces them."""
    mentions = _extract_cooccurrences(texts, policy.context)
    risky = materialize(
        _find_risky_terms(texts, mentions, policy), F.octet_length("term")
    )
    replacement = F.when(F.col("is_removed"), REDACTION_PLACEHOLDER).otherwise(
        policy.generalise(F.col("term"))
    )
    return (
        risky.join_to(mentions, ["entity", "term"])
        .groupBy(*DOCUMENT_KEY, "term")
        .agg(F.max("is_removed").alias("is_removed"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", replacement))).alias(
                "risky"
            )
        )
    )


def _find_term_spans(text: Column, risky: Column) -> Column:
    spans = F.transform(
        find_all(F.when(risky.isNotNull(), text).otherwise(""), _TERM),
        lambda match: _make_span(
            TERM_KIND, match, F.try_element_at(risky, F.lower(match["value"]))
        ),
    )
    return F.filter(spans, lambda span: span["replacement"].isNotNull())


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced. A span inside another one goes with that one."""

    def sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def rewrite(ordered: Column, done: Column, cut: Callable[..., Column]) -> Column:
        def up_to_end(span: Column, place: Column) -> Column:
            kept = cut(done[place], F.greatest(span["start"], done[place]))
            return F.when(
                span["end"] > done[place], F.concat(kept, span["replacement"])
            )

        rest = cut(F.element_at(done, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, up_to_end), ""), rest)

    def in_order(ordered: Column) -> Column:
        return bind(
            prefix_scan(ordered["end"], F.greatest),
            lambda done: with_text_slicer(
                text, lambda cut: rewrite(ordered, done, cut)
            ),
        )

    ordered = F.sort_array(F.transform(spans, sort_key))["span"]
    return F.when(F.size(spans) == 0, text).otherwise(bind(ordered, in_order))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """``doc_id``, ``spans`` and the sanitised ``text`` of every row.

    A span has a ``kind``, ``start`` and ``end`` in code points of the original text, and its
    ``replacement``. The protected kinds come first and then the risky terms, each by start. A
    risky term goes wherever it occurs in a document that has it beside the entity, so documents
    without personal data never change. The counts cover all documents.

    A null text counts as empty, and texts may have any length. Null ids stay null. Repeated rows
    count as documents of their own and get the same result. An entity that every document
    mentions carries no information, so no term reveals it. Other columns are ignored, and an
    empty table gives an empty one.
    """
    text = F.col("text")
    texts = select_keyed_texts(docs).withColumn(
        "text", F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
    spans = F.concat(find_pii_spans(text), _find_term_spans(text, F.col("risky")))
    path = new_scratch_path(docs.sparkSession, "replacements")
    with scratch_scope(docs.sparkSession):
        maps = materialize(
            _build_replacement_maps(texts, policy),
            4 * F.octet_length(F.to_json("risky")),
            path,
        )
    found = maps.join_to(texts, DOCUMENT_KEY, "left").withColumn("spans", spans)
    return found.select(
        "doc_id", "spans", _replace_spans(text, F.col("spans")).alias("text")
    )
