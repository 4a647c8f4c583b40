r"""Formatting conversations of typed content parts for training, with SQL functions alone.

A turn holds a list of text, image, audio and document parts, and is written as::

    <turn role=user>
    What is on this picture?
    <image>
    </turn>

A text that contains one of these marks gets a backslash after its ``<``, or one more if it has
some there already: ``</turn>`` becomes ``<\/turn>``. So no text can forge a turn or an attachment,
other text stays as it is, and taking one backslash away restores the original.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowcast.llm.arrays import bind, prefix_scan, with_text_slicer
from flowcast.operators.ordered import OrderedRows

PART_FIELDS = "type STRING, text STRING, uri STRING, width INT, height INT, seconds DOUBLE, pages INT"

_TAG_PATTERN = "/?(?:turn|image|audio|document|attachment)[ >]"
_TURN_PATTERN = r"(?s)<turn(?: role=([^>]*))?>\n(.*?)\n</turn>\n"
_TURN_END = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(?=\\*+{_TAG_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?=\\*+{_TAG_PATTERN})", "<")


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    given = {"type": F.lit("text"), "text": text}
    fields = StructType.fromDDL(PART_FIELDS)
    values = (
        given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields
    )
    return F.array(F.struct(*values))


def _or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _make_fragment(
    text: Column, tokens: Column | int, kind: str, uri: Column | None = None
) -> Column:
    """A stretch of the output and the tokens that it stands for."""
    return F.struct(
        text.alias("text"),
        F.lit(tokens).cast("long").alias("tokens"),
        F.lit(kind).alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
    )


def _positive_or_default(value: Column, default: float) -> Column:
    """A size, or the default where it is missing or is no positive, finite number."""
    return F.when((value > 0) & (value < 2**31), value).otherwise(default)


@dataclass(frozen=True)
class PartVisitor:
    """Turns each type of part into its piece of the output. Override a method to change one.

    An attachment is written as one placeholder, which the model's encoder expands to a token per
    image patch, a number per second of sound or a number per page. One without a size counts as
    a square of ``image_side``, ``audio_seconds`` or one page. Text counts a token per word or
    other mark.
    """

    patch_side: int = 28
    image_side: int = 448
    tokens_per_second: int = 25
    audio_seconds: float = 30.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part without a type is text. One of an unknown type is an attachment of one token."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(kind == "document", self.document(part))
            .otherwise(self.placeholder("attachment", part, 1))
        )

    def text(self, part: Column) -> Column:
        text = _or_empty(part["text"])
        return _make_fragment(
            escape(text), F.regexp_count(text, F.lit(r"(?U)\w+|\S")), "text"
        )

    def image(self, part: Column) -> Column:
        across, down = (
            F.ceil(_positive_or_default(part[side], self.image_side) / self.patch_side)
            for side in ("width", "height")
        )
        return self.placeholder("image", part, across * down)

    def audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.audio_seconds)
        return self.placeholder("audio", part, F.ceil(seconds * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        pages = _positive_or_default(part["pages"], 1).cast("long")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, kind: str, part: Column, tokens: Column | int) -> Column:
        return _make_fragment(F.lit(f"<{kind}>"), tokens, kind, part["uri"])


def _render_turn_fragments(
    role: Column, parts: Column, visitor: PartVisitor, trained_role: str
) -> Column:
    """A turn's marks and parts in order. The text of the trained role has the kind ``loss``."""

    def on_its_line(piece: Column) -> Column:
        is_trained = (role == trained_role) & (piece["kind"] == "text")
        kind = F.when(is_trained, "loss").otherwise(piece["kind"])
        return F.array(
            _make_fragment(F.lit("\n"), 0, "mark"), piece.withField("kind", kind)
        )

    parts = F.when(F.size(parts) > 0, parts).otherwise(F.array(F.get(parts, 0)))
    lines = F.transform(F.transform(parts, visitor.visit), on_its_line)
    named = F.concat(F.lit("<turn role="), F.url_encode(role), F.lit(">"))
    opening = F.coalesce(named, F.lit("<turn>"))
    first, last = (
        F.array(_make_fragment(mark, 1, "mark")) for mark in (opening, F.lit(_TURN_END))
    )
    return F.concat(first, F.flatten(lines), last)


def _group_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Gather each conversation's turns in order, ``segment_turns`` to a row."""
    turns = turns.select(
        "conv_id", "turn", F.col("role").cast("string").alias("role"), "parts"
    )
    opening = F.substring(F.array_join(F.col("parts.text"), ""), 1, 32)
    keys = {
        "is_last": F.isnull("turn"),
        "opening": opening,
        "content": F.xxhash64("parts"),
    }
    order = ["is_last", "turn", "role", "opening", "content"]
    numbered = OrderedRows.of(turns.withColumns(keys), ["conv_id"], order).number(
        "place", "count"
    )
    gathered = F.sort_array(F.collect_list(F.struct("place", "role", "parts")))
    segment = F.expr(f"place div {segment_turns} AS segment")
    return numbered.rows().groupBy("conv_id", segment).agg(gathered.alias("turns"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, a list of ``PART_FIELDS``.

    A conversation becomes one row, or several numbered by ``segment`` if it has more than
    ``segment_turns`` turns, so that none has to fit into one task. A row has the ``text``, its
    ``loss_spans`` and its ``attachments`` in order, located in code points, and ``n_tokens`` with
    all placeholders expanded.

    Null text and null or empty parts count as one empty text, and texts may have any length. A
    null role is written as ``<turn>``. Null ids form one conversation. Null turn numbers come
    last; equal ones are ordered by role and content, and repeated rows are all written. Other
    columns are ignored, and an empty table gives an empty one.
    """

    def located(pieces: Column) -> Column:
        def with_place(piece: Column, start: Column, end: Column) -> Column:
            return piece.withField("start", start).withField("end", end)

        return bind(
            prefix_scan(F.transform(pieces, lambda piece: F.length(piece["text"]))),
            lambda at: F.transform(
                pieces, lambda piece, i: with_place(piece, at[i], at[i + 1])
            ),
        )

    def listed(keep: Callable[[Column], Column], *fields: str) -> Column:
        kept = F.filter("pieces", lambda piece: keep(piece["kind"]))
        return F.transform(
            kept, lambda piece: F.struct(*(piece[f].alias(f) for f in fields))
        )

    pieces = F.transform(
        "turns",
        lambda turn: _render_turn_fragments(
            turn["role"], turn["parts"], visitor, trained_role
        ),
    )
    attachments = listed(
        lambda kind: ~kind.isin("mark", "text", "loss"),
        "kind",
        "uri",
        "start",
        "end",
        "tokens",
    )
    segments = _group_into_segments(turns, segment_turns)
    return segments.withColumn("pieces", bind(F.flatten(pieces), located)).select(
        "conv_id",
        "segment",
        F.array_join("pieces.text", "").alias("text"),
        listed(lambda kind: kind == "loss", "start", "end").alias("loss_spans"),
        attachments.alias("attachments"),
        F.expr(
            "aggregate(pieces.tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text. A null role reads as empty."""

    def turn(role: Column, body: Column) -> Column:
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    roles, bodies = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(roles, bodies, turn)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The original text under each span of a formatted text."""
    return with_text_slicer(
        text,
        lambda cut: F.transform(
            spans, lambda span: unescape(cut(span["start"], span["end"]))
        ),
    )
