"""Format conversations with typed content parts as training text, in pure Spark SQL.

Each turn is rendered as ``<s>role<|content|>parts</s>``, with parts separated by newlines. Text is
included inline. Images, audio and documents are replaced by placeholders such as ``<|image|>`` and
recorded with their URI and the number of tokens the placeholder expands to.

Control tokens in the text are escaped with a backslash after their first character, even if they
already have backslashes there. This prevents control token injection and keeps escaping lossless.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firstlook.functions.sql import CUMULATIVE_FRAME, literal, over
from firstlook.operators.ordering import number_in_groups
from firstlook.operators.reshape import aggregate

# Schema of a content part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)

TURN_START = "<s>"
CONTENT_START = "<|content|>"
TURN_END = "</s>"

# Matches the first character of a control token, escaped or not, including other templates' [INST].
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\]))"
_ESCAPED_CONTROL_TOKEN_PATTERN = _CONTROL_TOKEN_PATTERN + r"\\"
_ESCAPE_REPLACEMENT = r"$1\\"


def escape(text: str) -> str:
    """Return a SQL expression that escapes the control tokens in ``text``."""
    return f"regexp_replace({text}, {literal(_CONTROL_TOKEN_PATTERN)}, {literal(_ESCAPE_REPLACEMENT)})"


def unescape(text: str) -> str:
    """Return a SQL expression that reverses :func:`escape`."""
    return f"regexp_replace({text}, {literal(_ESCAPED_CONTROL_TOKEN_PATTERN)}, '$1')"


@dataclass(frozen=True)
class PartVisitor:
    """Builds SQL expressions for the rendered text and token count of each part type.

    To support another type, add a ``visit_<type>`` method in a subclass. An attachment with no
    size counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: str) -> str:
        """Build a struct of ``text`` and ``tokens`` (null for text parts, 1 for unknown types)."""
        cases = [
            f"WHEN {literal(name.removeprefix('visit_'))} THEN {getattr(self, name)(part)}"
            for name in dir(self)
            if name.startswith("visit_")
        ]
        return f"CASE {part}.type {' '.join(cases)} ELSE {self.placeholder('unknown', '1')} END"

    def visit_text(self, part: str) -> str:
        """Render escaped text, treating null as empty."""
        text = escape(f"coalesce({part}.text, '')")
        return f"struct({text} AS text, bigint(NULL) AS tokens)"

    def visit_image(self, part: str) -> str:
        """Render an image placeholder with one token per square patch."""
        patch_cols, patch_rows = (
            f"greatest(ceil({part}.{dimension} / {self.patch_pixels}), 1)"
            for dimension in ("width", "height")
        )
        return self.placeholder("image", f"{patch_cols} * {patch_rows}")

    def visit_audio(self, part: str) -> str:
        """Render an audio placeholder with a fixed number of tokens per second."""
        seconds = f"if({part}.seconds > 0 AND {part}.seconds < 1e9, {part}.seconds, 1)"
        return self.placeholder("audio", f"ceil({seconds} * {self.tokens_per_second})")

    def visit_document(self, part: str) -> str:
        """Render a document placeholder with a fixed number of tokens per page."""
        return self.placeholder(
            "document", f"greatest({part}.pages, 1) * {self.tokens_per_page}L"
        )

    @staticmethod
    def placeholder(name: str, tokens: str) -> str:
        """Build the struct of placeholder text and token count for an attachment."""
        return f"struct({literal(f'<|{name}|>')} AS text, bigint({tokens}) AS tokens)"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert plain turns (``conv_id``, ``turn``, ``role``, ``text``) to single-part turns."""
    field_exprs = {"type": "'text'", "text": "text"}
    fields = ", ".join(
        f"CAST({field_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in PART_FIELDS.items()
    )
    return turns.selectExpr(
        "conv_id", "turn", "role", f"array(struct({fields})) AS parts"
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of :data:`PART_TYPE`.

    Returns one row per ``conv_id`` and zero-based ``segment``. Conversations are split every
    ``segment_turns`` turns so that no row is too large for a task. Each row has ``n_turns``,
    ``text``, ``loss_spans`` covering the trained role's text parts, ordered ``attachments``
    (``start``, ``type``, ``uri``, ``tokens``) and ``attachment_tokens``. Offsets are zero-based,
    end-exclusive and measured in code points of the segment's text.

    Turns are sorted by ``turn`` (nulls last), then by role and content. Duplicate rows are kept.
    A null role, text, parts array or part is treated as empty. Rows with a null ``conv_id`` are
    dropped. Empty input returns no rows. Other columns are ignored.
    """
    numbered_turns = number_in_groups(
        turns.select("conv_id", "turn", "role", "parts"),
        ["conv_id"],
        ["turn", "role", "parts"],
    )
    parts = _explode_parts(numbered_turns, visitor).selectExpr(
        "*", f"position div {segment_turns} AS segment"
    )
    window = over(["conv_id", "segment"], ["position", "part_no"], CUMULATIVE_FRAME)
    parts_with_offsets = parts.selectExpr(
        "*",
        f"sum(length(before) + length(text) + length(after)) {window} - length(after) AS end",
    ).selectExpr("*", "end - length(text) AS start")
    is_loss_span = f"role = {literal(trained_role)} AND tokens IS NULL AND start < end"
    sorted_parts = "sort_array(collect_list(struct(position, part_no, before || text || after AS text)))"
    return aggregate(
        parts_with_offsets,
        ["conv_id", "segment"],
        "count_if(part_no = 0) AS n_turns",
        f"array_join({sorted_parts}.text, '') AS text",
        f"sort_array(collect_list(struct(start, end)) FILTER (WHERE {is_loss_span})) AS loss_spans",
        "sort_array(collect_list(struct(start, type, uri, tokens)) FILTER (WHERE tokens > 0))"
        " AS attachments",
        "coalesce(sum(tokens), 0) AS attachment_tokens",
    )


def parse_turns(text: str) -> str:
    """Return a SQL expression that parses formatted text into an array of ``role`` and ``text``."""
    turns = f"filter(split({text}, {literal(TURN_END)}), turn -> turn != '')"
    role_and_text = f"split(substring(turn, {len(TURN_START) + 1}), {literal(re.escape(CONTENT_START))})"
    fields = f"struct({unescape('half[0]')} AS role, {unescape('half[1]')} AS text)"
    return f"transform(transform({turns}, turn -> {role_and_text}), half -> {fields})"


def extract_masked_text(text: str, spans: str) -> str:
    """Return a SQL expression that unescapes and concatenates the text covered by a loss mask."""
    span_text = f"substring({text}, int(span.start) + 1, int(span.end - span.start))"
    return f"array_join(transform({spans}, span -> {unescape(span_text)}), '')"


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse and hash formatted conversations to verify that formatting is lossless.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's role and
    text, both newline-terminated), ``loss_chars`` and ``loss_sha256`` of the masked text, and
    ``formatted_chars``. SHA-256 digests cannot be merged, so segments are concatenated first.
    """
    lines = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    parsed = formatted.selectExpr(
        "conv_id",
        "segment",
        f"{parse_turns('text')} AS turns",
        f"{extract_masked_text('text', 'loss_spans')} AS loss",
        "length(text) AS n_chars",
    ).selectExpr("*", f"array_join({lines}, '') AS lines")
    return aggregate(
        parsed,
        ["conv_id"],
        "sum(size(turns)) AS n_turns",
        f"{_digest_in_order('lines')} AS turns_sha256",
        "sum(length(loss)) AS loss_chars",
        f"{_digest_in_order('loss')} AS loss_sha256",
        "sum(n_chars) AS formatted_chars",
    )


def _explode_parts(numbered_turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Return one row per part (or per empty turn), with the markup ``before`` and ``after`` it."""
    role = escape("coalesce(role, '')")
    turn_prefix = f"concat({literal(TURN_START)}, {role}, {literal(CONTENT_START)})"
    return (
        numbered_turns.selectExpr(
            "conv_id",
            "position",
            "role",
            "array_size(parts) AS n_parts",
            "posexplode_outer(parts) AS (part_no, part)",
        )
        .selectExpr("*", f"if(part IS NULL, NULL, {visitor.visit('part')}) AS visited")
        .selectExpr(
            "conv_id",
            "position",
            "role",
            "coalesce(part_no, 0) AS part_no",
            "part.type",
            "part.uri",
            "visited.tokens",
            rf"if(part_no > 0, '\n', {turn_prefix}) AS before",
            "coalesce(visited.text, '') AS text",
            f"if(part_no < n_parts - 1, '', {literal(TURN_END)}) AS after",
        )
    )


def _digest_in_order(column: str) -> str:
    sorted_values = f"sort_array(collect_list(struct(segment, {column}))).{column}"
    return f"sha2(array_join({sorted_values}, ''), 256)"
