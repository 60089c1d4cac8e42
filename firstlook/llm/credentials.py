"""Detect and redact credentials by linking nearby pattern matches, in pure Spark SQL.

A credential has up to three roles: an *identifier* (the account), a *secret* (which authenticates
it) and an *endpoint* (the host). Strong patterns are always reported. Weak patterns, such as user
names, URLs or random-looking strings, are common in ordinary text. They are reported only if an
interval join finds a complementary match nearby, within the same paragraph or section.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firstlook.functions.sql import CUMULATIVE_FRAME, literal, over, quote
from firstlook.llm.tables import select_id_and_text
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one part of a credential, given as Java regexes without capturing groups.

    The reported span is the ``value`` following the ``lead`` prefix. Each pattern's matches are
    leftmost and non-overlapping. Values that do not match ``check`` are dropped. ``cues`` is an
    optional prefilter: texts containing none of these strings are skipped, so every valid match
    must contain at least one.
    """

    name: str
    role: str
    value: str
    lead: str = ""
    check: str = ""
    cues: tuple[str, ...] = ()
    is_strong: bool = False


def _build_assignment_pattern(
    name: str, role: str, keyword: str, value: str, **options
) -> CredentialPattern:
    """Build a pattern for the value in ``keyword = "value"`` or ``keyword: value``."""
    prefix = keyword + r"""["']?\x20*[:=]\x20*["']?"""
    return CredentialPattern(name, role, value, prefix, cues=(":", "="), **options)


def _build_url_pattern(
    name: str, role: str, before: str, value: str
) -> CredentialPattern:
    """Build a pattern for one component of ``scheme://user:password@host``."""
    return CredentialPattern(name, role, value, lead=f"://{before}", cues=("://",))


_URL_CHAR = r"""[^\s/:@"'<>]"""

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    _build_assignment_pattern(
        "assign",
        SECRET,
        keyword=r"(?i:password|passwd|secret|token|api_?key)",
        value=r"[A-Za-z0-9+/_.=-]+",
        check=r"^.{6}",
        is_strong=True,
    ),
    CredentialPattern(
        "access", IDENTIFIER, value=r"AKIA[A-Z0-9]{16,}", cues=("AKIA",), is_strong=True
    ),
    CredentialPattern("hex", SECRET, value=r"[0-9a-f]{24,}", is_strong=True),
    CredentialPattern(
        "opaque",
        SECRET,
        value=r"(?<![\w+/-])[\w+/-]{20,}={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        cues=tuple("0123456789"),
    ),
    _build_assignment_pattern(
        "passphrase",
        SECRET,
        keyword=r"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd?|pin|secret|key|auth)",
        value=r"""[^\s"',;]{3,}""",
    ),
    _build_url_pattern(
        "url_password", SECRET, before=f"{_URL_CHAR}*+:", value=r"[^\s/@]++(?=@)"
    ),
    _build_assignment_pattern(
        "user",
        IDENTIFIER,
        keyword=r"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:user|client|account|app)_?id)",
        value=r"[\w.@+-]{2,}",
    ),
    _build_url_pattern(
        "url_user", IDENTIFIER, before="", value=rf"{_URL_CHAR}++(?=(?::[^\s/@]*+)?@)"
    ),
    _build_assignment_pattern(
        "host",
        ENDPOINT,
        keyword=r"(?<![A-Za-z])(?i:host(?:_?name)?|server|endpoint)",
        value=r"[\w.-]{3,}+(?!://)(?::[0-9]+)?",
    ),
    _build_url_pattern(
        "url_host", ENDPOINT, before=r"(?:[^\s/@]*+@)?", value=r"[\w.-]{3,}(?::[0-9]+)?"
    ),
)

# A scope ends at a blank line or a section header such as "[staging]".
_SCOPE_BOUNDARY_PATTERN = r"\n[ \t\r]*+(?=[\n\[])"

# Rows with the same id and text have the same spans, so id and text hash suffice as the join key.
_TEXT_KEY = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(coalesce(text, '')) AS hash) AS text_key"
)


def scan_credentials(
    documents: DataFrame,
    max_distance: int = 256,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and the credential ``spans`` found in the full ``text`` of each input row.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``is_strong`` and ``is_linked``, which is true if a complementary match lies within
    ``max_distance`` characters in the same scope. Two matches are complementary if their roles
    differ and at least one is a secret or strong. Spans are sorted by start, then pattern order.
    Weak spans contained in a strong span are omitted. ``start`` is the offset of the value;
    ``match_start`` also includes its prefix, such as ``token = "``.

    Null or empty text has no spans. Each row is scanned independently, even if its id is null or
    duplicated. Empty input returns no rows. Other columns are ignored. No text is shuffled.
    """
    keyed = select_id_and_text(documents).selectExpr("doc_id", _TEXT_KEY)
    with_spans = join_group_stats(
        keyed,
        _find_spans_by_text(documents, max_distance, patterns),
        ["text_key"],
        "left",
    )
    return with_spans.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_credentials(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    max_distance: int = 256,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
) -> DataFrame:
    """Replace spans found by :func:`scan_credentials` with ``mask``, keeping all rows and columns.

    Overlapping spans share one mask. ``n_chars``, if present, is recomputed for redacted rows.
    All other rows, including those with null text, are unchanged.
    """
    keyed = documents.selectExpr("struct(*) AS row", _TEXT_KEY)
    with_spans = join_group_stats(
        keyed,
        _find_spans_by_text(documents, max_distance, patterns),
        ["text_key"],
        "left",
    )
    text_before_span = (
        "substring(row.text, int(done.end) + 1, int(span.start - done.end))"
    )
    text_with_mask = f"concat(done.text, {text_before_span}, {literal(mask)})"
    redacted = f"""aggregate(
        spans,
        struct('' AS text, 0L AS end),
        (done, span) -> struct(
            if(span.start < done.end, done.text, {text_with_mask}) AS text,
            greatest(done.end, span.end) AS end),
        done -> concat(done.text, substring(row.text, int(done.end) + 1)))"""
    column_updates = {"text": "redacted", "n_chars": "length(redacted)"}
    return with_spans.selectExpr("row", f"{redacted} AS redacted").selectExpr(
        *(
            (
                f"coalesce(CAST({column_updates[name]} AS {dtype}), row.{name}) AS {name}"
                if name in column_updates
                else f"row.{quote(name)}"
            )
            for name, dtype in documents.dtypes
        )
    )


def _find_spans_by_text(
    documents: DataFrame, max_distance: int, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    matches = _link_nearby_matches(
        checkpoint(_find_matches(documents, patterns)), max_distance
    )
    reported = matches.filter("is_strong OR (is_linked AND NOT is_covered)")
    span = "struct(start, end, kind, is_strong, is_linked, match_start) AS span"
    sorted_spans = (
        f"sort_array(collect_list(struct(start, kind_no, {span}))).span AS spans"
    )
    return aggregate(reported, ["text_key"], sorted_spans)


def _find_matches(
    documents: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with its ``match_start``, ``start``, ``end`` and ``scope``.

    Spark does not return match offsets. The matches and the gaps between them cover the text, so a
    running sum of their lengths gives the offsets, and a running count of the scope boundaries in
    the gaps gives the scope.
    """

    def case_by_pattern(build_expr: Callable[[CredentialPattern], str]) -> str:
        cases = " ".join(
            f"WHEN {i} THEN {build_expr(pattern)}" for i, pattern in enumerate(patterns)
        )
        return f"CASE kind_no {cases} END"

    def build_regex(pattern: CredentialPattern) -> str:
        return literal(f"{pattern.lead}({pattern.value})")

    def build_search_expr(pattern: CredentialPattern) -> str:
        prefilter = (
            " OR ".join(f"contains(text, {literal(cue)})" for cue in pattern.cues)
            or "TRUE"
        )
        return f"if({prefilter}, regexp_extract_all(text, {build_regex(pattern)}, 0), array())"

    search_exprs = ", ".join(map(build_search_expr, patterns))
    matches = (
        select_id_and_text(documents)
        .selectExpr("*", f"posexplode(array({search_exprs})) AS (kind_no, whole)")
        .filter("size(whole) > 0")
        .selectExpr(
            _TEXT_KEY,
            "kind_no",
            "whole",
            case_by_pattern(
                lambda pattern: f"regexp_extract_all(text, {build_regex(pattern)}, 1)"
            )
            + " AS value",
            case_by_pattern(lambda pattern: f"split(text, {build_regex(pattern)})")
            + " AS gap",
        )
        .selectExpr(
            "text_key",
            "kind_no",
            "posexplode(arrays_zip(gap, whole, value)) AS (no, hit)",
        )
        .filter("hit.whole IS NOT NULL")
        .selectExpr(
            "text_key",
            "kind_no",
            "no",
            "length(hit.gap) + length(hit.whole) AS advance",
            "length(hit.whole) AS match_size",
            "length(hit.value) AS size",
            f"regexp_count(hit.gap, {literal(_SCOPE_BOUNDARY_PATTERN)}) AS breaks",
            case_by_pattern(lambda pattern: f"hit.value RLIKE {literal(pattern.check)}")
            + " AS passes",
        )
    )
    window = over(["text_key", "kind_no"], ["no"], CUMULATIVE_FRAME)
    return (
        matches.distinct()
        .selectExpr(
            "*", f"sum(advance) {window} AS end", f"sum(breaks) {window} AS scope"
        )
        .filter("passes")
        .selectExpr(
            "text_key",
            "scope",
            "end - match_size AS match_start",
            "end - size AS start",
            "end",
            "kind_no",
            case_by_pattern(lambda pattern: literal(pattern.name)) + " AS kind",
            case_by_pattern(lambda pattern: literal(pattern.role)) + " AS role",
            case_by_pattern(lambda pattern: literal(pattern.is_strong))
            + " AS is_strong",
        )
    )


def _link_nearby_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Add ``is_linked`` and ``is_covered`` to each match using a binned interval join.

    Offsets are grouped into fixed-width bins that can each hold only a few matches, so the cost is
    linear in the number of matches, even for a text full of credentials.
    """
    bin_size = max_distance + 1
    span_bins = f"sequence(start div {bin_size}, end div {bin_size})"
    nearby_bins = f"sequence(greatest(start - {max_distance}, 0) div {bin_size}, (end + {max_distance}) div {bin_size})"
    neighbours = matches.selectExpr(
        "text_key",
        "scope",
        f"explode({nearby_bins}) AS cell",
        "struct(start, end, role, is_strong) AS other",
    )
    distance = "greatest(start - other.end, other.start - end)"
    is_secret_or_strong = (
        f"'{SECRET}' IN (role, other.role) OR is_strong OR other.is_strong"
    )
    is_complement = f"role != other.role AND ({is_secret_or_strong}) AND {distance} BETWEEN 0 AND {max_distance}"
    pairs = matches.selectExpr("*", f"explode({span_bins}) AS cell").join(
        neighbours, ["text_key", "scope", "cell"]
    )
    return aggregate(
        pairs,
        matches.columns,
        f"bool_or({is_complement}) AS is_linked",
        "bool_or(other.is_strong AND other.start <= start AND end <= other.end) AS is_covered",
    )
