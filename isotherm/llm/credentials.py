"""Finding credentials in texts, including those that only their parts together give away.

Three *base* kinds are secrets wherever they stand. The *weak* kinds, such as a user name, a host
or a random-looking word, mean little alone. One is reported only if an interval join finds a
complementary part anywhere in the same scope: a secret for an identifier or an endpoint, and
either of those for a secret. Only built-in functions are used, and no text is shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.rows import ROW_KEY, materialize, select_text_columns
from isotherm.operators.layout import hint_shuffle_join


class CredentialPattern(NamedTuple):
    """A pattern, the role of its matches, and strings of which a matching text must hold one."""

    name: str
    role: str
    pattern: str
    cues: tuple[str, ...]


BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 6

_ASSIGN_OPERATOR_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"[A-Za-z0-9+/_.=-]+"
_ASSIGNMENT_REGEX = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_REGEX}({_VALUE_REGEX})"
_ASSIGN_OPERATORS = (":", "=")

CREDENTIAL_PATTERNS = (
    CredentialPattern("assign", "secret", _ASSIGNMENT_REGEX, _ASSIGN_OPERATORS),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    CredentialPattern("hex", "secret", r"[0-9a-f]{24,}", ()),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin|(?:access|secret|private)_?key){_ASSIGN_OPERATOR_REGEX}{_VALUE_REGEX}",
        _ASSIGN_OPERATORS,
    ),
    CredentialPattern(
        "userinfo", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)
    ),
    CredentialPattern(
        "opaque", "secret", r"[A-Za-z0-9+/_-]{20,}={0,2}", tuple("0123456789")
    ),
    CredentialPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:client|key|user)_?id){_ASSIGN_OPERATOR_REGEX}[\w.@+-]+",
        _ASSIGN_OPERATORS,
    ),
    CredentialPattern(
        "url",
        "endpoint",
        r"(?i)(?<![a-z])[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?[\w.-]*\w(?::\d{1,5})?",
        ("://",),
    ),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:_?name)?|server|endpoint){_ASSIGN_OPERATOR_REGEX}[\w.-]++(?!://)(?::\d{{1,5}})?",
        _ASSIGN_OPERATORS,
    ),
    # A blank line, a [section] heading or a rule of dashes ends a scope.
    CredentialPattern(
        "break",
        "break",
        r"\n[ \t\r]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)",
        ("\n",),
    ),
)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, value: bigint, linked: boolean>>"


def find_credentials(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """``doc_id, spans`` for each row. A span is ``start, end, kind, value, linked``.

    Positions count code points from 0, with the end excluded. A span covers the whole match, and
    ``value`` is where the part to redact starts: after the name, in an assignment. Spans are
    ordered by start and then as in ``KINDS``; those of one kind never overlap. One is ``linked``
    if its scope holds a complementary part, however far away, or within ``reach`` code points if
    that is given. An assignment of fewer than six characters is a weak ``passphrase``.

    A null or empty text has no spans. Each row gets the result of its own text, whether its id is
    null, unique or repeated.
    """
    if reach is not None and reach < 1:
        raise ValueError("The reach is at least one code point")
    rows = select_text_columns(docs)
    parts = materialize(_assign_scopes(_extract_matches(rows)), "credential-parts")
    order = F.array_position(
        F.lit([kind.name for kind in CREDENTIAL_PATTERNS]), F.col("kind")
    ).alias("order")
    span = F.struct("start", order, "end", "kind", "value", "linked")
    found = (
        _flag_linked_parts(parts, reach)
        .filter(F.col("linked") | F.col("kind").isin(*BASE_KINDS))
        .groupBy(ROW_KEY)
        .agg(F.collect_list(span).alias("spans"))
    )
    spans = F.transform(F.sort_array("spans"), lambda span: span.dropFields("order"))
    return rows.join(hint_shuffle_join(found), ROW_KEY, "left").select(
        "doc_id", F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def _scan(kind: CredentialPattern) -> Column:
    """A kind's matches in ``text``, or null where no cue calls for the slower pattern."""
    cued = F.lit(not kind.cues)
    for cue in kind.cues:
        cued |= F.col("text").contains(cue)
    return F.when(cued, F.regexp_extract_all("text", F.lit(kind.pattern), 0))


def _extract_matches(rows: DataFrame) -> DataFrame:
    """Every match with its position, which is the length of the matches and gaps before it."""
    scanned = rows.select(
        ROW_KEY, "text", *(_scan(kind).alias(kind.name) for kind in CREDENTIAL_PATTERNS)
    )
    by_kind = [
        F.struct(
            F.lit(kind.name).alias("scan"),
            F.lit(kind.role).alias("role"),
            F.col(kind.name).alias("match"),
            F.when(F.size(kind.name) > 0, F.split("text", kind.pattern)).alias("gap"),
        )
        for kind in CREDENTIAL_PATTERNS
    ]
    pieces = (
        scanned.select(ROW_KEY, F.inline_outer(F.array(*by_kind)))
        .select(ROW_KEY, "scan", "role", F.posexplode(F.arrays_zip("match", "gap")))
        .filter(F.col("col.match").isNotNull())
        .select(
            ROW_KEY,
            "scan",
            "role",
            "pos",
            _classify_match(F.col("scan"), F.col("col.match")).alias("kind"),
            F.length("col.match").alias("length"),
            F.length("col.gap").alias("gap"),
            _value_offset(F.col("scan"), F.col("col.match")).alias("name"),
        )
        .distinct()
    )
    so_far = Window.partitionBy(ROW_KEY, "scan").orderBy("pos")
    ended = pieces.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    start = F.col("end") - F.col("length")
    placed = ended.withColumns({"start": start, "value": start + F.col("name")})
    return placed.dropna(subset="kind").select(
        ROW_KEY, "kind", "role", "start", "value", "end"
    )


def _value_offset(scan: Column, match: Column) -> Column:
    """How much of a match comes before its value."""
    assigns = scan.isin(
        [
            kind.name
            for kind in CREDENTIAL_PATTERNS
            if _ASSIGN_OPERATOR_REGEX in kind.pattern
        ]
    )
    return F.when(
        assigns, F.length(F.regexp_extract(match, rf"\w+{_ASSIGN_OPERATOR_REGEX}", 0))
    ).otherwise(0)


def _classify_match(scan: Column, match: Column) -> Column:
    """The kind that a match counts as, or null for a long word that does not look random."""
    is_short = (
        F.length(F.regexp_extract(match, _ASSIGNMENT_REGEX, 2)) < MIN_ASSIGNED_LENGTH
    )
    is_mixed = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return (
        F.when((scan == "assign") & is_short, "passphrase")
        .when((scan == "opaque") & ~is_mixed, None)
        .otherwise(scan)
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """Number the scopes, and leave out weak parts that lie within another of their role."""
    is_base = F.col("kind").isin(*BASE_KINDS)
    ordered = Window.partitionBy(ROW_KEY).orderBy(
        "start", ~is_base, F.desc("end"), "kind"
    )
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    is_within = F.lit(False)
    for role in ("secret", "identifier", "endpoint"):
        reached = F.max(F.when(F.col("role") == role, F.col("end"))).over(before)
        is_within |= (F.col("role") == role) & (
            F.coalesce(reached, F.lit(0)) >= F.col("end")
        )
    scope = F.count_if(F.col("role") == "break").over(before)
    return (
        matches.withColumns({"scope": scope, "is_within": is_within})
        .filter((F.col("role") != "break") & (is_base | ~F.col("is_within")))
        .drop("is_within")
    )


def _flag_linked_parts(parts: DataFrame, reach: int | None) -> DataFrame:
    """Add ``linked``, without pairing all the parts of a scope.

    A kind's last start and first end tell whether any of its parts lies clear of a given one, so
    a part meets one row for each kind in its scope. With a ``reach``, intervals meet in cells of
    so many code points instead, which hold few parts.
    """

    def in_cells(margin: int) -> DataFrame:
        first = F.col("start") - margin
        last = F.col("end") + margin
        cells = F.sequence(F.floor(first / reach), F.floor(last / reach))
        return parts.withColumn("cell", F.explode(cells))

    def same(name: str) -> Column:
        return F.col(f"part.{name}") == F.col(f"other.{name}")

    gap = F.greatest(
        F.col("other.start") - F.col("part.end"),
        F.col("part.start") - F.col("other.end"),
    )
    complements = (F.col("part.role") == "secret") != (F.col("other.role") == "secret")
    # Two readings of the same characters do not vouch for each other, but a URL holds its login.
    is_login = F.array_contains(F.array("part.kind", "other.kind"), "userinfo")
    meet = same(ROW_KEY) & same("scope") & complements & ((gap >= 0) | is_login)
    if reach is None:
        outermost = F.max("start").alias("start"), F.min("end").alias("end")
        seekers = parts
        others = parts.groupBy(ROW_KEY, "scope", "role", "kind").agg(*outermost)
    else:
        seekers, others = in_cells(reach), in_cells(0)
        meet &= same("cell") & (gap <= reach)
    span = [ROW_KEY, "kind", "start"]
    others = hint_shuffle_join(others).alias("other")
    linked = (
        seekers.alias("part").join(others, meet, "left_semi").select(*span).distinct()
    )
    marked = parts.join(
        hint_shuffle_join(linked.withColumn("linked", F.lit(True))), span, "left"
    )
    return marked.fillna(False, "linked")
