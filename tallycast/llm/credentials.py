"""Secret detection by linking credential parts, using only built-in DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are distinctive and are
always reported. Weak patterns, such as a username, a URL or a random 40-character string, are common in benign text,
so they are reported only if a complementary part occurs nearby in the same scope. Scopes are delimited by blank lines
and ``[section]`` headers, like the profiles in a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.tables import materialise


@dataclass(frozen=True)
class Detector:
    """A rule that detects one kind of credential part as the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is dropped unless it also contains a match of ``check``.
    Every match must contain one of the ``needles``, a substring prefilter that lets most texts skip the regex.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""
    needles: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_OPERATORS = (":", "=")

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        strong=True,
        check=rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
        needles=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True, needles=("AKIA",)
    ),
    Detector("hex", "secret", r"[0-9a-f]{24,}", strong=True),
)

WEAK_DETECTORS = (
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(user(_?name|_?id)?|login|(client|app|key)_?id|account(_?sid|_?name)?){_ASSIGNMENT_PATTERN}[\w.@+-]+",
        needles=_ASSIGNMENT_OPERATORS,
    ),
    Detector("session_access", "identifier", r"ASIA[A-Z0-9]{16,}", needles=("ASIA",)),
    Detector(
        "passphrase",
        "secret",
        rf"(?i)(?<![a-z])(pwd|pass|passphrase|pin|(access|account|private)_?key){_ASSIGNMENT_PATTERN}[^\s\"',;]+"
        rf"|(password|passwd){_ASSIGNMENT_PATTERN}(?!{_VALUE_CHAR_PATTERN}{{6}})[^\s\"',;]+",
        needles=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "random_key",
        "secret",
        r"[A-Za-z0-9+/]{32,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "url_user", "identifier", r"(?<=://)[\w.%+-]++(?=:[^\s/@]++@)", needles=("://",)
    ),
    Detector(
        "url_password",
        "secret",
        r"(?<=:)(?<=://[\w.%+-]{1,128}:)[^\s/@]++(?=@)",
        needles=("://",),
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z0-9+])([a-z][a-z0-9+]*+://[^\s\"'<>]+|(host(_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]+)",
        needles=_ASSIGNMENT_OPERATORS,
    ),
)

DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_END_DETECTOR = Detector(
    "scope_end", "scope_end", r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\])", needles=("\n",)
)
_SPANS_SCHEMA = "array<struct<start: long, rank: int, end: long, kind: string, strong: boolean, linked: boolean>>"


def _extract_matches(text: Column, detector: Detector) -> Column:
    passes_prefilter = reduce(
        or_, (text.contains(needle) for needle in detector.needles)
    )
    return F.when(
        passes_prefilter, F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    ).otherwise(F.array())


def _relative_match_spans(
    text: Column, matches: Column, rank: int, detector: Detector
) -> Column:
    """Return each match's length and gap from the previous match. Their cumulative sum gives absolute offsets."""

    def to_relative_span(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(detector.check).alias("passes"),
        )

    gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, to_relative_span)
    ).otherwise(F.array())


def _scan_documents(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return a ``row`` id and the relative match spans for each input row. Only this step reads the text."""
    text = F.col("text")
    match_cols = [f"matches_{rank}" for rank in range(len(detectors))]
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    matched = texts.withColumns(
        {
            name: _extract_matches(text, detector)
            for name, detector in zip(match_cols, detectors)
        }
    )
    spans = [
        _relative_match_spans(text, F.col(match_cols[rank]), rank, detector)
        for rank, detector in enumerate(detectors)
    ]
    return matched.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.concat(*spans).alias("found"),
    )


def _explode_matches(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match that passes its check, with its code point offsets and scope index."""
    matches = scanned.select(
        "row", F.posexplode("found").alias("number", "match")
    ).select("row", "number", "match.*")
    running_window = (
        Window.partitionBy("row", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    metadata = F.array(
        *(
            F.struct(
                *(
                    F.lit(getattr(detector, name)).alias(name)
                    for name in ("kind", "role", "strong")
                )
            )
            for detector in detectors
        )
    )
    spans = (
        matches.repartition("row")
        .withColumns(
            {
                "end": F.sum(F.col("gap") + F.col("length")).over(running_window),
                "traits": metadata[F.col("rank")],
            }
        )
        .filter("passes")
        .select(
            "row",
            "rank",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "traits.*",
        )
    )
    is_scope_end = F.col("role") == _SCOPE_END_DETECTOR.role
    scope = F.count_if(is_scope_end).over(Window.partitionBy("row").orderBy("start"))
    return spans.withColumn("scope", scope).filter(~is_scope_end)


def _find_linked_matches(parts: DataFrame, max_distance: int) -> DataFrame:
    """Find parts with a nearby complement in the same scope, using a range join on bins of ``max_distance`` characters.

    Parts of the same kind don't overlap, so the number per bin is bounded regardless of how many a document has.
    """

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / max_distance), F.floor(end / max_distance))
        )

    left = parts.withColumn("cell", explode_bins(max_distance)).alias("part")
    right = parts.withColumn("cell", explode_bins(0)).alias("other")
    gap = F.greatest(
        F.col("other.start") - F.col("part.end"),
        F.col("part.start") - F.col("other.end"),
    )
    is_complementary = (F.col("part.role") == "secret") != (
        F.col("other.role") == "secret"
    )
    same_bin = [
        F.col(f"part.{name}") == F.col(f"other.{name}")
        for name in ("row", "scope", "cell")
    ]
    linked = left.join(
        right, [*same_bin, is_complementary, gap.between(0, max_distance)], "semi"
    )
    return linked.select("row", "rank", "start", F.lit(True).alias("linked")).distinct()


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 256
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each input row, including duplicate rows.

    Spans are ordered by start, then detector. Each has a ``kind``, a ``start`` and exclusive ``end`` in code points,
    its detector's ``strong`` flag and a ``linked`` flag. A secret is linked to a non-overlapping identifier or endpoint
    in the same scope that is at most ``max_distance`` characters away. Null and empty texts have no spans.
    """
    detectors = [*detectors, _SCOPE_END_DETECTOR]
    scanned = materialise(_scan_documents(docs, detectors), "credential-matches")
    has_parts = F.exists("found", lambda match: match["rank"] < len(detectors) - 1)
    parts = materialise(
        _explode_matches(scanned.filter(has_parts), detectors), "credential-parts"
    )

    flagged = parts.join(
        _find_linked_matches(parts, max_distance), ["row", "rank", "start"], "left"
    ).fillna({"linked": False})
    span = F.struct("start", "rank", "end", "kind", "strong", "linked")
    spans = (
        flagged.filter("strong OR linked")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    doc_spans = scanned.select("doc_id", "row").join(spans, "row", "left")
    return doc_spans.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )
