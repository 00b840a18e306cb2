"""Detect credentials in text, including those only recognisable from related matches nearby.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
distinctive enough to report on their own. Weak matches, such as a username, host or random-looking
string, are reported only near a complementary match in the same scope (a paragraph or config file
section). The implementation uses only built-in Spark functions.

Null and empty texts have no findings. Each row is scanned independently and in full, regardless of
its id; duplicate rows get the same findings. Other columns pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.llm.documents import (
    join_by_row_key,
    row_key,
    unique_column_name,
    sanitized_text,
)
from lastro.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"

# Maximum distance, in code points, between two parts of the same credential.
DEFAULT_PROXIMITY_CHARS = 200


@dataclass(frozen=True)
class Detector:
    """A rule that detects the leftmost non-overlapping matches of a regex.

    A ``strong`` match is reported on its own. If ``value_group`` is set, a match is strong only if
    that group has at least ``least_value`` characters; otherwise it is weak, with kind
    ``short_KIND``. A ``last_resort`` match counts only if no other match covers it. ``hint`` is a
    prefilter regex that must match every text ``pattern`` does, and is faster to search for
    because it starts with a rare character.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int | None = None
    least_value: int = 0
    last_resort: bool = False
    hint: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{2,5})?"

# Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        value_group=2,
        least_value=12,
        hint=r"(?i)[:=](?<=(?:[\x20\"']|word|wd|secret|token|key).)",
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|key|user)_?id){_ASSIGNMENT_PATTERN}"
        r"[A-Za-z0-9_.@-]{3,}",
    ),
    Detector(
        "url_password",
        SECRET,
        r"(?<=:)(?<=://[\w.%+-]{1,64}:)[^\s:/@]{1,128}(?=@)",
        hint=r"://[\w.%+-]{1,64}:",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,20}}://(?:[^\s/@]{{1,200}}@)?"
        rf"|(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}(?![a-z]+://)){_HOST_PATTERN}"
        r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}",
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<![A-Za-z0-9+/_.-])(?={_KEY_CHARACTER_PATTERN}{{20}})(?={_KEY_CHARACTER_PATTERN}*[0-9])"
        rf"(?={_KEY_CHARACTER_PATTERN}*[a-z])(?={_KEY_CHARACTER_PATTERN}*[A-Z]){_KEY_CHARACTER_PATTERN}+={{0,2}}",
        last_resort=True,
        hint=rf"[0-9](?:{_KEY_CHARACTER_PATTERN}{{10}}|(?<={_KEY_CHARACTER_PATTERN}{{10}}))",
    ),
    Detector("scope_end", SCOPE_END, r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\]\r?\n)"),
)


def find_credentials(
    documents: DataFrame,
    max_distance: int = DEFAULT_PROXIMITY_CHARS,
    name: str = "findings",
) -> DataFrame:
    """Add or replace the column ``name`` with each document's findings.

    Findings are sorted by start, then detector. Each has ``start`` and exclusive ``end`` offsets in
    code points, ``kind``, ``role``, ``strong``, and ``partners`` (the complementary roles within
    ``max_distance``).
    """
    finding = F.struct("start", "detector", "end", "kind", "role", "strong", "partners")
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda f: f.dropFields("detector")
    )
    joined = join_by_row_key(
        documents,
        _build_findings(documents, max_distance).groupBy("key").agg(sorted_findings),
        name,
    )
    return joined.withColumn(name, F.coalesce(name, F.array()))


def redact_credentials(
    documents: DataFrame,
    max_distance: int = DEFAULT_PROXIMITY_CHARS,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each finding, or each group of overlapping findings, with ``marker``.

    Texts without findings, including nulls, are unchanged. Only candidate texts are shuffled.
    """
    window = Window.partitionBy("key").orderBy("byte_start", "detector")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _build_findings(documents, max_distance).withColumn(
        "covered", prev_max_end
    )
    is_group_start = F.col("covered").isNull() | (
        F.col("byte_start") > F.col("covered")
    )
    clean_span = F.expr("struct(coalesce(covered, 0) AS start, byte_start AS end)")
    plans = findings.groupBy("key").agg(
        F.struct(
            F.sort_array(F.collect_list(F.when(is_group_start, clean_span))).alias(
                "clean"
            ),
            F.max("byte_end").alias("rest"),
        )
    )

    plan_column = unique_column_name(documents, "_redaction")
    plan = F.col(plan_column)

    def apply_redactions(content: Column) -> Column:
        parts = F.transform(
            plan.clean, lambda s: F.substr(content, s.start + 1, s.end - s.start)
        )
        parts = F.array_append(parts, F.substr(content, plan.rest + 1))
        return F.array_join(parts.cast("array<string>"), marker)

    # Slicing bytes avoids scanning from the start, and the lambda makes Spark encode the text once.
    redacted = F.transform(F.array(sanitized_text().cast("binary")), apply_redactions)[
        0
    ]
    text = F.when(plan.isNull(), F.col("text")).otherwise(redacted)
    candidates = join_by_row_key(documents.filter(_is_candidate()), plans, plan_column)
    return (
        candidates.withColumn("text", text)
        .drop(plan_column)
        .union(documents.filter(~_is_candidate()))
    )


def _build_findings(documents: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus weak matches that have a complementary match nearby.

    The range join uses bins of ``max_distance`` code points. A match's search range is wider than
    a bin, so it overlaps one of a bin's matches if and only if it overlaps their bounding interval.
    Each match therefore joins only a few intervals, however dense the matches are.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    matches = materialize(_locate_matches(documents))

    def explode_bins(margin: int) -> Column:
        start = F.col("start") - margin
        end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(start / max_distance), F.floor(end / max_distance))
        )

    bounding_intervals = (
        matches.withColumn("cell", explode_bins(0))
        .groupBy("key", "scope", "cell", "role")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    joined = (
        matches.withColumn("cell", explode_bins(max_distance))
        .alias("part")
        .join(
            bounding_intervals.alias("hull"),
            F.expr(
                f"""part.key = hull.key AND part.scope = hull.scope AND part.cell = hull.cell
            AND (part.role = '{SECRET}') <> (hull.role = '{SECRET}')
            AND hull.start <= part.end + {max_distance} AND hull.end >= part.start - {max_distance}"""
            ),
            "left",
        )
    )
    partners = F.sort_array(F.collect_set("hull.role")).alias("partners")
    with_partners = joined.groupBy(*(f"part.{name}" for name in matches.columns)).agg(
        partners
    )
    return with_partners.filter("strong OR size(partners) > 0")


def _is_candidate() -> Column:
    """Check for a strong match or a secret, since every complementary pair includes a secret."""
    detectors = (d for d in DETECTORS if d.strong or d.role == SECRET)
    text = F.col("text")
    predicates = (
        (text.rlike(d.hint) if d.hint else True) & text.rlike(d.pattern)
        for d in detectors
    )
    return F.coalesce(reduce(or_, predicates), F.lit(False))


def _locate_matches(documents: DataFrame) -> DataFrame:
    """Return each match with its code point offsets, byte offsets and scope index."""
    candidates = documents.filter(_is_candidate()).select(row_key(), sanitized_text())
    match_array = F.concat(*(_detector_matches(i, d) for i, d in enumerate(DETECTORS)))
    matches = (
        candidates.select("key", F.inline(match_array)).filter("length > 0").distinct()
    )

    detector_window = Window.partitionBy("key", "detector").orderBy("ordinal")
    with_offsets = (
        matches.repartition("key")
        .withColumns(
            {
                "end": F.sum("advance").over(detector_window),
                "byte_end": F.sum("byte_advance").over(detector_window),
            }
        )
        .withColumns(
            {"start": F.expr("end - length"), "byte_start": F.expr("byte_end - bytes")}
        )
    )
    document_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), "detector"
    )
    preceding = document_window.rowsBetween(Window.unboundedPreceding, -1)
    with_scopes = with_offsets.withColumns(
        {
            "scope": F.count(F.when(F.col("role") == SCOPE_END, 1)).over(preceding),
            "covered": F.coalesce(F.max("end").over(preceding), F.lit(0)),
        }
    )
    filtered = with_scopes.filter(
        f"role <> '{SCOPE_END}' AND NOT (last_resort AND end <= covered)"
    )
    offset_columns = ["start", "end", "byte_start", "byte_end"]
    return filtered.select(
        "key", "scope", "detector", "kind", "role", "strong", *offset_columns
    )


def _detector_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in ``text``, each with its end offset relative to the last one.

    Spark doesn't expose match offsets, so they are derived from the lengths of the matches and the
    gaps between them. No match follows the final gap, so its entry has a null length.
    """

    def build_match_struct(gap: Column, match: Column) -> Column:
        strong = F.lit(detector.strong)
        kind = F.lit(detector.kind)
        if detector.value_group is not None:
            value = F.regexp_extract(match, detector.pattern, detector.value_group)
            strong = F.length(value) >= detector.least_value
            kind = F.when(strong, kind).otherwise(f"short_{detector.kind}")
        return F.struct(
            F.lit(detector_index).alias("detector"),
            kind.alias("kind"),
            F.lit(detector.role).alias("role"),
            strong.alias("strong"),
            F.lit(detector.last_resort).alias("last_resort"),
            F.length(match).alias("length"),
            F.octet_length(match).alias("bytes"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.octet_length(gap) + F.octet_length(match)).alias("byte_advance"),
        )

    gaps = F.split("text", detector.pattern)
    matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    return F.transform(
        F.zip_with(gaps, matches, build_match_struct),
        lambda m, i: m.withField("ordinal", i),
    )
