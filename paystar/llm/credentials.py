"""Detect and redact credentials using only built-in DataFrame functions.

Strong matches are always reported. Weak matches, such as a username, a host or a random
40-character string, are usually harmless and only matter as part of a complete credential. They are
reported when an interval join finds a complementary match nearby in the same paragraph: a secret
complements an identifier or an endpoint, and vice versa.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from paystar.llm.frames import document_key, ensure_parallelism, unique_column_name
from paystar.sources.folders import materialize


@dataclass(frozen=True)
class CredentialRule:
    """Detection rule for one part of a credential. Matches are leftmost and non-overlapping.

    Attributes:
        kind: Label assigned to the rule's spans.
        pattern: Java regex whose first capture group is the span. The group must end the match.
        is_secret: True if the value grants access, False if it only identifies a user or endpoint.
        strong_from: Minimum span length for a match to be reported on its own. ``None`` means that
            matches are always weak.
    """

    kind: str
    pattern: str
    is_secret: bool
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"
_BASE64_CHAR_CLASS = r"[A-Za-z0-9+/]"
_USER_KEY_PATTERN = (
    r"user(?:_?name)?|login|(?:client|app|account|access_?key)_?(?:s?id|name)"
)
_HOST_KEY_PATTERN = r"host(?:name)?|server|endpoint"

RULES = (
    CredentialRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_CLASS}+)",
        True,
        6,
    ),
    CredentialRule("access", r"(AKIA[A-Z0-9]{16,})", False, 20),
    CredentialRule("hex", r"([0-9a-f]{24,})", True, 24),
    CredentialRule(
        "secret",
        rf"(?<![A-Za-z])(?i:pass|pwd?|key|auth){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_CLASS}{{4,}})",
        True,
    ),
    CredentialRule(
        "secret",
        rf"(?<!{_BASE64_CHAR_CLASS})(?={_BASE64_CHAR_CLASS}{{40}}(?!{_BASE64_CHAR_CLASS}))"
        rf"(?={_BASE64_CHAR_CLASS}*[A-Z])(?={_BASE64_CHAR_CLASS}*[a-z])(?={_BASE64_CHAR_CLASS}*[0-9])(?<![.:])({_BASE64_CHAR_CLASS}{{40}})",
        True,
    ),
    CredentialRule("secret", r"://[^\s:/@]++:([^\s/@]++)(?=@)", True),
    CredentialRule(
        "identifier",
        rf"(?i:{_USER_KEY_PATTERN}){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{3,}})",
        False,
    ),
    CredentialRule("identifier", r"(ASIA[A-Z0-9]{16})(?![A-Z0-9])", False),
    CredentialRule(
        "endpoint", r"://(?:[^\s/@]++@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)", False
    ),
    CredentialRule(
        "endpoint",
        rf"(?i:{_HOST_KEY_PATTERN}){_ASSIGNMENT_PATTERN}([A-Za-z][A-Za-z0-9.-]++)(?!://)",
        False,
    ),
    CredentialRule(
        "endpoint",
        r"([0-9](?<![0-9.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3})(?![0-9]|\.[0-9])",
        False,
    ),
)
PARAGRAPH_BREAK = r"(\n[\x20\t\r]*\n)"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, linked: boolean, match_start: int>>"


def find_credentials(
    docs: DataFrame,
    *,
    rules: Sequence[CredentialRule] = RULES,
    max_gap: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and the credential ``spans``.

    Each span has a ``kind`` and zero-based ``start`` and ``end`` offsets in code points (end
    exclusive). ``linked`` is true if it is reported only because of a nearby complementary match.
    ``match_start`` is the offset of the full regex match, e.g. the key in a key-value assignment.
    Spans from different rules may overlap and are sorted by start, then by rule order. Null or
    empty text yields no spans. Null and duplicate ids are passed through, and other columns are
    ignored.

    Args:
        docs: Input documents.
        rules: Detection rules to apply.
        max_gap: Maximum number of code points between two parts of the same credential.
        id_col: Name of the integer id column.
        text_col: Name of the text column.
    """
    scanned_df = _scan(docs, rules, id_col, text_col)
    joined_df = scanned_df.select("key").join(
        _collect_spans(scanned_df, rules, max_gap), "key", "left"
    )
    return joined_df.select(
        "key.doc_id", coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def redact_credentials(
    docs: DataFrame,
    *,
    marker: str = "[REDACTED]",
    rules: Sequence[CredentialRule] = RULES,
    max_gap: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the spans reported by :func:`find_credentials` with ``marker``.

    All rows and columns are preserved. Overlapping or adjacent spans share a single marker. Null
    text and text without credentials are left unchanged.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = materialize(
        _collect_spans(_scan(docs, rules, id_col, text_col), rules, max_gap)
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    joined_df = keyed_df.join(spans_df.toDF(key_col, spans_col), key_col, "left")
    text = col(text_col).cast("string")
    redacted = when(col(spans_col).isNull(), text).otherwise(
        _replace(text, col(spans_col), marker)
    )
    return joined_df.withColumn(text_col, redacted).drop(key_col, spans_col)


def _scan(
    docs: DataFrame, rules: Sequence[CredentialRule], id_col: str, text_col: str
) -> DataFrame:
    """Run all patterns in a single pass, materializing only match lengths and never the secrets.

    ``matches`` holds one array per rule, followed by one for the paragraph breaks.
    """
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts_df = ensure_parallelism(
        docs.select(document_key(id_col, text_col).alias("key"), text.alias("text"))
    )
    texts_df = texts_df.withColumn(
        "matches", array(*(_matches(rule.pattern) for rule in rules))
    )
    paragraph_breaks = when(exists("matches", isnotnull), _matches(PARAGRAPH_BREAK))
    return materialize(
        texts_df.select(
            "key", array_append("matches", paragraph_breaks).alias("matches")
        )
    )


def _matches(pattern: str) -> Column:
    """Return the lengths of the preceding gap, the full match and the span for each match."""
    substrings = {
        "gap": split("text", pattern),
        "whole": regexp_extract_all("text", lit(pattern), 0),
        "span": regexp_extract_all("text", lit(pattern), 1),
    }
    lengths = [
        transform(values, length).alias(name) for name, values in substrings.items()
    ]
    return when(col("text").rlike(pattern), arrays_zip(*lengths))


def _find_rule_matches(
    scanned_df: DataFrame, rules: Sequence[CredentialRule]
) -> DataFrame:
    """Return one row per rule match, with its span offsets and paragraph index."""
    matches_df = scanned_df.filter(exists("matches", isnotnull)).dropDuplicates(["key"])
    matches_df = matches_df.select(
        "key", posexplode("matches").alias("rule", "matches")
    )
    matches_df = matches_df.select(
        "key", "rule", posexplode("matches").alias("number", "lengths")
    )
    cumulative_window = Window.partitionBy("key", "rule").orderBy("number")
    end = (
        F.sum(col("lengths.gap") + col("lengths.whole"))
        .over(cumulative_window)
        .cast("int")
    )
    offsets_df = matches_df.filter("lengths.span IS NOT NULL").select(
        "key",
        "rule",
        (end - col("lengths.span")).alias("start"),
        end.alias("end"),
        (end - col("lengths.whole")).alias("match_start"),
    )
    rule_idx = col("rule")
    paragraph_idx = count_if(rule_idx == len(rules)).over(
        Window.partitionBy("key").orderBy("start")
    )
    min_strong_length = array(*(lit(rule.strong_from).cast("int") for rule in rules))[
        rule_idx
    ]
    return (
        offsets_df.withColumn("scope", paragraph_idx)
        .filter(rule_idx < len(rules))
        .withColumns(
            {
                "is_secret": lit([rule.is_secret for rule in rules])[rule_idx],
                "weak": coalesce(
                    col("end") - col("start") < min_strong_length, lit(True)
                ),
            }
        )
    )


def _link_weak_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``max_gap``.

    This is a binned interval join: two matches are nearby if their spans overlap after each is
    extended by ``max_gap``. An extended span cannot fit inside a bin, so it covers the first or
    last position of every bin it overlaps. The complementary matches in a bin can therefore be
    pre-aggregated to how far they extend from either edge, and each match joins to at most one row
    per bin, regardless of credential density.
    """
    bin_width = max_gap + 1
    extended_end = col("end") + max_gap
    bins = sequence(floor(col("start") / bin_width), floor(extended_end / bin_width))
    binned_df = matches_df.withColumn("bin", explode(bins))
    covers_bin_start = col("start") <= col("bin") * bin_width
    coverage_df = binned_df.groupBy(
        "key", "scope", "bin", (~col("is_secret")).alias("is_secret")
    ).agg(
        F.max(when(covers_bin_start, extended_end)).alias("covered_to"),
        F.min(when(~covers_bin_start, col("start"))).alias("covered_from"),
    )
    candidates_df = binned_df.filter("weak").join(
        coverage_df, ["key", "scope", "bin", "is_secret"]
    )
    is_nearby = (col("start") <= col("covered_to")) | (
        extended_end >= col("covered_from")
    )
    return candidates_df.filter(is_nearby).select(matches_df.columns)


def _collect_spans(
    scanned_df: DataFrame, rules: Sequence[CredentialRule], max_gap: int
) -> DataFrame:
    """Return ``key`` and ``spans`` for each document with at least one reported span."""
    matches_df = _find_rule_matches(scanned_df, rules)
    reported_df = matches_df.filter("NOT weak").union(
        _link_weak_matches(matches_df, max_gap)
    )
    sorted_matches = sort_array(
        collect_set(struct("start", "rule", "end", "weak", "match_start"))
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sorted_matches,
        lambda match: struct(
            kinds[match["rule"]],
            match["start"],
            match["end"],
            match["weak"],
            match["match_start"],
        ),
    )
    return reported_df.groupBy("key").agg(spans.cast(_SPANS_SCHEMA).alias("spans"))


def _replace(text: Column, spans: Column, marker: str) -> Column:
    """Concatenate the text segments outside all spans, using ``marker`` as the separator.

    With starts and ends sorted independently, each such segment runs from an end to the next start.
    """
    starts = array_append(sort_array(spans["start"]), length(text))
    ends = array_prepend(sort_array(spans["end"]), 0)
    segments = F.filter(
        arrays_zip(ends.alias("first"), starts.alias("stop")),
        lambda segment, i: (segment["first"] < segment["stop"])
        | (i % size(spans) == 0),
    )
    substrings = transform(
        segments,
        lambda segment: substring(
            text, segment["first"] + 1, segment["stop"] - segment["first"]
        ),
    )
    return array_join(substrings, marker)
