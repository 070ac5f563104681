"""Detect license notices with an ordered list of signatures.

A keyword prefilter evaluates only the signatures whose keyword appears in the text, so most texts
skip pattern matching. Overlaps are then resolved in position order: a match contained in another is
suppressed (e.g. "CC BY" in "CC BY-NC 4.0"), and for partial overlaps the higher priority is kept.

Signatures are embedded as literal data, so the query plan stays small regardless of their number.
All processing is row-local and uses the DataFrame API: there is no shuffle, and no Python runs on
the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from issueclock.llm.license_rules import CONFIDENCE, SIGNATURES, Signature
from issueclock.llm.words import ALPHANUMERIC

_RULE_FIELDS = "rule: int, label: string, priority: int, confidence: double"
_MATCHES_SCHEMA = f"array<struct<first_word: long, n_words: long, {_RULE_FIELDS}>>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{ALPHANUMERIC}+"), 0)


def _build_keyword_map(signatures: Sequence[Signature]) -> Column:
    """Build a constant map column from each keyword to its signatures."""
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule_index, signature in enumerate(signatures):
        rules_by_keyword.setdefault(signature.keyword, []).append(
            {
                "rule": rule_index,
                "label": signature.label,
                "priority": signature.priority,
                "confidence": CONFIDENCE[signature.priority],
                "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
            }
        )
    schema = f"map<string, array<struct<{_RULE_FIELDS}, pattern: string>>>"
    return from_json(lit(json.dumps(rules_by_keyword)), schema)


def _find_matches(normalized_text: Column, rule: Column) -> Column:
    # Normalized text never contains "<", so it can safely mark the first word of each match.
    marked_words = split(
        regexp_replace(normalized_text, rule["pattern"], lit("<$0")), " "
    )
    starts = array_compact(
        transform(marked_words, lambda word, i: when(word.startswith("<"), i))
    )

    def build_match(start: Column, matched_text: Column) -> Column:
        fields = (rule[name] for name in ("rule", "label", "priority", "confidence"))
        return struct(start, size(split(matched_text, " ")), *fields)

    def attach_positions(matched_texts: Column) -> Column:
        return when(
            size(matched_texts) > 0,
            zip_with(starts, matched_texts, build_match).cast(_MATCHES_SCHEMA),
        )

    return _let(
        regexp_extract_all(normalized_text, rule["pattern"], 0), attach_positions
    )


def _sort_matches(matches: Column) -> Column:
    """Sort matches by start position, then descending length, then signature order."""
    keyed_matches = transform(
        matches,
        lambda m: struct(m["first_word"], -m["n_words"], m["rule"], m.alias("match")),
    )
    return sort_array(keyed_matches)["match"]


def _group_overlapping_matches(matches: Column) -> Column:
    """Group sorted matches, starting a new group at each match that overlaps no earlier one."""
    match_starts = matches["first_word"]

    def get_trailing_positions(match: Column) -> Column:
        start = match["first_word"]
        return array_remove(sequence(start, start + match["n_words"] - 1), start)

    group_starts = array_except(
        match_starts, flatten(transform(matches, get_trailing_positions))
    )
    # Encode group starts as even markers and match starts as odd ones. After sorting, the index of
    # the n-th group marker minus n is the index of that group's first match.
    markers = transform(group_starts, lambda pos: 2 * pos), transform(
        match_starts, lambda pos: 2 * pos + 1
    )
    sorted_markers = sort_array(concat(*markers))
    marker_indices = transform(
        sorted_markers, lambda marker, i: when(marker % 2 == 0, i)
    )
    group_offsets = transform(
        array_compact(marker_indices), lambda marker_index, n: marker_index - n
    )

    def slice_matches(start: Column, end: Column) -> Column:
        last_index = coalesce(end, size(matches)) - 1
        return transform(sequence(start, last_index), lambda i: get(matches, i))

    return _let(
        group_offsets,
        lambda offsets: zip_with(
            offsets, F.slice(offsets, 2, size(offsets)), slice_matches
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlapping matches and drop denials.

    The aggregate copies its accumulator at every step, so each overlap group is reduced separately.
    """

    def merge_match(acc: Column, match: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        previous_end = previous["first_word"] + previous["n_words"]
        overlaps = match["first_word"] < previous_end
        is_contained = match["first_word"] + match["n_words"] <= previous_end
        replaced = array_append(F.slice(acc, 1, size(acc) - 1), match)
        return (
            when(
                is_contained | overlaps & (match["priority"] < previous["priority"]),
                acc,
            )
            .when(overlaps & (match["priority"] > previous["priority"]), replaced)
            .otherwise(array_append(acc, match))
        )

    resolved_groups = transform(
        _group_overlapping_matches(matches),
        lambda group: aggregate(group, array().cast(_MATCHES_SCHEMA), merge_match),
    )
    return F.filter(flatten(resolved_groups), lambda match: match["label"].isNotNull())


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document for license notices.

    Returns one row per input row with ``doc_id``, ``n_words``, all ``matches``, the ``detections``
    that remain after overlap resolution, and ``score`` (the highest detection confidence, or 0).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has ``first_word`` (zero-based), ``n_words``, ``label``, ``priority``, ``confidence`` and
    ``rule`` (the signature's index). If signatures match the same span, the earlier one wins.

    Null or empty texts have no words or matches. Rows are processed independently, so null and
    duplicate ids pass through. Texts are never truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    # Unicode lowercasing is much faster than translating only A-Z, and loses no words or keywords.
    tokenized_df = documents.select(
        "doc_id", text.alias("text"), _words(lower(text)).alias("words")
    )
    keywords = lit(sorted({signature.keyword for signature in signatures}))
    keyword_hits_df = tokenized_df.select(
        "doc_id",
        "text",
        size("words").cast("long").alias("n_words"),
        array_intersect("words", keywords).alias("keywords"),
    )

    keyword_map = _build_keyword_map(signatures)
    candidate_rules = flatten(
        transform("keywords", lambda keyword: keyword_map[keyword])
    )
    normalized_text = array_join(
        _words(translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())), " "
    )
    matches_per_rule = _let(
        normalized_text,
        lambda bound_text: transform(
            candidate_rules, lambda rule: _find_matches(bound_text, rule)
        ),
    )
    matches = when(
        size("keywords") > 0, _sort_matches(flatten(array_compact(matches_per_rule)))
    )
    matched_df = keyword_hits_df.select(
        "doc_id",
        "n_words",
        coalesce(matches, array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )
    resolved_df = matched_df.withColumn("detections", _resolve_overlaps(col("matches")))
    score = coalesce(array_max("detections.confidence"), lit(0.0))
    return resolved_df.withColumn("score", score)
