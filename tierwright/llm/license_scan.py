"""Rule-based license detection using only built-in Spark SQL functions, with no shuffle.

A rule's regex runs only on texts that contain all of its keywords. Matches contained in a longer match are
suppressed first, and any remaining overlaps are resolved by rule priority (earlier rules take precedence).
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tierwright.llm.corpus import let, extract_words
from tierwright.llm.license_rules import RULES, LicenseRule

_RULE_SCHEMA = "priority: int, label: string, pattern: string, keywords: array<string>, confidence: double, is_base: boolean"
# Marks the start of a match. It is a word separator, so it cannot occur inside a word.
_MATCH_MARKER = "\x01"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words`, all `matches` and `detections` (the unsuppressed matches) for each row.

    Each match has zero-based word offsets `start` and `end` (exclusive), plus its rule's `priority` (0 is highest),
    `label`, `confidence` and `is_base`. Both arrays are sorted by position. Null and empty texts have no words or
    matches. Texts are scanned in full regardless of length. Duplicate rows and null ids are preserved.
    """
    if patterns_without_keywords := [
        rule.pattern for rule in rules if not rule.keywords
    ]:
        raise ValueError(f"every rule needs a keyword: {patterns_without_keywords}")
    words_df = docs.select("doc_id", extract_words().alias("words"))
    matches_df = words_df.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _matches(rules).alias("matches"),
    )
    outermost_matches = _suppress_overlapping_matches(col("matches"), _contains)
    return matches_df.withColumn(
        "detections",
        let(
            outermost_matches,
            lambda matches: _suppress_overlapping_matches(
                matches, _overlaps_with_higher_priority
            ),
        ),
    )


def _index_rules_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    """Index each rule by its rarest keyword across all rules, using a single literal to keep the query plan small."""
    keyword_counts = Counter(keyword for rule in rules for keyword in rule.keywords)
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        entry = rule._asdict() | {
            "priority": priority,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        rules_by_keyword[min(rule.keywords, key=keyword_counts.get)].append(entry)
    return from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<struct<{_RULE_SCHEMA}>>>"
    )


def _matches(rules: Sequence[LicenseRule]) -> Column:
    keywords = split(
        lit(" ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))),
        " ",
    )

    def get_candidate_rules(doc_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return forall(
                rule.keywords, lambda keyword: array_contains(doc_keywords, keyword)
            )

        indexed_rules = transform(
            doc_keywords,
            lambda keyword: try_element_at(_index_rules_by_keyword(rules), keyword),
        )
        return F.filter(flatten(array_compact(indexed_rules)), has_all_keywords)

    def apply_rules(candidate_rules: Column) -> Column:
        def scan_text(text: Column) -> Column:
            matching_rules = F.filter(
                candidate_rules, lambda rule: regexp_like(text, rule.pattern)
            )
            return sort_array(
                flatten(
                    transform(
                        matching_rules, lambda rule: _find_rule_matches(rule, text)
                    )
                )
            )

        return when(size(candidate_rules) > 0, let(array_join("words", " "), scan_text))

    return coalesce(
        let(let(array_intersect("words", keywords), get_candidate_rules), apply_rules),
        array(),
    )


def _find_rule_matches(rule: Column, text: Column) -> Column:
    """Find all matches of one rule. Markers give the word offsets in linear time, regardless of the match count."""
    marked_words = split(
        regexp_replace(text, rule.pattern, lit(f"{_MATCH_MARKER}$0")), " "
    )
    starts = array_compact(
        transform(
            marked_words, lambda word, idx: when(word.startswith(_MATCH_MARKER), idx)
        )
    )
    return zip_with(
        starts,
        regexp_extract_all(text, rule.pattern, 0),
        lambda start, phrase: struct(
            start.cast("long").alias("start"),
            (start + size(split(phrase, " "))).cast("long").alias("end"),
            *(
                rule[field].alias(field)
                for field in ("priority", "label", "confidence", "is_base")
            ),
        ),
    )


def _contains(rival: Column, match: Column) -> Column:
    is_longer = rival.end - rival.start > match.end - match.start
    return is_longer & (rival.start <= match.start) & (rival.end >= match.end)


def _overlaps_with_higher_priority(rival: Column, match: Column) -> Column:
    return (
        (rival.priority < match.priority)
        & (rival.start < match.end)
        & (match.start < rival.end)
    )


def _suppress_overlapping_matches(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match for which an overlapping neighbor satisfies `suppresses(neighbor, match)`.

    A rule starts at most one match per word, so overlapping matches fall within a bounded window of the sorted array.
    """
    max_length = array_max(transform(matches, lambda match: match.end - match.start))
    search_radius = least(
        max_length * size(array_distinct(matches.priority)), size(matches)
    ).cast("int")

    def suppress_within_radius(radius: Column) -> Column:
        def should_keep(match: Column, idx: Column) -> Column:
            neighbors = F.slice(
                matches, greatest(idx + 1 - radius, lit(1)), 2 * radius + 1
            )
            return ~exists(neighbors, lambda neighbor: suppresses(neighbor, match))

        return F.filter(matches, should_keep)

    return let(search_radius, suppress_within_radius)
