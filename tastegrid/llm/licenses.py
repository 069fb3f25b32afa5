"""Rule-based detection of licenses and rights notices, using only column expressions and no shuffle."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.llm.license_rules import BASE_PHRASES, RULES, LicenseRule

# Any non-alphanumeric ASCII character. Listing the characters individually matches faster than using ranges.
SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)
# A run of separators, unless it is already a single space.
GAP = f"{SEPARATOR}(?:{SEPARATOR}+|(?<! ))"
# Prefixed to words where a match may start. It is a separator, so it cannot occur inside a word.
CANDIDATE_MARKER = "!"
# Patterns without escapes, uppercase, lookbehinds or wildcards can be combined into one case-insensitive full-text regex.
SELF_CONTAINED = re.compile(r"(?:\[\^ \]\+|[^\\A-Z^<.*+])*")
RULE_MAP_SCHEMA = "map<string, array<struct<label: string, pattern: string, priority: int, confidence: double, place: int>>>"

# Maximum number of words a single match can span.
MAX_MATCH_WORDS = 40


def scan_licenses(text: Column | str, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return a struct describing the notices in the full text. Null is treated as empty; word positions are 0-based.

    A rule is evaluated only at its keywords. When several rules match at the same position, the best
    match is chosen by highest priority, then longest span, then rule order. That match is suppressed
    if a higher-priority match overlaps it or an equal-priority match contains it.
    A single regex pass marks candidate keywords, and only texts with a candidate are tokenized.

    The fields are ``n_words``; the unsuppressed ``detections``, each with a ``label``, ``confidence``
    and word span from ``start`` to ``end`` (exclusive); ``n_base``, ``first_word`` and ``last_word``
    for the base phrases; the sorted ``base_labels``; ``labels``, which adds the detection labels; and
    ``score``, the highest confidence, or 0 if there are no detections.
    """

    def scan_normalized(normalized: Column) -> Column:
        n_words = (
            F.octet_length(normalized)
            - F.octet_length(F.replace(normalized, F.lit(" ")))
            - 1
        )
        words = _evaluate_once(
            F.regexp_replace(
                normalized, _build_candidate_pattern(rules), f" {CANDIDATE_MARKER}"
            ),
            _split_if_marked,
        )
        return _evaluate_once(
            _evaluate_once(words, lambda words: _match_candidates(words, rules)),
            lambda candidates: _build_report(n_words, candidates),
        )

    return _evaluate_once(
        F.regexp_replace(
            F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), GAP, " "
        ),
        scan_normalized,
    )


def _build_candidate_pattern(rules: Sequence[LicenseRule]) -> str:
    """Build a regex matching the space before each keyword where a base phrase or rule may match."""
    keywords = {phrase.split()[0] for phrase in BASE_PHRASES}
    alternatives = list(BASE_PHRASES)
    for rule in rules:
        keywords.update(rule.keywords)
        alternatives += (
            [rule.pattern] if SELF_CONTAINED.fullmatch(rule.pattern) else rule.keywords
        )
    return f" (?i)(?=(?:{_build_alternation(keywords)}) )(?=(?:{'|'.join(alternatives)})(?![^ ]))"


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex matching any of ``words``, grouped by first letter to reduce the branches tried."""
    by_letter = groupby(sorted(words), lambda word: word[0])
    return "|".join(
        f"{letter}(?:{'|'.join(word[1:] for word in group)})"
        for letter, group in by_letter
    )


def _split_if_marked(text: Column) -> Column:
    return F.when(
        text.contains(CANDIDATE_MARKER), F.split(F.trim(text), " ")
    ).otherwise(F.array())


def _match_candidates(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the position, base phrase label and best rule match for each marked word."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[keyword].append(
                {
                    **vars(rule),
                    "pattern": f"^(?:{rule.pattern})(?![^ ])",
                    "place": rule_index,
                }
            )
    rule_map = F.from_json(F.lit(json.dumps(rules_by_keyword)), RULE_MAP_SCHEMA)

    def match_at(start: Column) -> Column:
        def match_window(window: Column) -> Column:
            base_labels = [
                F.when(window.startswith(f"{phrase} "), label)
                for phrase, label in BASE_PHRASES.items()
            ]
            best_match = _best_match(
                F.try_element_at(rule_map, F.substring_index(window, " ", 1)),
                start,
                window,
            )
            return F.struct(
                start.alias("start"),
                F.coalesce(*base_labels).alias("base"),
                best_match.alias("winner"),
            )

        window = F.concat(
            F.array_join(F.slice(words, start + 1, MAX_MATCH_WORDS), " "), F.lit(" ")
        )
        return _evaluate_once(
            F.translate(window, ascii_uppercase + CANDIDATE_MARKER, ascii_lowercase),
            match_window,
        )

    starts = F.transform(
        words,
        lambda word, position: F.when(word.startswith(CANDIDATE_MARKER), position),
    )
    return F.transform(F.array_compact(starts), match_at)


def _best_match(rules: Column, start: Column, window: Column) -> Column:
    def match_rule(rule: Column) -> Column:
        n_words = F.regexp_count(
            F.call_function("regexp_extract", window, rule["pattern"], F.lit(0)),
            F.lit("[^ ]+"),
        )
        sort_keys = {
            "priority": rule["priority"],
            "end": start + n_words,
            "earliness": -rule["place"],
        }
        fields = {
            **sort_keys,
            "start": start,
            "label": rule["label"],
            "confidence": rule["confidence"],
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.array_max(
        F.filter(F.transform(rules, match_rule), lambda match: match["end"] > start)
    )


def _suppress_overlaps(winners: Column) -> Column:
    """Drop unlabelled and suppressed matches.

    Matches have distinct start positions, so only the nearest ``MAX_MATCH_WORDS`` on either side can overlap one.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] < match["start"]) & (match["end"] <= other["end"])
        return (other["priority"] > match["priority"]) & overlaps | (
            other["priority"] == match["priority"]
        ) & contains

    def should_keep(match: Column, index: Column) -> Column:
        nearby = F.slice(
            winners,
            F.greatest(index + 1 - MAX_MATCH_WORDS, F.lit(1)),
            2 * MAX_MATCH_WORDS + 1,
        )
        return match["label"].isNotNull() & ~F.exists(
            nearby, lambda other: suppresses(other, match)
        )

    fields = ("label", "confidence", "start", "end")
    return F.transform(
        F.filter(winners, should_keep),
        lambda match: F.struct(*[match[name].alias(name) for name in fields]),
    )


def _build_report(n_words: Column, candidates: Column) -> Column:
    base_matches = F.filter(candidates, lambda candidate: candidate["base"].isNotNull())

    def build_struct(detections: Column) -> Column:
        return F.struct(
            n_words.cast("bigint").alias("n_words"),
            F.size(base_matches).cast("bigint").alias("n_base"),
            F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
            F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
            F.sort_array(F.array_distinct(base_matches["base"])).alias("base_labels"),
            F.sort_array(
                F.array_union(base_matches["base"], detections["label"])
            ).alias("labels"),
            F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias(
                "score"
            ),
            detections.alias("detections"),
        )

    return _evaluate_once(
        _evaluate_once(F.array_compact(candidates["winner"]), _suppress_overlaps),
        build_struct,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]
