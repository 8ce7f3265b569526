"""Heuristic quality rules, evaluated as a short-circuit cascade using only DataFrame functions.

Each rule's cost and selectivity are profiled on a sample. The rules are then ordered greedily by rejections per
unit of cost among the documents that pass earlier rules (Babu et al., "Adaptive ordering of pipelined stream
filters", 2004), and evaluation stops at the first rule that rejects a document. The order affects how much work is
done and which rule is reported, but never whether a document is kept.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    split_into_words,
)

SAMPLE_ROWS = 1_000
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class TokenizedText:
    """A text and its words, tokenized once and shared by all rules."""

    chars: Column
    words: Column


Metric = Callable[[TokenizedText], Column]


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes the value of ``measure`` and the word count; a null result counts as a pass."""

    name: str
    measure: Metric
    rejects: Callable[[Column, Column], Column]


def n_words(text: TokenizedText) -> Column:
    return F.size(text.words).cast("long")


def word_chars(text: TokenizedText) -> Column:
    """Count the code points in all words."""
    return F.length(F.array_join(text.words, "")).cast("long")


def n_symbols(text: TokenizedText) -> Column:
    """Count characters typical of markup, menus and tables."""
    return F.regexp_count(text.chars, F.lit("[#*$%&|<>]")).cast("long")


def n_letterless_words(text: TokenizedText) -> Column:
    return F.regexp_count(text.chars, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")).cast("long")


def n_shouted_words(text: TokenizedText) -> Column:
    """Count all-caps words: those whose first two letters are adjacent capitals, with no lowercase letter after."""
    return F.regexp_count(
        text.chars, F.lit(r"(?<!\S)[^\s\p{L}]*+\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)")
    ).cast("long")


def n_stuttered_words(text: TokenizedText) -> Column:
    """Count words that repeat the previous word."""
    return F.size(
        F.filter(text.words, lambda word, i: word == F.get(text.words, i - 1))
    ).cast("long")


def n_dup_lines(text: TokenizedText) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return evaluate_once(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ).cast("long")


def dup_line_share(text: TokenizedText) -> Column:
    """Return the fraction of characters in non-blank lines that belong to duplicates of an earlier line."""

    def duplicate_fraction(lines: Column) -> Column:
        return 1 - F.try_divide(
            F.length(F.array_join(F.array_distinct(lines), "")),
            F.length(F.array_join(lines, "")),
        )

    return evaluate_once(_non_blank_lines(text), duplicate_fraction)


def n_repeat_words(text: TokenizedText) -> Column:
    """Count words covered by any repeated five-word window, including its first occurrence.

    Window hashes act as a prefilter: they rule out most texts and leave only a few windows to compare as strings.
    """
    starts = F.sequence(F.lit(0), F.size(text.words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(text.words[start + i] for i in range(REPEAT_WINDOW))
        ),
    )

    def build_window_entry(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(text.words[start + i] for i in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("value"), start.alias("start"))

    def count_repeated_words(window_hashes: Column) -> Column:
        candidate_starts = _find_duplicate_starts(
            F.transform(
                window_hashes,
                lambda value, i: F.struct(value.alias("value"), i.alias("start")),
            )
        )
        duplicate_starts = F.sort_array(
            _find_duplicate_starts(F.transform(candidate_starts, build_window_entry))
        )
        return F.when(
            F.size(F.array_distinct(window_hashes)) < F.size(window_hashes),
            evaluate_once(duplicate_starts, _count_covered_words),
        ).otherwise(0)

    return (
        F.when(
            F.size(text.words) > REPEAT_WINDOW,
            evaluate_once(hashes, count_repeated_words),
        )
        .otherwise(0)
        .cast("long")
    )


TOO_SHORT = Rule("too_short", n_words, lambda count, _: count < 10)
REPETITIVE = Rule(
    "repetitive",
    n_repeat_words,
    lambda count, word_count: 100 * count > 20 * word_count,
)
# The thresholds are looser than those of Rae et al. (2021), so only clearly low-quality text is rejected.
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        word_chars,
        lambda count, word_count: (count < 2 * word_count) | (count > 20 * word_count),
    ),
    Rule("symbols", n_symbols, lambda count, word_count: 100 * count > 30 * word_count),
    Rule(
        "few_letters",
        n_letterless_words,
        lambda count, word_count: 2 * count > word_count,
    ),
    Rule(
        "shouting",
        n_shouted_words,
        lambda count, word_count: 100 * count > 60 * word_count,
    ),
    Rule(
        "stuttering",
        n_stuttered_words,
        lambda count, word_count: 100 * count > 30 * word_count,
    ),
    Rule("repeated_lines", dup_line_share, lambda fraction, _: fraction > 0.3),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
    free: Sequence[Metric] = (),
) -> list[Rule]:
    """Order the rules by rejections per unit of cost, profiled on about ``sample_rows`` documents.

    Metrics in ``free`` are computed for every document anyway, so rules that use them have zero cost.
    """

    def profile_rule(text: TokenizedText, rule: Rule) -> Column:
        def nano_time() -> Column:
            return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

        return F.array(
            nano_time(),
            _is_rejected(rule, text, rule.measure(text)).cast("long"),
            nano_time(),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiles = sample.select(
        _apply_to_tokenized_text(
            lambda text: F.array(*(profile_rule(text, rule) for rule in rules))
        )
    ).collect()
    start_ns, rejected, end_ns = (
        np.array([row[0] for row in profiles], np.int64)
        .reshape(len(profiles), len(rules), 3)
        .T
    )
    cost = np.where(
        np.array([rule.measure in free for rule in rules], bool)[:, None],
        0,
        end_ns - start_ns,
    )
    return [rules[index] for index in greedy_order(rejected > 0, cost)]


def greedy_order(rejected: np.ndarray, cost: np.ndarray) -> list[int]:
    """Return rule indices, ordered greedily by rejections per unit of cost among the documents not yet rejected.

    Both matrices have one row per rule and one column per document.
    """
    remaining_rules = list(range(len(rejected)))
    passing = np.ones(rejected.shape[1], bool)
    order = []
    while remaining_rules:
        # Add-half smoothing makes rules that reject nothing in the sample run cheapest first.
        scores = (rejected[:, passing].sum(axis=1) + 0.5) / (
            cost[:, passing].sum(axis=1) + 1
        )
        order.append(max(remaining_rules, key=scores.__getitem__))
        remaining_rules.remove(order[-1])
        passing &= ~rejected[order[-1]]
    return order


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Mapping[str, Metric] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a column for each metric in ``report``, then ``rejected_by`` (a rule name, or null) and ``kept``.

    Each row is evaluated independently on its full text, so there is no shuffle, and duplicate rows and null ids
    need no special handling. Null text is treated as empty, which the default rules reject as too short. If several
    rules reject a text, the one reported depends on the profiled timings. Empty input returns no rows.
    """
    report = dict(report or {})
    ordered_rules = order_rules(docs, rules, sample_rows, free=list(report.values()))

    def evaluate_text(text: TokenizedText) -> Column:
        def build_result(metric_values: Column) -> Column:
            precomputed = {
                metric: metric_values[name] for name, metric in report.items()
            }
            report_columns = [metric_values[name].alias(name) for name in report]
            return F.struct(
                *report_columns,
                _first_failed_rule(ordered_rules, text, precomputed).alias(
                    "rejected_by"
                ),
            )

        return evaluate_once(
            F.struct(*(metric(text).alias(name) for name, metric in report.items())),
            build_result,
        )

    evaluated = with_struct_fields(
        docs, _apply_to_tokenized_text(evaluate_text), [*report, "rejected_by"]
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, without adding columns."""
    ordered_rules = order_rules(docs, rules, sample_rows)
    return docs.filter(
        _apply_to_tokenized_text(
            lambda text: _first_failed_rule(ordered_rules, text, {}).isNull()
        )
    )


def _apply_to_tokenized_text(func: Callable[[TokenizedText], Column]) -> Column:
    return evaluate_once(
        split_into_words(text_or_empty()),
        lambda words: func(TokenizedText(text_or_empty(), words)),
    )


def _first_failed_rule(
    rules: Sequence[Rule], text: TokenizedText, precomputed: Mapping[Metric, Column]
) -> Column:
    """Return the first failed rule's name, or null. ``coalesce`` short-circuits, so later rules are not evaluated."""
    failures = [
        F.when(
            _is_rejected(
                rule,
                text,
                (
                    precomputed[rule.measure]
                    if rule.measure in precomputed
                    else rule.measure(text)
                ),
            ),
            rule.name,
        )
        for rule in rules
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _is_rejected(rule: Rule, text: TokenizedText, metric_value: Column) -> Column:
    return F.coalesce(
        evaluate_once(metric_value, lambda value: rule.rejects(value, n_words(text))),
        F.lit(False),
    )


def _non_blank_lines(text: TokenizedText) -> Column:
    return F.filter(F.split(text.chars, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_duplicate_starts(entries: Column) -> Column:
    """Return the ``start`` of each entry whose ``value`` occurs more than once."""

    def select_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["value"] == prev_entry["value"]) | (
                entry["value"] == next_entry["value"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    return evaluate_once(F.sort_array(entries), select_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window. ``starts`` must be sorted in ascending order."""
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
