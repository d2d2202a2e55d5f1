"""Quality filters, evaluated as a short-circuit cascade ordered by rejections per unit cost.

All rules are column expressions, so filtering happens during the scan, without a shuffle or Python UDFs.
Null text is treated as empty and fails ``few_words``. Rows are evaluated independently, so duplicates get
the same result and other columns are ignored. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    java_method,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tidings.llm.common import bind_once, text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_POSITION_BITS = 31
# In Java regexes, \s matches only the space and the five control characters from tab to carriage return.
_SYMBOL, _BULLET_START, _ELLIPSIS_END = (
    r"[#*$%&|<>]",
    r"\A\s*[-*•‣▪]",
    r"(\.\.\.|…)\s*\z",
)


class Rule(NamedTuple):
    """A named quality rule. ``rejects`` maps non-null text to a non-null boolean."""

    name: str
    rejects: Callable[[Column], Column]


class RuleProfile(NamedTuple):
    """A rule's mean cost per document, and its rejection rate among documents that passed the earlier rules."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _words(text: Column) -> Column:
    return array_remove(split(text, r"\s+"), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_duplicate_lines(lines: Column) -> Column:
    return (size(lines) - size(array_distinct(lines))).cast("long")


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    def select_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return bind_once(sort_array(items), select_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits.
    Sorting these yields a few candidate duplicates, which are then verified against the actual words.
    """

    def pack_trigram(word: Column, i: Column) -> Column:
        return shiftleft(
            xxhash64(word, words[i + 1], words[i + 2]), _POSITION_BITS
        ).bitwiseOR(i)

    def unpack_trigram(candidate: Column) -> Column:
        i = candidate.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("window"),
            i.alias("start"),
        )

    packed_trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_trigram
    )
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda item: shiftright(item, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda item: item["window"]
    )
    covered_positions = flatten(
        transform(duplicates, lambda item: sequence(item["start"], item["start"] + 2))
    )
    return size(array_distinct(covered_positions)).cast("long")


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of counts: words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    text = text_or_empty(text)

    def build_counts(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            _count_matches(text, _SYMBOL).alias("n_symbols"),
            bind_once(_non_blank_lines(text), _count_duplicate_lines).alias(
                "n_dup_lines"
            ),
            _count_repeated_trigram_words(words).alias("n_repeat_words"),
        )

    return bind_once(_words(text), build_counts)


def _char_ratio_exceeds(pattern: str, max_ratio: float) -> Callable[[Column], Column]:
    return lambda text: _count_matches(text, pattern) > max_ratio * length(text)


def _line_ratio_exceeds(
    count: Callable[[Column], Column], max_ratio: float
) -> Callable[[Column], Column]:
    return lambda text: bind_once(
        _non_blank_lines(text), lambda lines: count(lines) > max_ratio * size(lines)
    )


def _matching_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda lines: size(F.filter(lines, lambda line: line.rlike(pattern)))


def _is_repetitive(words: Column) -> Column:
    return 100 * _count_repeated_trigram_words(words) > MAX_REPEATED_PERCENT * size(
        words
    ).cast("long")


def _has_abnormal_mean_word_length(words: Column) -> Column:
    return ~try_divide(
        length(array_join(words, "")), greatest(size(words), lit(1))
    ).between(3, 12)


CONTENT_RULES = (
    Rule("few_words", lambda text: ~text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")),
    Rule("repeated_words", lambda text: bind_once(_words(text), _is_repetitive)),
)
# Based on the heuristics of Rae et al. (2021) and Raffel et al. (2020), excluding the English-specific ones.
STYLE_RULES = (
    Rule(
        "word_length",
        lambda text: bind_once(_words(text), _has_abnormal_mean_word_length),
    ),
    Rule("symbols", _char_ratio_exceeds(_SYMBOL, 0.02)),
    Rule("few_letters", _char_ratio_exceeds(r"[^\p{L}\p{M}\s]", 0.35)),
    Rule("capitals", _char_ratio_exceeds(r"\p{Lu}", 0.4)),
    Rule("repeated_lines", _line_ratio_exceeds(_count_duplicate_lines, 0.5)),
    Rule(
        "bullet_lines", _line_ratio_exceeds(_matching_line_counter(_BULLET_START), 0.9)
    ),
    Rule(
        "cut_off_lines", _line_ratio_exceeds(_matching_line_counter(_ELLIPSIS_END), 0.3)
    ),
    Rule(
        "filler_text",
        lambda text: text.contains("Lorem ipsum") | text.contains("lorem ipsum"),
    ),
)
ALL_RULES = CONTENT_RULES + STYLE_RULES


def _evaluate_with_timing(rule: Rule, text: Column) -> Column:
    """Return the rule's result and its elapsed time on the executor, excluding job and scan overhead."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def evaluate(start_ns: Column) -> Column:
        return bind_once(
            rule.rejects(text),
            lambda is_rejected: struct(
                is_rejected.alias("no"), (nano_time() - start_ns).alias("took")
            ),
        )

    return bind_once(nano_time(), evaluate)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, sample_size: int = 2000
) -> list[RuleProfile]:
    """Profile the rules on about ``sample_size`` documents, and order them by rejections per unit cost.

    Rejections are counted only among documents that passed the earlier rules, so a rule made redundant
    by a cheaper one moves to the end. Ties go to the cheaper rule, and an empty table preserves the
    input order. The order affects only the runtime, never which documents pass.
    """
    if not rules:
        return []
    sample_df = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    trials_df = sample_df.select(
        array(*(_evaluate_with_timing(rule, col("text")) for rule in rules)).alias(
            "trials"
        )
    )
    total_times = array(*(F.sum(col("trials")[i]["took"]) for i in range(len(rules))))
    outcomes_df = trials_df.groupBy(col("trials.no").alias("no")).agg(
        F.count("*").alias("docs"), total_times.alias("took")
    )
    remaining = outcomes_df.collect()

    n_sampled = max(sum(row.docs for row in remaining), 1)
    costs = {
        i: max(sum(row.took[i] for row in remaining) / n_sampled, 1.0)
        for i in range(len(rules))
    }
    cascade = []
    while costs:
        rejection_counts = {
            i: sum(row.docs for row in remaining if row.no[i]) for i in costs
        }
        best_index = max(
            costs, key=lambda i: (rejection_counts[i] / costs[i], -costs[i])
        )
        rejection_rate = rejection_counts[best_index] / max(
            sum(row.docs for row in remaining), 1
        )
        cascade.append(
            RuleProfile(rules[best_index], costs.pop(best_index), rejection_rate)
        )
        remaining = [row for row in remaining if not row.no[best_index]]
    return cascade


def first_rejecting_rule(
    cascade: Sequence[RuleProfile], text: Column | str = "text"
) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""

    def evaluate_cascade(bound_text: Column) -> Column:
        rejections = (
            when(profile.rule.rejects(bound_text), profile.rule.name)
            for profile in cascade
        )
        return coalesce(*rejections, lit(None).cast("string"))

    return bind_once(text_or_empty(text), evaluate_cascade)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule."""
    return docs.filter(
        first_rejecting_rule(plan_cascade(docs, rules, sample_size)).isNull()
    )
