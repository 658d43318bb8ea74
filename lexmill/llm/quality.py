"""Rule-based document quality filtering, using only built-in Spark functions.

The text is scanned once to compute all metrics and a bitmask of failed rules. Applying, comparing
and ablating policies then needs only the bitmasks in the stored metrics table, not the text.
Words are split on ASCII whitespace and lines on LF; both are compared by exact match.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.columns import as_text, with_struct_fields

REPEAT_WINDOW = 5
MAX_RULES = 63


class Rule(NamedTuple):
    """A named SQL predicate over the metrics that is true when a document fails."""

    name: str
    fails: str


# A rule's index is its bit position. Stored bitmasks depend on this order, so only append rules.
RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_capitals > 60 * n_letters"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("few_letters", "100 * (n_letters + n_digits) < 70 * word_chars"),
    Rule("mostly_digits", "n_digits > n_letters"),
    Rule("exclamations", "100 * n_exclamations > 25 * n_words"),
    Rule("broken_characters", "100 * n_broken > word_chars"),
)


def rule_bitmask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules; an unknown name raises a ``KeyError``."""
    bits = {rule.name: 1 << pos for pos, rule in enumerate(rules)}
    return reduce(operator.or_, (bits[name] for name in names), 0)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` ``soft`` ones."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0
    rules: Sequence[Rule] = RULES

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        hard_failures = failed_bits.bitwiseAND(rule_bitmask(self.hard, self.rules))
        soft_failures = failed_bits.bitwiseAND(rule_bitmask(self.soft, self.rules))
        return (hard_failures == 0) & (F.bit_count(soft_failures) <= self.tolerated)


# Published versions are immutable so that past decisions stay reproducible.
BASE_POLICY = Policy("v1", hard=("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    "v2",
    hard=(*BASE_POLICY.hard, "symbols", "shouting", "broken_characters"),
    soft=(
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_digits",
        "exclamations",
    ),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def compute_quality_metrics(
    documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace the text column with quality metrics and a ``failed_bits`` bitmask.

    ``n_words`` counts words, ``word_chars`` their code points, and ``n_repeat_words`` the words
    covered by a repeated 5-gram. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier one. ``n_letters``, ``n_capitals``, ``n_digits``, ``n_exclamations``,
    ``n_symbols`` (``#*$%&|<>``) and ``n_broken`` (control and replacement characters) are character
    counts.

    All metrics are 0 for null and empty texts. A rule whose predicate is null does not fail. A text
    of n words takes O(n log n) time, and there is no shuffle.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"a ledger holds at most {MAX_RULES} rules")
    bits = [
        F.when(F.expr(rule.fails), 1 << pos).otherwise(0)
        for pos, rule in enumerate(rules)
    ]
    failed_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("bigint")
    )
    metrics = with_struct_fields(documents, _let(as_text(text), _compute_text_metrics))
    return metrics.drop(text).withColumn("failed_bits", failed_bits)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the names of the ``failed_rules``."""
    bits = F.col("failed_bits")
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": F.lit(policy.version),
            "failed_rules": _rule_names(bits, policy.rules),
        }
    )


def drop_low_quality(
    documents: DataFrame, text: str = "text", policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Null and empty texts count as too short."""
    wrapped = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    metrics = compute_quality_metrics(wrapped, rules=policy.rules)
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def ablate_rules(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Report the effect of removing each ``rule`` from a policy; empty input gives no rows.

    ``failed`` counts the documents that fail the rule. ``rescued`` and ``rescued_words`` count the
    extra documents and words that would be kept without it. ``implied`` lists the other rules
    failed by all documents that fail it, and ``overlapping`` those failed by at least one.
    """
    bits = F.col("failed_bits")
    doc_count = F.col("documents")
    names = F.lit([rule.name for rule in policy.rules])
    cases = _aggregate_by_failed_bits(metrics).select(
        "*", F.posexplode(names).alias("bit", "rule")
    )
    fails_rule = F.getbit(bits, F.col("bit")) == 1
    other_bits = bits.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit)")))
    newly_kept = ~policy.keeps(bits) & policy.keeps(other_bits)
    return cases.groupBy(F.lit(policy.version).alias("policy"), "rule").agg(
        F.zeroifnull(F.sum(F.when(fails_rule, doc_count))).alias("failed"),
        F.zeroifnull(F.sum(F.when(newly_kept, doc_count))).alias("rescued"),
        F.zeroifnull(F.sum(F.when(newly_kept, F.col("words")))).alias("rescued_words"),
        _rule_names(F.bit_and(F.when(fails_rule, other_bits)), policy.rules).alias(
            "implied"
        ),
        _rule_names(F.bit_or(F.when(fails_rule, other_bits)), policy.rules).alias(
            "overlapping"
        ),
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    bits = F.col("failed_bits")
    kept_flags = [
        before.keeps(bits).alias("kept_before"),
        after.keeps(bits).alias("kept_after"),
    ]
    totals = [F.sum(name).alias(name) for name in ("documents", "words")]
    return _aggregate_by_failed_bits(metrics).groupBy(*kept_flags).agg(*totals)


def _aggregate_by_failed_bits(metrics: DataFrame) -> DataFrame:
    totals = [F.count("*").alias("documents"), F.sum("n_words").alias("words")]
    return metrics.groupBy("failed_bits").agg(*totals)


def _rule_names(bits: Column, rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules whose bits are set."""
    names = [
        F.when(bits.bitwiseAND(1 << pos) != 0, rule.name)
        for pos, rule in enumerate(rules)
    ]
    return F.concat_ws(",", *names)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. In an array lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), body)[0]


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        remaining_chars = parts["marks"]

        def count_chars(characters: str) -> Column:
            return F.length(F.regexp_replace(remaining_chars, f"[^{characters}]+", ""))

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.array_size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            "n_repeat_words": _let(_windows(words), _count_words_in_repeats),
            "n_lines": F.array_size(lines),
            "n_letters": word_chars
            - F.length(remaining_chars)
            + count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_exclamations": count_chars("!"),
            "n_broken": count_chars(r"\p{Cc}\x{FFFD}"),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    # In Java, \s matches ASCII whitespace. Stripping it and lowercase letters leaves a much shorter
    # string ("marks"), so character classes are counted on that instead of the full text.
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
    )
    return _let(parts, build_metrics)


def _windows(words: Column) -> Column:
    def build_ngram(first: Column, pos: Column) -> Column:
        rest = [F.get(words, pos + offset) for offset in range(1, REPEAT_WINDOW)]
        return F.concat_ws(" ", F.array(first, *rest))

    ngram_count = F.greatest(F.array_size(words) - REPEAT_WINDOW + 1, F.lit(0))
    return F.transform(F.slice(words, 1, ngram_count), build_ngram)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have none, so a hash-based check runs first.
    """

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_ngrams, index - 1)
            after = F.get(sorted_ngrams, index + 1)
            return (entry["words"] == before["words"]) | (
                entry["words"] == after["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(pos: Column, index: Column) -> Column:
            return F.least(pos - F.get(positions, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(positions, count_new_words), F.lit(0), lambda a, b: a + b
        )

    indexed = F.transform(
        windows, lambda x, i: F.struct(x.alias("words"), i.alias("place"))
    )
    all_distinct = F.array_size(F.array_distinct(windows)) == F.array_size(windows)
    repeated_word_count = _let(
        _let(F.sort_array(indexed), find_duplicates), count_covered_words
    )
    return F.when(all_distinct, 0).otherwise(repeated_word_count)
