"""Test quality metrics against a Python reference and ablations against reapplying the policy."""

import re
from collections import Counter
from dataclasses import replace

from lexmill.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    drop_low_quality,
)
from lexmill.sources.workspace import staged
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_text
from tests.support import bag, table

CLEAN_TEXT = random_text(1, 60, 100, "word")
# Synthetic low-quality texts, mapped to the rules each is expected to fail.
REJECTION_CASES = {
    "just three words": "too_short",
    "spam spam eggs " * 20: "repeated_passages",
    CLEAN_TEXT.replace(" ", "# "): "symbols",
    CLEAN_TEXT.upper(): "shouting",
    CLEAN_TEXT + "\nmenu\nmenu\nmenu": "repeated_lines",
    CLEAN_TEXT.replace(" ", "! "): "exclamations",
    CLEAN_TEXT.replace(" ", "!!! "): "few_letters,exclamations",
    CLEAN_TEXT.replace("o", "�"): "broken_characters",
}


def measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *REJECTION_CASES,
        *[random_text(seed, seed, 2) for seed in range(40)],
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
        "x\nx\r\nx \n\n \n \nx",
        f"{random_text(1, 100_000)} {random_text(1, 7)}",
    ]
    rows = collect_sorted(compute_quality_metrics(documents(spark, texts)))
    actual = [
        (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in rows
    ]
    assert actual == list(map(measured, texts))


def test_policy_flags_failed_rules_and_allows_one_soft_failure(spark):
    rows = collect_sorted(
        apply_policy(
            compute_quality_metrics(documents(spark, [CLEAN_TEXT, *REJECTION_CASES]))
        )
    )
    assert [row.failed_rules for row in rows] == ["", *REJECTION_CASES.values()]
    assert [row.failed_rules for row in rows if row.kept] == [
        "",
        "repeated_lines",
        "exclamations",
    ]


def test_ablations_match_reapplying_policy_without_each_rule(spark):
    metrics_df = staged(
        compute_quality_metrics(
            documents(spark, [CLEAN_TEXT, None, "SPAM! " * 30, *REJECTION_CASES])
        ),
        "ledger",
    )

    def count_kept(policy):
        return apply_policy(metrics_df, policy).filter("kept").count()

    ablations = {row.rule: row for row in ablate_rules(metrics_df).collect()}
    baseline = count_kept(CURRENT_POLICY)
    for name, _ in RULES:
        hard, soft = (
            tuple({*rule_names} - {name})
            for rule_names in (CURRENT_POLICY.hard, CURRENT_POLICY.soft)
        )
        assert (
            ablations[name].rescued
            == count_kept(replace(CURRENT_POLICY, hard=hard, soft=soft)) - baseline
        )
    assert ablations["shouting"][2:] == (2, 1, 60, "", "repeated_passages,exclamations")
    assert ablations["few_letters"].implied == "exclamations"
    comparison_df = compare_policies(metrics_df, BASE_POLICY, CURRENT_POLICY).drop(
        "words"
    )
    assert set(bag(comparison_df)) == {
        (True, True, 3),
        (True, False, 4),
        (False, False, 4),
    }


def test_custom_rules_can_use_all_63_bits(spark):
    rules = [Rule(f"under_{n}", f"n_words < {n}") for n in range(63)]
    policy = Policy("long", hard=("under_62",), rules=rules)
    filtered_df = drop_low_quality(
        documents(spark, [random_text(1, 61), random_text(1, 62)]), policy=policy
    )
    assert bag(filtered_df, "doc_id") == {(1,): 1}


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    staged_df = staged(documents(spark, [CLEAN_TEXT]), "documents")
    plan = drop_low_quality(staged_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = [
        (None, CLEAN_TEXT, "a", "b"),
        (None, CLEAN_TEXT, "a", "b"),
        (2, None, "c", "d"),
    ]
    input_df = table(
        spark, "doc_id bigint, text string, n_words string, _fields string", rows
    )
    assert bag(drop_low_quality(input_df)) == {rows[0]: 2}
    assert bag(compute_quality_metrics(input_df), "n_words", "_fields") == {
        (60, "b"): 2,
        (0, "d"): 1,
    }
    assert ablate_rules(compute_quality_metrics(input_df.limit(0))).count() == 0
