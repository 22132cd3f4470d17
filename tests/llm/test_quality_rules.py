"""Test quality rules against reference counts and held-out labels. Low-quality texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise, product
from math import log, log2
from statistics import fmean, pstdev

import numpy as np
import pytest

from rowgraft.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from rowgraft.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    learn_quality_rules,
)
from rowgraft.llm.queries import quality_verdicts
from tests.comparing import to_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_key,
    random_text,
    load_sample_rows,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1)
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    return (
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference(documents):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n \na\r\n#*$%&|<>",
        "w " * 8,
        "w " * 9,
        "a b c " * 20_000,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(7, 60))) for _ in range(60)]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (99, random_text(rng, 100_000)),
    ]
    result_df = apply_quality_rules(documents(rows), DecisionList())
    assert to_multiset(
        result_df.select("doc_id", *METRIC_COLUMNS, "kept", "id")
    ) == to_multiset(
        [
            (key, *reference_metrics(text), not reference_metrics(text)[-1], "extra")
            for key, text in rows
        ]
    )


def brute_force_best_split(
    examples: list[dict],
) -> tuple[float, str, bool, float, float]:
    """Try every split and return the best one's FOIL gain, feature, direction and threshold bounds."""
    log_base_rate = log2(fmean(row["bad"] for row in examples))
    candidates = []
    for feature, above in product("abc", (True, False)):
        values = [row[feature] for row in examples]
        stddev = pstdev(values)
        for low, high in pairwise(sorted(set(values))):
            covered_labels = [
                row["bad"] for row in examples if (row[feature] > low) == above
            ]
            if any(covered_labels):
                gain = sum(covered_labels) * (
                    log2(fmean(covered_labels)) - log_base_rate
                )
                candidates.append(
                    (gain, (high - low) / stddev, feature, above, low, high)
                )
    gain, _, *split = max(candidates)
    return gain, *split


def reference_next_rule(remaining: list[dict]) -> list[tuple]:
    """Grow and prune one rule; return its splits, or [] if it is not significantly better than chance."""

    def get_covered(splits: list[tuple], in_prune_set: bool) -> list[dict]:
        subset = (row for row in remaining if row["prunes"] == in_prune_set)
        return [
            row
            for row in subset
            if all((row[feature] > low) == above for feature, above, low, _ in splits)
        ]

    splits = []
    while (
        len(splits) < 4 and len({row["bad"] for row in get_covered(splits, False)}) == 2
    ):
        gain, *split = brute_force_best_split(get_covered(splits, False))
        if gain <= 0:
            break
        splits.append(split)
    prefixes = [splits[: end + 1] for end in range(len(splits))]
    scores = [
        sum(2 * row["bad"] - 1 for row in get_covered(prefix, True)) - 2 * len(prefix)
        for prefix in prefixes
    ]
    best_prefix = prefixes[scores.index(max(scores))] if splits else []
    labels = [row["bad"] for row in get_covered(best_prefix, True)]
    base_rate = fmean(row["bad"] for row in remaining)
    precision = fmean(labels or [0])
    log_likelihood_ratio = sum(
        log(precision / base_rate if is_bad else (1 - precision) / (1 - base_rate))
        for is_bad in labels
    )
    return (
        best_prefix
        if precision > max(base_rate, 0.5) and 2 * log_likelihood_ratio >= 10.83
        else []
    )


@pytest.mark.parametrize("seed", range(6))
def test_learner_matches_brute_force_threshold_search(seed):
    rng = np.random.default_rng(seed)
    features = dict(
        zip("abc", rng.integers(0, 12, (3, 1500)).astype(float), strict=True)
    )
    is_bad = (
        (features["a"] > 6) & (features["b"] < 3 + seed)
        | (features["c"] > 10)
        | (features["a"] < 1)
    )
    is_bad ^= rng.random(1500) < 0.02 * seed
    columns = {**features, "bad": is_bad, "prunes": np.arange(1500) % 3 == 2}
    remaining = [
        {name: column[index].item() for name, column in columns.items()}
        for index in range(1500)
    ]
    rules = learn_decision_list(features, is_bad).rules
    for rule in rules:
        for condition, (*expected, low, high) in zip(
            rule.conditions, reference_next_rule(remaining), strict=True
        ):
            assert [
                condition.statistic,
                condition.above,
            ] == expected and low <= condition.threshold < high
        remaining = [row for row in remaining if not rule.covers(row)]
    assert len(rules) >= 2 and reference_next_rule(remaining) == []


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(2)

    def make_examples() -> tuple[dict, np.ndarray]:
        features = dict(zip("abcd", rng.random((4, 6000)), strict=True))
        return features, (features["a"] > 0.6) & (features["b"] <= 0.4) | (
            features["c"] > 0.93
        )

    train_features, train_labels = make_examples()
    decision_list = learn_decision_list(
        train_features, train_labels ^ (rng.random(6000) < 0.03)
    )
    test_features, expected = make_examples()
    predicted = np.any(
        [rule.covers(test_features) for rule in decision_list.rules], axis=0
    )
    assert (predicted == expected).mean() > 0.99
    rule_features = [
        {condition.statistic for condition in rule.conditions}
        for rule in decision_list.rules
    ]
    assert (
        {"a", "b"} in rule_features
        and {"c"} in rule_features
        and len(rule_features) <= 3
    )
    assert learn_decision_list(train_features, rng.random(6000) < 0.2).rules == ()


def test_rules_reject_unseen_low_quality_texts_and_keep_clean_texts(documents, table):
    rng = random.Random(3)
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", "$$ ")}
    texts = [
        corruptions.get(key % 9, str)(random_text(rng, 60 + key % 50))
        for key in range(900)
    ]
    label_rows = [(key, int(key % 9 > 1)) for key in range(600)]
    labels_df = table(
        "doc_id long, quality int",
        *label_rows,
        *label_rows[:5],
        (None, 0),
        (700, None),
        (-1, 0),
    )
    documents_df = documents(enumerate(texts))
    result_df = apply_quality_rules(
        documents_df, learn_quality_rules(documents_df, labels_df, max_examples=400)
    )
    result_df = result_df.filter("kept").select("doc_id")
    assert to_multiset(result_df) == to_multiset(
        [(key,) for key in range(900) if key % 9 > 1]
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_reports_first_matching_rule(documents):
    rules = DecisionList(
        (
            Rule((Condition("n_words", True, 2), Condition("digit_share", True, 0.5))),
            Rule((Condition("letter_share", False, 0.1),)),
        )
    )
    df = documents(enumerate(["1 2 3", "1 2", "a"]))
    result_df = apply_quality_rules(df, rules, limits=QualityThresholds(min_words=1))
    assert to_multiset(result_df.select("rule", "kept")) == to_multiset(
        [
            ("n_words > 2 AND digit_share > 0.5", False),
            ("letter_share <= 0.1", False),
            (None, True),
        ]
    )


def test_learns_no_rules_from_empty_input_or_single_class_labels(documents, table):
    labels_df = table("doc_id long, quality int", (0, 0), (1, 0))
    assert learn_quality_rules(documents([]), labels_df).rules == ()
    assert learn_quality_rules(documents(enumerate(["a", None])), labels_df).rules == ()
    assert apply_quality_rules(documents([]), DecisionList()).collect() == []


def test_job_agrees_with_sample_labels(spark, small_extract):
    results = index_by_key(quality_verdicts(spark, small_extract))
    for row in load_sample_rows(small_extract, "documents"):
        assert tuple(
            results[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == reference_metrics(row["text"])
    labelled = [
        (results[row["doc_id"]], row)
        for row in load_sample_rows(small_extract, "labels")
    ]
    is_correct = [
        result["kept"] == row["quality"]
        for result, row in labelled
        if not result["base_failed"]
    ]
    assert np.mean(is_correct) > 0.99
