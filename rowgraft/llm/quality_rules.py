"""Filter low-quality text with interpretable rules learned from labelled documents.

Applying rules is a projection of built-in expressions: no shuffle, and no Python on the executors.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column
from rowgraft.llm.decision_lists import DecisionList, learn_decision_list
from rowgraft.llm.tasks import bounded_sample
from rowgraft.llm.text_statistics import text_statistics, add_text_counts
from rowgraft.llm.texts import sanitize_text

logger = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000


class QualityThresholds(NamedTuple):
    """Baseline thresholds that every text must meet, regardless of the learned rules."""

    min_words: int = 20
    max_repeated_percent: int = 30

    def are_failed(self) -> Column:
        """Return a predicate on the count columns: the text is too short or too repetitive."""
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeated_percent * n_words
        )


DEFAULT_THRESHOLDS = QualityThresholds()


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Learn rules that identify documents whose ``label`` is 0.

    At most ``max_examples`` labels are sampled by key hash. Only the sample is broadcast, and only
    its documents' statistics are collected. The ``limits`` take precedence over the rules, so
    documents that fail them are excluded from training.

    Null labels and labels with a null or unmatched key are ignored. Duplicate rows count as
    separate examples. Unless both classes are present, the rule list is empty and rejects nothing.
    """
    binary_labels = labels.select(
        column(key).alias("id"), (column(label).cast("int") == 0).alias("is_bad")
    )
    sampled_labels = bounded_sample(binary_labels.dropna(), ["id"], max_examples)
    texts = documents.select(column(key).alias("id"), column(text).alias("text"))
    labelled = add_text_counts(
        texts.join(F.broadcast(sampled_labels), "id"), sanitize_text("text")
    )
    labelled = labelled.filter(~limits.are_failed())
    features = text_statistics(sanitize_text("text"))
    values = F.array(F.col("is_bad").cast("double"), *features.values()).alias("values")
    examples = labelled.select(F.xxhash64("id").alias("draw"), values).orderBy(
        "draw", "values"
    )

    training_data = np.array([row.values for row in examples.take(max_examples)])
    is_bad, *feature_values = training_data.reshape(-1, len(features) + 1).T
    rules = learn_decision_list(
        dict(zip(features, feature_values, strict=True)), is_bad > 0
    )
    logger.info(
        "Learned from %d examples to reject documents with:\n%s",
        len(training_data),
        rules,
    )
    return rules


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    *,
    text: str = "text",
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add each text's counts, ``base_failed``, the first ``rule`` that rejects it, and ``kept``.

    A text is kept if it meets the ``limits`` and matches no rule.

    Null text has no words and therefore fails. Texts are never truncated. Each input row produces
    one output row, including duplicates. Other columns are preserved unless an output column has
    the same name. Empty input returns no rows.
    """
    sanitized_text = sanitize_text(text)
    return (
        add_text_counts(documents.drop("base_failed", "rule", "kept"), sanitized_text)
        .withColumn("base_failed", limits.are_failed())
        .withColumn("rule", rules.first_match(text_statistics(sanitized_text)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
