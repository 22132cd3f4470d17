"""Baseline for language-model scores: a unigram model with exact counts and add-one smoothing."""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.io.scratch import materialize
from rowgraft.llm.arrays import (
    offsets_from_lengths,
    segment_ids,
    segment_sums,
    to_list_array,
)
from rowgraft.llm.subwords import EncodedCorpus, BatchMetric
from rowgraft.llm.tasks import Batches, Columns, map_batches, slice_batches
from rowgraft.llm.word_table import MAX_WORD_BYTES, WordTable

MAX_COMMON_WORDS = 1 << 21


def compute_word_scores(
    corpus: EncodedCorpus,
    *extra_metrics: BatchMetric,
    most_common: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and any ``extra_metrics``.

    A text's tokens are its words plus one end-of-text token. With ``N`` training tokens, ``V`` of
    them distinct, a token seen ``c`` times adds ``log10((c + 1) / (N + V + 1))`` to the score, and
    is known if ``c > 0``.

    Short words with a relative frequency above ``1 / most_common`` are broadcast, which caps the
    lookup table at ``most_common`` entries. The rest are looked up with a join that Spark can split.
    """
    vocabulary = corpus.vocabulary
    counts_df = materialize(_count_words(corpus))
    total_words, distinct_words = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    end_tokens = corpus.training_rows.count()
    is_common = (F.col("count") > total_words // most_common) & (
        F.length("word") <= MAX_WORD_BYTES
    )
    common_counts = counts_df.filter(is_common).toArrow()
    lookup = WordTable(
        common_counts["word"].combine_chunks(),
        np.log10(common_counts["count"].to_numpy() + 1),
    )
    broadcast_lookup = corpus.rows.sparkSession.sparkContext.broadcast(lookup)

    def score_common_words(subwords: pa.Array) -> Columns:
        words, offsets = vocabulary.words(subwords)
        log_counts = broadcast_lookup.value.values_of(words)
        log_sums = np.bincount(segment_ids(offsets), log_counts, len(subwords)) + log10(
            end_tokens + 1
        )
        is_rare = log_counts == 0
        lengths = np.diff(offsets)
        rare_counts = segment_sums(is_rare, offsets)
        rare_words = to_list_array(
            words.filter(is_rare), offsets_from_lengths(rare_counts)
        )
        return [
            lengths + 1,
            lengths - rare_counts + (end_tokens > 0),
            log_sums,
            rare_words,
        ]

    schema = "n_tokens long, known long, logs double, rare_words array<binary>"
    metrics_df = materialize(
        corpus.measured(BatchMetric(score_common_words, schema), *extra_metrics)
    )
    rare_scores_df = (
        metrics_df.select("row", F.explode("rare_words").alias("word"))
        .join(counts_df.filter(~is_common), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_denominator = log10(
        total_words + end_tokens + distinct_words + (end_tokens > 0) + 1
    )
    score_columns = {
        "n_known": F.col("known") + F.col("rare"),
        "train_tokens": F.lit(total_words + end_tokens).cast("long"),
        "base_score": F.col("logs")
        + F.col("rare_logs")
        - F.col("n_tokens") * log_denominator,
    }
    joined_df = (
        metrics_df.drop("rare_words")
        .join(rare_scores_df, "row", "left")
        .fillna(0, ["rare", "rare_logs"])
    )
    return joined_df.withColumns(score_columns).drop(
        "known", "logs", "rare", "rare_logs"
    )


def _count_words(corpus: EncodedCorpus) -> DataFrame:
    vocabulary = corpus.vocabulary

    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "subwords"):
            yield vocabulary.words(batch["subwords"])[0].value_counts().flatten()

    partial_counts_df = map_batches(
        corpus.training_rows.select("subwords"),
        count_per_batch,
        "word binary, count long",
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
