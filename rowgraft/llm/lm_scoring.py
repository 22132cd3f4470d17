"""Score texts with a causal self-attention model trained on the corpus itself.

Training runs one epoch over *all* training texts, split into stages. Each text's hash determines
its stage, its shard within the stage and its position within the shard. Each shard trains its own
model replica, and Spark computes the exact token-weighted average of the replicas (federated
averaging; McMahan et al., 2017). Shard size is fixed, so the model is independent of input
partitioning. Only parameters and subword counts are collected or broadcast, and both are bounded
by the vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.io.location import PathLike
from rowgraft.llm.attention import (
    Architecture,
    AttentionNetwork,
    AdamOptimizer,
    ContextWindows,
)
from rowgraft.llm.subwords import EncodedCorpus, BatchMetric, Vocabulary, encode_corpus
from rowgraft.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    group_sorted_batches,
    slice_batches,
)
from rowgraft.llm.word_model import compute_word_scores
from rowgraft.session import get_shuffle_partitions

# (hash bucket count, learning rate) per stage. Replicas only average well once they have converged
# on the same features, so the early stages are short.
TRAINING_STAGES = ((1, 0.02), (1, 0.015), (2, 0.01), (4, 0.007), (4, 0.005), (4, 0.003))
SHARD_TOKENS = 1 << 22
WINDOWS_PER_STEP = 72
# Parameters are averaged as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class LanguageModel:
    """Next-subword distribution: the unigram probability times the network's class factor."""

    vocabulary: Vocabulary
    architecture: Architecture
    shares: np.ndarray
    classes: np.ndarray
    embeddings: np.ndarray
    parameters: np.ndarray

    @classmethod
    def from_counts(
        cls,
        vocabulary: Vocabulary,
        counts: np.ndarray,
        architecture: Architecture,
        seed: int,
    ) -> Self:
        """Build the untrained model, which ignores context, from subword counts."""
        unigram_probs = (counts + 0.01) / (counts + 0.01).sum()
        ranked_ids = np.argsort(-unigram_probs, kind="stable")
        starts_word = np.append(vocabulary.starts_word, False)[ranked_ids]
        word_start_ids = ranked_ids[starts_word]
        continuation_ids = ranked_ids[~starts_word & (ranked_ids != vocabulary.end_id)]
        half = architecture.classes // 2
        dtype = np.min_scalar_type(architecture.embedded + architecture.classes)
        classes = np.zeros(len(unigram_probs), dtype)
        classes[word_start_ids] = 1 + _equal_weight_bins(
            unigram_probs[word_start_ids], half
        )
        classes[continuation_ids] = (
            1
            + half
            + _equal_weight_bins(
                unigram_probs[continuation_ids], architecture.classes - half - 1
            )
        )

        embeddings = architecture.embedded + classes
        most_frequent_ids = ranked_ids[: architecture.embedded]
        embeddings[most_frequent_ids] = np.arange(len(most_frequent_ids))
        class_priors = np.bincount(classes, unigram_probs, architecture.classes)
        parameters = AttentionNetwork.untrained(
            architecture, class_priors, seed
        ).parameters
        return cls(
            vocabulary, architecture, unigram_probs, classes, embeddings, parameters
        )

    def network(self) -> AttentionNetwork:
        """Return a network with its own copy of the parameters."""
        class_priors = np.bincount(self.classes, self.shares, self.architecture.classes)
        return AttentionNetwork(self.architecture, class_priors, self.parameters.copy())

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return the corpus rows with ``score`` (log10 probability) and ``n_subwords``."""
        return corpus.measured(self.measure(corpus))

    def measure(self, corpus: EncodedCorpus) -> BatchMetric:
        """Return :meth:`score` as a batch metric that can share one pass with other metrics."""
        broadcast_model = corpus.rows.sparkSession.sparkContext.broadcast(self)
        return BatchMetric(
            lambda ids: broadcast_model.value.score_texts(ids),
            "score double, n_subwords long",
        )

    def score_texts(self, packed_ids: pa.Array) -> Columns:
        """Return each text's log10 probability and subword count, including the end token."""
        targets, offsets = self._with_ends(packed_ids)
        inputs, classes = self._examples(targets)
        overlap = self.architecture.overlap
        windows = ContextWindows.over(offsets, self.architecture.context, overlap)
        network = self.network()
        window_scores = np.zeros(len(windows.text))
        for prefix_len in {0, overlap}:
            window_ids = np.flatnonzero(windows.first == windows.start + prefix_len)
            batch_scores = [[]]
            for positions, is_scored in windows.batches(window_ids, WINDOWS_PER_STEP):
                lifts = network.lifts(
                    inputs.take(positions), classes.take(positions[:, prefix_len:])
                )
                batch_scores.append(
                    np.einsum("ij,ij->i", np.log10(lifts), is_scored[:, prefix_len:])
                )
            window_scores[window_ids] = np.concatenate(batch_scores)
        unigram_scores = np.add.reduceat(
            np.log10(self.shares).take(targets), offsets[:-1]
        )
        return [
            unigram_scores + np.bincount(windows.text, window_scores),
            np.diff(offsets),
        ]

    def learn(self, shard: pa.RecordBatch, learning_rate: float) -> Columns:
        """Train a replica on one shard and return the token count and fixed-point parameters."""
        network, tokens_seen = self.network(), 0
        optimizer = AdamOptimizer(network, learning_rate)
        for batch in slice_batches([shard], "subwords"):
            targets, offsets = self._with_ends(batch["subwords"])
            inputs, classes = self._examples(targets)
            windows = ContextWindows.over(offsets, self.architecture.context, 0)
            order = np.random.default_rng(tokens_seen).permutation(len(windows.text))
            for positions, is_scored in windows.batches(order, WINDOWS_PER_STEP):
                gradient = network.gradient(
                    inputs.take(positions), classes.take(positions), is_scored
                )
                optimizer.step(gradient)
            tokens_seen += len(targets)
        return [
            [tokens_seen],
            [np.rint(network.parameters * _FIXED_POINT_SCALE).astype(np.int64)],
        ]

    def _with_ends(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self.vocabulary.unpack(packed_ids)
        return np.insert(ids, offsets[1:], self.vocabulary.end_id), offsets + np.arange(
            len(offsets)
        )

    def _examples(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return right-shifted inputs and target classes, so an end token precedes every text."""
        return self.embeddings.take(np.roll(targets, 1)), self.classes.take(targets)


def train_model(
    corpus: EncodedCorpus,
    architecture: Architecture | None = None,
    seed: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train on every text that is not held out, in shards of about ``shard_tokens`` subwords."""
    counts = _count_subwords(corpus)
    model = LanguageModel.from_counts(
        corpus.vocabulary, counts, architecture or Architecture(), seed
    )
    row_hash = F.xxhash64(F.lit(seed), "id", "subwords").alias("draw")
    hashed_df = corpus.training_rows.select(row_hash, "subwords")
    first_bucket = 0
    total_buckets = sum(num_buckets for num_buckets, _ in TRAINING_STAGES)
    for num_buckets, learning_rate in TRAINING_STAGES:
        num_shards = (
            int(counts.sum()) * num_buckets // (total_buckets * shard_tokens) + 1
        )
        stage_df = hashed_df.filter(
            F.pmod("draw", F.lit(total_buckets)).between(
                first_bucket, first_bucket + num_buckets - 1
            )
        )
        shard_id = F.pmod(F.xxhash64("draw"), F.lit(num_shards)).cast("int")
        model = _train_stage(
            model, stage_df.withColumn("shard", shard_id), num_shards, learning_rate
        )
        first_bucket += num_buckets
    return model


def score_documents(
    documents: DataFrame,
    held_out: Column,
    ranks: PathLike | None = None,
    architecture: Architecture | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Returns the key, ``held_out``, the columns from
    :func:`~rowgraft.llm.word_model.compute_word_scores`, the attention model's log10 probability as
    ``score``, and ``n_subwords``. Both models receive a text's words with A-Z lowercased, followed
    by an end token.

    A null or blank text is encoded as just the end token, and texts are never truncated. Every
    input row produces one output row and counts in training, including duplicate rows and rows with
    duplicate or null keys. Without training data, the subword distribution is uniform. Other
    columns are ignored, and empty input returns no rows.
    """
    corpus = encode_corpus(documents, held_out, ranks, key=key, text=text)
    scores_df = compute_word_scores(
        corpus, train_model(corpus, architecture).measure(corpus)
    )
    return scores_df.select(
        F.col("id").alias(key),
        *(
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_subwords",
        ),
    )


def _train_stage(
    model: LanguageModel, stage_df: DataFrame, num_shards: int, learning_rate: float
) -> LanguageModel:
    broadcast_model = stage_df.sparkSession.sparkContext.broadcast(model)

    def train_shards(batches: Batches) -> Iterator[Columns]:
        for _, shard in group_sorted_batches(batches, "shard"):
            yield broadcast_model.value.learn(
                pa.concat_batches(list(shard)), learning_rate
            )

    partitioned_df = stage_df.repartitionById(
        min(num_shards, get_shuffle_partitions(stage_df.sparkSession)), "shard"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "draw")
    replicas_df = map_batches(sorted_df, train_shards, "seen long, reached array<long>")
    weighted_sum = F.sum(
        F.col("steps").cast("decimal(19, 0)") * F.col("seen").cast("decimal(12, 0)")
    )
    averages = (
        replicas_df.select("seen", F.posexplode("reached").alias("place", "steps"))
        .groupBy("place")
        .agg(
            (weighted_sum.cast("double") / F.sum("seen") / _FIXED_POINT_SCALE).alias(
                "value"
            )
        )
        .toArrow()
    )
    parameters = model.parameters.copy()
    parameters[averages["place"].to_numpy()] = averages["value"].to_numpy()
    return replace(model, parameters=parameters)


def _count_subwords(corpus: EncodedCorpus) -> np.ndarray:
    vocabulary = corpus.vocabulary
    vocab_size = vocabulary.end_id + 1

    def count_partition(batches: Batches) -> Iterator[Columns]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "subwords"):
            local_counts += np.bincount(
                vocabulary.unpack(batch["subwords"])[0], minlength=vocab_size
            )
            local_counts[vocabulary.end_id] += batch.num_rows
        yield [np.flatnonzero(local_counts), local_counts[local_counts > 0]]

    partial_counts_df = map_batches(
        corpus.training_rows.select("subwords"), count_partition, "id long, seen long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _equal_weight_bins(weights: np.ndarray, num_bins: int) -> np.ndarray:
    """Split descending weights into bins of about equal mass. A large weight gets its own bin."""
    cumulative = np.cumsum(weights)
    bin_ids = np.full(len(weights), num_bins - 1)
    start = 0
    for bin_id in range(num_bins - 1):
        if start < len(weights):
            assigned = cumulative[start] - weights[start]
            end = (
                np.searchsorted(
                    cumulative,
                    assigned + (cumulative[-1] - assigned) / (num_bins - bin_id),
                )
                + 1
            )
            bin_ids[start:end], start = bin_id, end
    return bin_ids
