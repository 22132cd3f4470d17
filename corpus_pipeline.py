"""Pipeline from raw documents to training token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes the session, the output of the previous stage, and the corpus directory. All stages
process full texts of any length, drop columns other than ``DOCUMENT_COLUMNS``, pass through nulls
in the remaining columns, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.io.scratch import IterationCheckpoints
from rowgraft.llm.jaccard_join import drop_near_duplicates
from rowgraft.llm.quality_rules import apply_quality_rules, learn_quality_rules
from rowgraft.llm.queries import (
    read_corpus_table,
    build_default_mixture,
    with_piece_digests,
)
from rowgraft.llm.secret_scans import redact_secrets
from rowgraft.llm.texts import sanitize_text, word_count

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or rejected by a learned rule.

    Duplicate rows get the same result, so they are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping each group's smallest id.

    Null and blank texts are not treated as duplicates. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped.

    Texts without credentials, including null and empty texts, are unchanged.
    """
    redacted_cols = {
        "text": F.coalesce("redacted", "text"),
        "n_chars": F.coalesce(F.length("redacted"), "n_chars"),
    }
    return (
        redact_secrets(docs.select(*DOCUMENT_COLUMNS))
        .withColumns(redacted_cols)
        .drop("redacted")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default mixture and return them in shuffled order.

    Texts with no words are excluded, a null source counts as its own source, and duplicate rows
    are sampled individually.
    """
    mixture = build_default_mixture(
        docs.select(*DOCUMENT_COLUMNS), word_count(sanitize_text("text"))
    )
    return mixture.rows.sortWithinPartitions("shard", "position").select(
        *DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and of the decoded text.

    Returns one row per input row. A null or empty text has no token ids.
    """
    return with_piece_digests(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        docs = checkpoints.materialize(stage(spark, docs, sf_dir))
    return docs
