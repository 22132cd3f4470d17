"""Predefined jobs that run on a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages``, ``embeddings``,
``benchmark`` and ``conversations``. Each job applies one operator to a whole table and returns a
compact per-row report that is easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize, create_scratch_folder
from rowgraft.llm.chat_format import audit_conversations, format_conversations
from rowgraft.llm.embedding_dedup import find_embedding_components
from rowgraft.llm.html_extraction import extract_main_text, learn_block_weights
from rowgraft.llm.jaccard_join import find_jaccard_components
from rowgraft.llm.lexical_search import SearchIndex
from rowgraft.llm.license_rules import BASELINE_RULES, RULES
from rowgraft.llm.license_scans import scan_licenses
from rowgraft.llm.lm_scoring import score_documents
from rowgraft.llm.mixing import Mixture, mix_sources
from rowgraft.llm.quality_rules import apply_quality_rules, learn_quality_rules
from rowgraft.llm.secret_scans import SECRET_PATTERNS, scan_secrets
from rowgraft.llm.sentence_pieces import encode_texts
from rowgraft.llm.texts import sanitize_text, word_count
from rowgraft.llm.token_files import write_token_files
from rowgraft.llm.whitening import identity_error, filter_valid_vectors, whiten
from rowgraft.operators.joins import lookup_join

# One document in seven is held out of training, selected by a checksum of its id.
FOLDS, HELD_OUT_FOLD = 7, 2
# Default mixture: weights are assigned round-robin to the sources in alphabetical order.
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_TOTAL = 1.5
MIXTURE_EPOCHS = 2
END_OF_DOCUMENT = 0
# Embeddings are quantized to integers before whitening, using this scale and zero point.
GRID_STEPS, GRID_ZERO = 1024, 100_000
WHITENED_COMPONENTS = 8
SEARCH_TOP_K = 50


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet((Location(spark, sf_dir) / f"{name}.parquet").literal)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under word-level and attention models of the corpus."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    documents = read_corpus_table(spark, sf_dir, "documents")
    return score_documents(documents, held_out=checksum % FOLDS == HELD_OUT_FOLD)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each document with rules learned from the labels, and report the rejecting rule."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    rules = learn_quality_rules(documents, read_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(documents, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the spans of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    scanned = scan_secrets(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_jaccard_components(read_corpus_table(spark, sf_dir, "documents"))


def build_default_mixture(documents: DataFrame, size: Column) -> Mixture:
    """Build a mixture targeting 1.5 times the corpus size, using each document at most twice."""
    weight_index = (F.col("number") % len(SOURCE_WEIGHTS)).cast("int")
    weights = F.get(F.lit([*SOURCE_WEIGHTS]), weight_index)
    return mix_sources(
        documents, size, weights, total=MIXTURE_TOTAL, max_epochs=MIXTURE_EPOCHS
    )


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the default mixture samples from each document, and for which shards.

    Each input row produces one output row, including duplicates and rows with a null id.
    """
    size = word_count(sanitize_text("text")).alias("size")
    row_id = F.monotonically_increasing_id().alias("serial")
    documents = read_corpus_table(spark, sf_dir, "documents")
    sizes = materialize(documents.select(row_id, "doc_id", "source", size))
    mixture = build_default_mixture(sizes, F.col("size"))
    document_shards = (
        sizes.unionByName(mixture.rows, allowMissingColumns=True)
        .groupBy(*sizes.columns)
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("name")
    sources = mixture.sources.select(join_key, "source_size", "target")
    report = lookup_join(
        document_shards.select("*", join_key),
        sources,
        "name",
        requests=sizes.select(join_key),
    )
    sampled_words = (F.col("size") * F.size("shards")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, learn_block_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings by cosine similarity within each label, and keep one per cluster."""
    return find_embedding_components(
        read_corpus_table(spark, sf_dir, "embeddings"), within="label"
    )


def token_file_report(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Write the documents as token shards, then read back each document's offset and checksum."""
    files = write_token_files(
        read_corpus_table(spark, sf_dir, "documents"),
        create_scratch_folder(spark) / "tokens" if output is None else output,
        end_id=END_OF_DOCUMENT,
    )
    return files.documents(packed=True).select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
    )


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format conversations for training, and hash the text decoded from their ids and masks."""
    return audit_conversations(format_conversations(turns))


def with_piece_digests(documents: DataFrame) -> DataFrame:
    """Replace each text with its SentencePiece ids, plus digests of the ids and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(joined_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encode_texts(documents, decode=True).withColumns(digests).drop("decoded")


def piece_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash both results."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_piece_digests(documents).drop("token_ids")


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a row for each embedding's top eight principal components, scaled to unit variance.

    Values are first quantized by rounding down, so that ``deviation`` (the squared distance from
    the mean, times the square of the vector count ``n``) is exact; it is null on 64-bit overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` is measured
    on the whitened output.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ZERO)

    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    quantized = F.transform("embedding", quantize).alias("steps")
    # Materialize the quantized vectors, or Spark recomputes them for every reference in every pass.
    vectors = filter_valid_vectors(
        materialize(embeddings.select("vec_id", quantized)), "steps"
    )
    count, deviation = _scaled_squared_deviation(vectors)
    whitened, whitening = whiten(
        vectors.withColumn("deviation", deviation),
        vector="steps",
        components=WHITENED_COMPONENTS,
    )
    whitened = materialize(whitened)
    variance_ratios = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, F.col("pos")).alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with their evidence score and terms.

    The ``base`` columns count and locate only the three baseline phrases, regardless of context.
    Their labels are always included in ``labels``.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    baseline_matches = F.filter(
        "matches", lambda match: match.rule.isin(*map(RULES.index, BASELINE_RULES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(baseline_matches).cast("long").alias("n_base"),
        F.array_min(baseline_matches["start"]).alias("first_word"),
        F.array_max(baseline_matches["start"]).alias("last_word"),
        format_labels(baseline_matches["label"]).alias("base_labels"),
        format_labels(F.concat(baseline_matches["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
        F.col("license_terms").alias("terms"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 50 documents most similar to each benchmark item, to detect contamination."""
    index = SearchIndex.build(read_corpus_table(spark, sf_dir, "documents"))
    matches = index.search(read_corpus_table(spark, sf_dir, "benchmark"), SEARCH_TOP_K)
    return matches.toDF("item_id", "rank", "doc_id", "score")


def _scaled_squared_deviation(vectors: DataFrame) -> tuple[int, Column]:
    """Return the vector count n and a column summing (n * value - dimension total) ** 2."""
    entries = vectors.select(F.posexplode("steps"))
    sums = entries.groupBy("pos").agg(
        F.try_sum("col").alias("total"), F.count("*").alias("n")
    )
    dimensions = sorted(sums.collect())
    count = dimensions[0].n if dimensions else 0
    totals = F.lit([dimension.total for dimension in dimensions]).cast("array<long>")

    def squared_difference(value: Column, total: Column) -> Column:
        difference = F.try_subtract(F.try_multiply(value, F.lit(count)), total)
        return F.try_multiply(difference, difference)

    squares = F.zip_with("steps", totals, squared_difference)
    zero = F.lit(0).cast("long")
    return count, F.aggregate(squares, zero, lambda acc, x: F.try_add(acc, x))
