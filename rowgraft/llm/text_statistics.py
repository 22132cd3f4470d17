"""Per-document counts and ratios for text quality filtering, built as Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.llm.texts import WORD_PATTERN, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
)


def add_text_counts(df: DataFrame, text: Column) -> DataFrame:
    """Add or replace the columns named in ``COUNT_COLUMNS``.

    ``word_chars`` is the number of code points in words. Only lines containing a word are counted,
    and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words in
    any eight-word window that occurs more than once, including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(parsed: Column) -> Column:
        values = (
            F.size(parsed.words),
            F.length(F.array_join(parsed.words, "")),
            _count_characters(text, SYMBOLS),
            F.size(parsed.lines) - F.size(F.array_distinct(parsed.lines)),
            _count_repeated_words(parsed.words),
            F.size(parsed.lines),
            F.size(F.array_distinct(parsed.words)),
        )
        named_values = zip(values, COUNT_COLUMNS, strict=True)
        return F.struct(
            *(value.cast("long").alias(name) for value, name in named_values)
        )

    counts_struct = _let(
        F.struct(words(text).alias("words"), lines.alias("lines")), build_counts
    )
    # Use a generator: predicate pushdown would copy a projection into every filter on its columns.
    return df.drop(*COUNT_COLUMNS).select("*", F.inline(F.array(counts_struct)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Return the metric expressions available to quality rules, keyed by name.

    Requires the columns from :func:`add_text_counts`. A ratio with a zero denominator is 0.
    """
    short_word_count = F.size(
        F.filter(words(text), lambda word: F.length(word) <= SHORT_WORD_LENGTH)
    )
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": _safe_ratio(F.col("word_chars"), "n_words"),
        "symbol_share": _safe_ratio(F.col("n_symbols"), "word_chars"),
        "repeated_word_share": _safe_ratio(F.col("n_repeat_words"), "n_words"),
        "distinct_word_share": _safe_ratio(F.col("n_distinct_words"), "n_words"),
        "duplicate_line_share": _safe_ratio(F.col("n_dup_lines"), "n_lines"),
        "words_per_line": _safe_ratio(F.col("n_words"), "n_lines"),
        "short_word_share": _safe_ratio(short_word_count, "n_words"),
        "letter_share": _safe_ratio(
            _count_characters(text, r"\p{L}\p{M}"), "word_chars"
        ),
        "capital_share": _safe_ratio(_count_characters(text, r"\p{Lu}"), "word_chars"),
        "digit_share": _safe_ratio(_count_characters(text, r"\p{N}"), "word_chars"),
    }


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts, which have no repeats. The rest are compared exactly.
    """
    starts = F.sequence(F.lit(1), F.size(word_array) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(word_array, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        content = F.array_join(F.slice(word_array, start, REPEAT_WINDOW), " ")
        return F.struct(content.alias("content"), start.alias("start"))

    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(windows, index - 1)
            next_window = F.get(windows, index + 1)
            return (window.content == prev_window.content) | (
                window.content == next_window.content
            )

        return F.sort_array(F.filter(windows, is_duplicate).getField("start"))

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        covered = acc.covered + end - F.greatest(start, acc.end)
        return F.struct(covered.alias("covered"), end.alias("end"))

    repeated_starts = _let(
        F.sort_array(F.transform(starts, build_window)), find_repeated_starts
    )
    initial_state = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return (
        F.when(F.size(word_array) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(word_array) - REPEAT_WINDOW, 0)
        .otherwise(
            F.aggregate(repeated_starts, initial_state, accumulate_coverage).covered
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), func)[0]


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _safe_ratio(numerator: Column, denominator_col: str) -> Column:
    return numerator / F.greatest(F.col(denominator_col), F.lit(1))
