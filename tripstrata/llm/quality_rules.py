"""Rule-based quality checks using text statistics and per-host line frequencies.

Boilerplate such as menus, footers and notices is detected by how many of a site's documents contain
it. It is removed, and documents that were mostly boilerplate are rejected. Everything runs in the
JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.frames import (
    join_annotations,
    let,
    row_key,
    temporary_tables,
    text_or_empty,
)
from tripstrata.operators.joins import materialize_lookup

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
_IGNORED_LINE_CHARACTERS = "".join(
    f"\\x{ord(char):02x}" for char in " \t\v\f\r" + string.punctuation
)


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for line frequency and for the content remaining after line removal.

    A line may appear in up to `host_share` of its host's documents, with that limit clamped between
    `always_allowed` and `most_documents`. A document must retain `least_kept_share` of its words.
    """

    host_share: float = 0.05
    always_allowed: int = 3
    most_documents: int = 20
    least_kept_share: float = 0.3


def apply_quality_rules(
    documents_df: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Apply `remove_frequent_lines` and add the original text's `statistics` and two flags.

    `base_failed`: the text has fewer than 10 words, or over 20% of them are in repeated n-grams.
    `kept`: neither `base_failed` nor `depleted`. Null or empty text has zero counts and fails.
    """
    stats_df = documents_df.withColumn("statistics", text_statistics(text_or_empty()))
    n_words = F.col("statistics.n_words")
    n_repeated = F.col("statistics.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return _remove_frequent_lines(stats_df, host_col, limits, n_words).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("depleted")}
    )


def remove_frequent_lines(
    documents_df: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove frequent lines from `text` and add the `n_removed_lines` and `depleted` columns.

    Lines are compared after normalizing case, numbers, whitespace and ASCII punctuation; lines that
    normalize to empty are always kept. A text is `depleted` if lines were removed and fewer than 10
    words, or too small a fraction of its words, remain. Many duplicates with different IDs cause
    each other's lines to be removed, so deduplicate first.

    Null hosts are grouped as one host. Duplicate rows count as one document and are all returned.
    Null and empty texts are unchanged, and long texts are not truncated.
    """
    return _remove_frequent_lines(
        documents_df, host_col, limits, F.size(_words("text"))
    )


def _remove_frequent_lines(
    documents_df: DataFrame, host_col: str, limits: LineLimits, n_words: Column
) -> DataFrame:
    """Remove frequent lines, tracking word counts so `depleted` needs no text after the join."""
    join_key = row_key(host_col, "text")
    line_pairs = F.arrays_zip(
        _normalized_lines().alias("normal"), F.split("text", "\n").alias("raw")
    )
    with temporary_tables(documents_df.sparkSession) as materialize:
        lines_df = materialize(
            documents_df.select(
                join_key.alias("row"), F.xxhash64(host_col).alias("host"), "text"
            )
            .select("row", "host", F.posexplode(line_pairs).alias("number", "forms"))
            .where(F.col("forms.normal") != "")
            .withColumns(
                {
                    "line": F.xxhash64("forms.normal"),
                    "words": F.size(_words("forms.raw")),
                }
            )
            .drop("forms")
        )
        removals_df = (
            lines_df.join(
                materialize_lookup(_find_frequent_lines(lines_df, limits)),
                ["host", "line"],
                "left_semi",
            )
            .groupBy("row")
            .agg(F.collect_set(F.struct("number", "words")).alias("facts"))
        )
        joined_df, removals_col = join_annotations(
            documents_df, join_key, removals_df, F.size("facts")
        )

    has_removals = F.col(removals_col).isNotNull()
    cleaned_text = _remove_lines(F.col("text"), F.col(removals_col)["number"])
    n_removed_words = F.aggregate(
        removals_col, F.lit(0), lambda acc, line: acc + line["words"]
    )
    min_remaining_words = F.greatest(
        F.lit(MIN_WORDS), limits.least_kept_share * n_words
    )
    return joined_df.withColumns(
        {
            "text": F.when(has_removals, cleaned_text).otherwise(F.col("text")),
            "n_removed_lines": F.when(has_removals, F.size(removals_col))
            .otherwise(0)
            .cast("long"),
            "depleted": has_removals
            & (n_words - n_removed_words < min_remaining_words),
        }
    ).drop(removals_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are delimited by ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words
    covered by a 5-gram that occurs more than once).
    """
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_NGRAM_SIZE,
                let(_word_ngrams(words), _count_words_in_repeated_ngrams),
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_words(text), compute_counts)


def _find_frequent_lines(lines_df: DataFrame, limits: LineLimits) -> DataFrame:
    """Find (host, line) pairs over the limit. Both counts partition by document before summing."""
    host_counts_df = lines_df.groupBy("host").agg(
        F.count_distinct("row").alias("host_documents")
    )
    limit = F.least(
        limits.host_share * F.col("host_documents"), F.lit(limits.most_documents)
    )
    return (
        lines_df.groupBy("host", "line")
        .agg(F.count_distinct("row").alias("documents"))
        .where(F.col("documents") > limits.always_allowed)
        .join(host_counts_df, "host")
        .where(F.col("documents") > limit)
        .select("host", "line")
    )


def _normalized_lines() -> Column:
    stripped_text = F.regexp_replace(
        F.lower("text"), f"[{_IGNORED_LINE_CHARACTERS}]+", ""
    )
    return F.split(F.regexp_replace(stripped_text, r"\d+", "0"), "\n")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _word_ngrams(words: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting finds duplicates in O(n log n) instead of O(n^2)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, has_adjacent_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_ngrams = F.transform(
        windows,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    n_covered_words = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_covered_words).otherwise(0)
