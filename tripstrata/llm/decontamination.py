"""Detect benchmark passages in training documents and remove the passages or the documents.

Hashes of the benchmark's word windows (n-grams) are broadcast, so document windows are filtered
without a shuffle. Only hash matches are then verified word by word against the benchmark.
Everything runs in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.frames import join_annotations, let, row_key, text_or_empty
from tripstrata.operators.joins import with_join_hint
from tripstrata.operators.unify import union_all
from tripstrata.session import checkpoint

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Maximum hashes per broadcast (about 100 MB). Larger benchmarks require multiple scans.
HASHES_PER_SCAN = 2_000_000

# Split long documents into blocks so exploded window rows do not carry the full word array.
_BLOCK_WORDS = 1024

# All non-alphanumeric ASCII characters. Java regex matches an explicit list faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    Text is split into words on non-alphanumeric ASCII characters, and only A-Z is lowercased.
    A window is `window_size` consecutive words of an item, or the whole item if it is shorter. A
    document word is matched if it falls within any occurrence of a window. Adds these columns:

    `n_words`, `n_hit`  total and matched word counts
    `hit_spans`         runs of matched words, from `start` (zero-based) to `end` (exclusive)
    `item_ids`          sorted, distinct IDs of the items with a matching window
    `contaminated`      whether there is a match and at least 5% of the words are matched

    Null or empty text has no words in either input. Items with a null ID still match but are
    omitted from `item_ids`. Duplicate rows are preserved, and long texts are not truncated.
    """
    with_word_counts = documents.withColumn(
        "n_words", F.size(_split_words(text_or_empty())).cast("long")
    )
    joined, hits_col = _join_hits(
        with_word_counts, benchmark, window_size, hashes_per_scan
    )
    hits = F.col(hits_col)
    annotated = joined.withColumns(
        {
            "n_hit": F.coalesce(hits["n_hit"], F.lit(0)),
            "hit_spans": F.coalesce(hits["spans"], F.array()),
            "item_ids": F.coalesce(hits["item_ids"], F.array()),
        }
    )
    is_contaminated = _is_contaminated(F.col("n_hit"), F.col("n_words"))
    return annotated.withColumn("contaminated", is_contaminated).drop(hits_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Drop contaminated documents and remove matched words from the remaining ones.

    No columns are added, and rows without a match are unchanged. See `with_contamination`.
    """
    joined, hits_col = _join_hits(documents, benchmark, window_size, hashes_per_scan)
    hits, text = F.col(hits_col), F.col("text")
    cleaned_text = F.when(hits.isNull(), text).otherwise(
        _remove_spans(text, hits["spans"])
    )
    should_keep = hits.isNull() | ~_is_contaminated(
        hits["n_hit"], F.size(_split_words(text))
    )
    return joined.where(should_keep).withColumn("text", cleaned_text).drop(hits_col)


def _join_hits(
    documents: DataFrame, benchmark: DataFrame, window_size: int, hashes_per_scan: int
) -> tuple[DataFrame, str]:
    windows = checkpoint(_benchmark_windows(benchmark, window_size))
    counts_by_length = dict(windows.groupBy("length").count().collect())
    num_windows = sum(counts_by_length.values())
    num_scans = max(math.ceil(num_windows / hashes_per_scan), 1)
    candidates = _document_windows(documents, sorted(counts_by_length) or [window_size])

    def scan_shard(shard: int) -> DataFrame:
        hashes = windows.select("hash").where(F.pmod("hash", F.lit(num_scans)) == shard)
        matched = candidates.join(F.broadcast(hashes), "hash", "left_semi")
        return matched.select(
            "row", "start", F.array_join("words", " ").alias("phrase")
        )

    # Checkpoint the scans sequentially so only one broadcast is in use at a time.
    hits = (
        scan_shard(0)
        if num_scans == 1
        else union_all(checkpoint(scan_shard(shard)) for shard in range(num_scans))
    )
    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    verified = (
        hits.join(with_join_hint(windows, num_windows * window_size), "phrase")
        .groupBy("row")
        .agg(
            _collect_array_union(positions).alias("places"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    annotation = F.struct(
        F.size("places").cast("long").alias("n_hit"),
        _positions_to_spans(F.col("places")).alias("spans"),
        "item_ids",
    )
    entry_count = F.size("facts.spans") + F.size("facts.item_ids")
    return join_annotations(
        documents,
        row_key("text"),
        verified.withColumn("facts", annotation),
        entry_count,
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per distinct window, with its `phrase`, `length`, `hash` and `item_ids`."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_size))

    return (
        benchmark.select(
            "item_id", F.explode(let(_normalized_words(), build_windows)).alias("words")
        )
        .where(F.size("words") > 0)
        .groupBy(
            F.array_join("words", " ").alias("phrase"),
            F.size("words").alias("length"),
            F.xxhash64(_word_hashes("words")).alias("hash"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _document_windows(documents: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Return the `start`, `words` and `hash` of a window of each size at every word position.

    Windows near the end of a text are truncated but are still valid n-grams of that text.
    """

    def split_into_blocks(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(_BLOCK_WORDS)
        )
        size_with_overlap = _BLOCK_WORDS + max(window_sizes) - 1
        return F.transform(
            starts, lambda start: F.slice(words, start, size_with_overlap)
        )

    positions = F.sequence(F.lit(1), F.least(F.size("words"), F.lit(_BLOCK_WORDS)))
    return (
        documents.select(row_key("text").alias("row"), "text")
        .select(
            "row",
            F.posexplode(let(_normalized_words(), split_into_blocks)).alias(
                "block", "words"
            ),
        )
        .where(F.size("words") > 0)
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("place", F.explode(positions))
        .withColumn("length", F.explode(F.lit(list(window_sizes))))
        .select(
            "row",
            (F.col("block") * _BLOCK_WORDS + F.col("place") - 1).alias("start"),
            F.slice("words", "place", "length").alias("words"),
            F.xxhash64(F.slice("hashes", "place", "length")).alias("hash"),
        )
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _normalized_words() -> Column:
    """Split `text` into words, lowercasing ASCII letters only.

    `lower` is faster but also changes non-ASCII letters, so it is only used on ASCII-only text.
    """
    text = text_or_empty()
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return _split_words(lowercased)


def _word_hashes(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (100 * n_hit >= CONTAMINATION_THRESHOLD_PERCENT * n_words)


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous half-open spans [`start`, `end`)."""
    next_positions = F.transform(positions, lambda pos: pos + 1)
    return F.zip_with(
        F.array_except(positions, next_positions),
        F.array_except(next_positions, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by `spans` from `text`, along with their trailing separators."""
    hit_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )

    def concat_remaining_words(words: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), hit_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: words[pos]), ""
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    return F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        let(words, concat_remaining_words),
    )
