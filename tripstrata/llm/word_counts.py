"""Count corpus words using a lossless split: concatenating the words reconstructs each text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import RaggedArray, limit_arrow_batch_size
from tripstrata.session import checkpoint

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all words in order, and each text's offset into that array.

    A word starts at a space followed by a non-whitespace character and extends to the start of
    the next word.
    """
    text_bytes = RaggedArray.of_texts(texts)
    space_positions = np.flatnonzero(text_bytes.values[:-1] == 0x20)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[space_positions] = ~_MAY_BE_SPACE[
        text_bytes.values[space_positions + 1]
    ]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(
        text_bytes.values, boundaries
    ).to_binary(), boundaries.searchsorted(text_bytes.offsets)


def get_frequent_words(
    documents: DataFrame, max_words: int, max_bytes: int = 48, least_per_batch: int = 1
) -> DataFrame:
    """Return up to `max_words` most frequent words of at most `max_bytes`, as binary column `word`.

    All texts are counted, with per-batch aggregation before the shuffle. To avoid a global sort,
    the frequency cutoff comes from a count histogram of at most a few hundred rows. If approximate
    results suffice (e.g. for a cache), raise `least_per_batch` to drop rare words before the shuffle.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = split_into_words(batch["text"])
            counts = pa.record_batch(words.value_counts().flatten(), ["word", "times"])
            yield counts.filter(counts["times"].to_numpy() >= least_per_batch)

    limit_arrow_batch_size(documents.sparkSession)
    word_levels = checkpoint(
        documents.select("text")
        .mapInArrow(count_words, "word binary, times long")
        .where(F.length("word") <= max_bytes)
        .groupBy("word")
        .agg(F.floor(8 * F.log2(F.sum("times"))).alias("level"))
    )
    histogram = dict(
        sorted(word_levels.groupBy("level").count().collect(), reverse=True)
    )
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    top_levels = [
        level for level, num_words in cumulative_counts if num_words <= max_words
    ]
    return word_levels.where(F.col("level").isin(top_levels)).select("word")
