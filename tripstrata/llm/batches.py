"""NumPy views of the Arrow text batches passed to Python workers, and word hashing utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 2**20

# The three constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Entry n masks the first n bytes of a little-endian 64-bit integer.
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already configures a limit.

    A task's intermediate arrays use tens of times as much memory as its input batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func`, which maps Arrow arrays to an array of `return_type`, as an Arrow UDF."""
    limit_arrow_batch_size(spark)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build one row per numeric list. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0)
        return cls.of_lengths(lists.flatten().to_numpy(), lengths.to_numpy())

    @classmethod
    def of_ranges(
        cls, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> RaggedArray:
        """Build ranges where row i has `lengths[i]` values from `starts[i]`, spaced by `step`."""
        ranges = cls.of_lengths(np.arange(0, step * lengths.sum(), step), lengths)
        return ranges.holding(
            ranges.values + ranges.spread(starts - step * ranges.offsets[:-1])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return per_row.repeat(self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], indices.searchsorted(self.offsets))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        value_indices = RaggedArray.of_ranges(
            self.offsets[row_indices], self.lengths[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row to one integer, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), np.int64)
        result[non_empty] = operation.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        is_start[1:-1] = self.values[1:] != self.values[:-1]
        is_start[self.offsets] = True
        return is_start[:-1]

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.run_starts())

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return each row's raw bytes as one binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch, delimited by ASCII whitespace."""

    texts: RaggedArray
    starts: RaggedArray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        in_word = (texts.values != 0x20) & (
            (texts.values < 0x09) | (texts.values > 0x0D)
        )
        run_offsets = np.flatnonzero(texts.holding(in_word).run_starts())
        is_word = in_word[run_offsets]
        starts = run_offsets[is_word]
        sizes = np.diff(run_offsets, append=len(in_word))[is_word]
        return cls(
            texts, RaggedArray(starts, starts.searchsorted(texts.offsets)), sizes
        )

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each ASCII-lowercased word, in 8-byte chunks."""
        data = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
            0x20
        )
        uint64_view = np.ndarray(len(self.texts.values), "<u8", data, strides=(1,))
        chunk_starts = RaggedArray.of_ranges(
            self.starts.values, (self.sizes + 7) // 8, step=8
        )
        remaining = (
            chunk_starts.spread(self.starts.values + self.sizes) - chunk_starts.values
        )
        chunks = (
            uint64_view[chunk_starts.values] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        return self.starts.holding(
            np.add.reduceat(chunk_hashes, chunk_starts.offsets[:-1])
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def shingle_hashes(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each window of `shingle_size` words. Shorter, non-empty rows yield one shingle."""
    padding = shingle_size - 1
    padded = np.insert(words.values, words.offsets[1:].repeat(padding), 0)
    hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    indices = RaggedArray.of_ranges(
        words.offsets[:-1] + padding * np.arange(len(words)), counts
    )
    return indices.holding(mix64(hashes[indices.values]))
