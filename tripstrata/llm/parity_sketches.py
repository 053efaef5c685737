"""Parity sketches of shingle sets, as tasks compute and compare them.

A sketch is a row of cells. Each shingle picks a cell by its hash and is XORed into it. Shingles
that two sets share cancel out, so the sets' symmetric difference is at least the Hamming distance
of their sketches: the number of cells that differ.

To compare two given sets, cells of one bit do, and the distance is a count of bits. To look a cell
up among those of all other sets it must not agree by chance, so there it takes the whole hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripstrata.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    WordSpans,
    shingle_hashes,
)

SKETCH_SCHEMA = (
    "size long, fingerprint binary, needed long, own array<long>, above array<long>"
)

# A size band holds the sets below a power of two; the lowest holds all below 2 ** 6.
_MIN_BAND = 6

# Cells for each shingle in which two similar sets of a band may differ. A coarse cell mostly holds
# several shingles, and a fine one a single shingle.
_COARSE_CELLS, _FINE_CELLS = 1.6, 32

_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if they share `percent` of the shingles that either of them has."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (70 <= self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "the similarity must be from 70 to 100 percent, on at least one word"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """The sorted hashes of each text's different shingles."""
        words = WordSpans.of(RaggedArray.of_texts(texts)).hashes()
        return shingle_hashes(words, self.shingle_words).distinct()

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """The largest symmetric difference between a set of each size and any similar one."""
        return sizes * (100 - self.percent) // self.percent

    def allows(self, differences: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Whether two sets with this symmetric difference are similar."""
        return (100 + self.percent) * differences <= (100 - self.percent) * summed_sizes


def sketch(texts: pa.Array, similarity: SimilarityConfig, fine: bool) -> pa.StructArray:
    """Each text's set `size` and `fingerprint`, and its cells as keys for the pigeonhole join.

    Sketches are comparable within a size band. A set has one in its `own` band, and one in the
    band `above` if a similar set could lie there. Two similar sets differ in fewer than `needed`
    cells. So if all sets order their cells by the same rule, the first `needed` of both have a
    cell in common. Of a coarse sketch these are returned, the fullest first. Of a fine one all
    are, and the order is left to the caller.
    """
    sets = similarity.sets(texts)
    sizes = sets.lengths
    needed = similarity.most_differences(sizes) + 1
    band = _size_band(sizes)
    reaching_up = sets.where(
        sets.spread(_size_band(sizes * 100 // similarity.percent) > band)
    )
    columns = {
        "size": sizes,
        "fingerprint": pa.array(map(_fingerprint, sets), pa.binary()),
        "needed": needed,
        "own": _compute_bucket_keys(sets, band, needed, similarity, fine).to_lists(),
        "above": _compute_bucket_keys(
            reaching_up, band + 1, needed, similarity, fine
        ).to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def similar_sets(
    sets: RaggedArray,
    probes: int,
    first_partner: int,
    similarity: SimilarityConfig,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each of the first `probes` sets that has similar ones, with them and their Jaccard indexes.

    Partners are the later sets from `first_partner` on. Their shingles are only compared if
    neither the sizes nor the Hamming distance of the bit sketches rule them out. Nor are sets
    compared whose `groups` are equal; the caller may merge those between two results.
    """
    sizes = sets.lengths
    bits = compute_bit_sketches(sets)
    shingles, numbers = np.unique(sets.values, return_inverse=True)
    numbered = sets.holding(numbers)
    in_probe = np.zeros(len(shingles), bool)
    for probe, own in zip(range(probes), numbered):
        first = max(probe + 1, first_partner)
        distances = np.bitwise_count(bits[first:] ^ bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        least = np.maximum(distances, abs(sizes[first:] - sizes[probe]))
        others = first + np.flatnonzero(
            similarity.allows(least, sizes[first:] + sizes[probe])
        )
        if groups is not None:
            others = others[groups[others] != groups[probe]]
        if not len(others):
            continue
        in_probe[own] = True
        theirs = numbered.take(others)
        shared = theirs.holding(in_probe[theirs.values]).reduce()
        in_probe[own] = False
        summed = sizes[others] + sizes[probe]
        linked = similarity.allows(summed - 2 * shared, summed)
        if linked.any():
            yield probe, others[linked], (shared / (summed - shared))[linked]


def compute_bit_sketches(sets: RaggedArray) -> np.ndarray:
    """One row of 64-bit words per set, in which each of its shingles has flipped one bit."""
    words = int(sets.lengths.max(initial=0)) * _BITS_PER_SHINGLE // 64 + 1
    bits = np.zeros(len(sets) * words, np.uint64)
    places = sets.spread(np.arange(len(sets)) * words) + (
        (sets.values >> 6) % words
    ).view(np.int64)
    np.bitwise_xor.at(bits, places, np.uint64(1) << (sets.values & 63))
    return bits.reshape(len(sets), words)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1], _MIN_BAND).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _compute_bucket_keys(
    sets: RaggedArray,
    band: np.ndarray,
    needed: np.ndarray,
    similarity: SimilarityConfig,
    fine: bool,
) -> RaggedArray:
    differences = np.maximum(similarity.most_differences(1 << band), 16)
    cell_count = (differences * (_FINE_CELLS if fine else _COARSE_CELLS)).astype(
        np.uint64
    )
    # The high bits pick the cell, so the sorted shingles of one cell lie side by side.
    opens_cell = sets.holding(
        (sets.values >> 32) * sets.spread(cell_count) >> 32
    ).run_starts()
    firsts = np.flatnonzero(opens_cell)
    cells = RaggedArray(
        np.bitwise_xor.reduceat(sets.values, firsts), firsts.searchsorted(sets.offsets)
    )
    if not fine:
        load = np.minimum(np.diff(firsts, append=len(sets.values)), 255)
        fullest_first = np.argsort(
            cells.spread(np.arange(len(cells)) << 8) - load, kind="stable"
        )
        places = RaggedArray.of_ranges(
            cells.offsets[:-1], np.minimum(cells.lengths, needed)
        )
        cells = places.holding(cells.values[fullest_first[places.values]])

    # Empty cells come last in every order. The rare set that gets that far adds one key for all.
    falls_short = (cells.lengths > 0) & (cells.lengths < needed)
    completed = np.insert(cells.values, cells.offsets[1:][falls_short], 0)
    keys = RaggedArray.of_lengths(completed, cells.lengths + falls_short)
    return keys.holding(
        (keys.values + keys.spread(band.view(np.uint64) * GOLDEN_RATIO_64)).view(
            np.int64
        )
    )
