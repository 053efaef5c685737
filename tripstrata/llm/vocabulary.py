"""Byte-level BPE vocabulary with vectorized merging over batches of text pieces."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm.batches import RaggedArray

# Sentinel for a missing token or merge. Sorts after every valid rank.
_NO_RANK = 2**31 - 1

# The index buckets nearby ranks to process them together, with two buckets per power of two.
_RANK_BUCKET_STARTS = (2 ** np.arange(8.5, 20, 0.5)).astype(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of `tokens` indexed by id. A token's id is also its rank (merge priority).

    `pairs` holds each mergeable id pair packed into one integer; `merged` holds the resulting ids.
    """

    name: str
    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, name: str, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must cover all 256 single bytes."""
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(f"{name} lacks a token for some byte")
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        pairs = pd.Index(list(merges), np.int64)
        return cls(
            name,
            tokens,
            np.array(byte_ids),
            pairs,
            np.array([*merges.values(), _NO_RANK]),
        )

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read `<name>.tiktoken` from a local `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls.of(
            name, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `_NO_RANK` if the pair cannot be merged."""
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def encode(self, pieces: pa.BinaryArray) -> RaggedArray:
        """Encode pieces as token ids. Pieces must be non-empty; exact token matches are not split."""
        piece_bytes = RaggedArray.of_texts(pieces)
        matched_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        is_single_token = matched_ids != _NO_RANK
        ids = np.where(
            piece_bytes.spread(is_single_token),
            _NO_RANK,
            self.byte_ids[piece_bytes.values],
        )
        ids[piece_bytes.offsets[:-1][is_single_token]] = matched_ids[is_single_token]
        return _BpeMerger(piece_bytes.holding(ids), self).run()

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = RaggedArray.of_lists(token_ids)
        tokens = self.tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        token_bytes = RaggedArray.of_texts(tokens)
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()


class _BpeMerger:
    """Applies BPE merges to one linked list of all tokens, with a sentinel after each piece.

    An inverted index maps rank buckets to the positions of mergeable pairs and is processed in
    ascending rank order. Each merge updates only its two neighbouring pairs. Stale index entries
    are removed lazily when their bucket is processed.
    """

    def __init__(self, pieces: RaggedArray, vocabulary: Vocabulary) -> None:
        self.merge = vocabulary.merge
        self.tokens = np.insert(pieces.values, pieces.offsets[1:], _NO_RANK)
        self.pieces = RaggedArray.of_lengths(self.tokens, pieces.lengths + 1)
        self.piece_at = self.pieces.spread(np.arange(len(pieces), dtype=np.int32))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.rank_at = np.full(len(positions), _NO_RANK)
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        self._file_pairs(positions)

    def run(self) -> RaggedArray:
        while self.index:
            bucket = min(self.index)
            entries = np.concatenate(self.index.pop(bucket))
            valid_entries = entries[self.rank_at[entries & _NO_RANK] == entries >> 32]
            if len(valid_entries):
                self.index[bucket].append(valid_entries)
                self._merge_at(
                    self._next_in_each_piece(np.sort(valid_entries & _NO_RANK))
                )
        return self.pieces.holding(self.tokens.astype(np.int32)).where(
            self.tokens != _NO_RANK
        )

    def _file_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`, packing rank and position into one integer."""
        ranks = self.merge(self.tokens[positions], self.tokens[self.after[positions]])
        self.rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_RANK])
        for bucket, bucket_entries in enumerate(
            np.split(entries, entries.searchsorted(_RANK_BUCKET_STARTS << 32))
        ):
            if len(bucket_entries):
                self.index[bucket].append(bucket_entries)

    def _next_in_each_piece(self, positions: np.ndarray) -> np.ndarray:
        """From sorted `positions`, select each piece's lowest-rank pairs that can merge in one step."""
        ranks = self.rank_at[positions]
        piece_starts = np.flatnonzero(self._opens_piece(positions))
        min_ranks = np.minimum.reduceat(ranks, piece_starts).repeat(
            np.diff(piece_starts, append=len(ranks))
        )
        candidates = positions[ranks == min_ranks]

        # Pairs overlap in a run like "aaaa", so merge every other pair, starting from the left.
        indices = np.arange(len(candidates))
        overlaps = np.append(False, self.after[candidates[:-1]] == candidates[1:])
        candidates = candidates[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

        # If a merge could create a lower-rank pair, defer all but the first merge in its piece.
        is_first = self._opens_piece(candidates)
        non_final = candidates[:-1][~is_first[1:]]
        merged_ids = self.rank_at[non_final]
        prev_ids = self.tokens[self.before[non_final]]
        next_ids = self.tokens[self.after[self.after[non_final]]]
        new_ranks = self.merge(
            np.hstack([prev_ids, merged_ids, merged_ids]),
            np.hstack([merged_ids, merged_ids, next_ids]),
        )
        deferred_pieces = self.piece_at[
            non_final[new_ranks.reshape(3, -1).min(axis=0) < merged_ids]
        ]
        return candidates[
            is_first | ~np.isin(self.piece_at[candidates], deferred_pieces)
        ]

    def _opens_piece(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(self.piece_at[positions], prepend=-1) != 0

    def _merge_at(self, left: np.ndarray) -> None:
        right = self.after[left]
        self.tokens[left] = self.rank_at[left]
        self.tokens[right] = self.rank_at[right] = _NO_RANK
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        prev_positions = self.before[left]
        self._file_pairs(
            np.append(left, prev_positions[prev_positions != np.roll(left, 1)])
        )
