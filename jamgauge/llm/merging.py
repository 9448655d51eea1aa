"""Byte-level BPE vocabulary with vectorised merging of pre-tokenised pieces."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from jamgauge.llm.arrays import lengths_to_offsets, from_binary, ranges, to_binary

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MAX_MATRIX_PIECE_LENGTH = 64


class Vocabulary:
    """BPE tokens indexed by rank. The adjacent pair with the lowest merge rank is merged first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE_RANK], np.int32)

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Vocabulary:
        """Parse a rank file in which each line is a Base64 token, a space and the token's rank."""
        fields = (line.rpartition(" ") for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, _, rank in fields})

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray, best_idx: np.ndarray
    ) -> tuple:
        """Merge one pair per row. `ranks[i, j]` is the merge rank of `ids[i, j]` and the next id."""
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        merged = ids[rows, best_idx] = ranks[rows, best_idx]
        keep_mask = np.ones(ids.shape, bool)
        keep_mask[rows, best_idx + 1] = False
        ids = ids[keep_mask].reshape(-1, width)
        ranks = ranks[keep_mask].reshape(-1, width)
        ranks[rows, best_idx - 1] = self._ranks_of(ids[rows, best_idx - 1], merged)
        ranks[rows, best_idx] = self._ranks_of(
            merged, ids[rows, np.minimum(best_idx + 1, width - 1)]
        )
        return ids, ranks

    def _merge_short(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield piece indices and token ids, batching pieces into one matrix per token count."""
        lengths, pending = np.diff(offsets), []
        for width in range(
            min(lengths.max(initial=0), _MAX_MATRIX_PIECE_LENGTH), 0, -1
        ):
            piece_indices = np.flatnonzero(lengths == width)
            ids = self._of_byte[data[offsets[piece_indices, None] + np.arange(width)]]
            new_batch = (
                piece_indices,
                ids,
                self._ranks_of(ids, np.roll(ids, -1, axis=1)),
            )
            piece_indices, ids, ranks = map(np.concatenate, zip(new_batch, *pending))
            ranks[:, -1] = _NO_MERGE_RANK
            best_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_idx)), best_idx] != _NO_MERGE_RANK
            yield piece_indices[~can_merge], ids[~can_merge]
            if width > 1:
                merged = self._merge_once(
                    ids[can_merge], ranks[can_merge], best_idx[can_merge]
                )
                pending = [(piece_indices[can_merge], *merged)]

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """Encode one piece of any length using a heap of candidate pairs over a linked list."""
        ids = self._of_byte[piece].tolist()
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < len(ids):
                pair = ids[left], ids[next_idx[left]]
                if (key := pair[0] << 32 | pair[1]) in self._pairs:
                    heapq.heappush(
                        heap, (int(self._merged[self._pairs.get_loc(key)]), left, *pair)
                    )

        for left in range(len(ids)):
            push_candidate(left)
        while heap:
            rank, left, left_id, right_id = heapq.heappop(heap)
            if ids[left] == left_id and ids[right := next_idx[left]] == right_id:
                ids[left], ids[right] = rank, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return np.array([token for token in ids if token >= 0])

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as 32-bit integers."""
        data, offsets = from_binary(pieces)
        encoded = list(self._merge_short(data, offsets))
        for i in np.flatnonzero(np.diff(offsets) > _MAX_MATRIX_PIECE_LENGTH):
            encoded.append(
                ([i], self._merge_long(data[offsets[i] : offsets[i + 1]])[None])
            )
        counts = np.zeros(len(pieces), np.int64)
        for piece_indices, ids in encoded:
            counts[piece_indices] = ids.shape[1]
        id_offsets = lengths_to_offsets(counts)
        packed = np.empty(id_offsets[-1], "<u4")
        for piece_indices, ids in encoded:
            packed[ranges(id_offsets[piece_indices], counts[piece_indices])] = (
                ids.ravel()
            )
        return to_binary(packed, id_offsets)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into concatenated bytes and per-token offsets."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id isn't in the vocabulary")
        return from_binary(tokens)


class MergeCache:
    """Per-task least-frequently-used (LFU) cache mapping pieces to their token ids.

    Vocabulary tokens are never evicted, so a piece that is a token is encoded as that token.
    """

    def __init__(self, vocabulary: Vocabulary, capacity: int) -> None:
        ranks = np.flatnonzero(vocabulary.tokens.is_valid()).astype("<u4")
        self._vocabulary = vocabulary
        self._pinned = len(ranks)
        self._size = len(ranks) + capacity
        self._pieces = vocabulary.tokens.drop_null()
        self._ids = to_binary(ranks, np.arange(len(ranks) + 1))
        self._uses = np.zeros(len(ranks), np.int64)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces into concatenated token ids and per-piece offsets."""
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[n_cached:]
        ids = pa.concat_arrays([self._ids, self._vocabulary.merge(distinct[n_cached:])])

        counts = np.bincount(indices.to_numpy(), minlength=len(distinct))
        counts[:n_cached] += self._uses
        counts[: self._pinned] = counts[self._pinned :].max(initial=0) + 1
        top_k = np.sort(
            np.argpartition(-counts, min(self._size, len(counts)) - 1)[: self._size]
        )
        self._pieces, self._ids, self._uses = (
            distinct.take(top_k),
            ids.take(top_k),
            counts[top_k],
        )
        return from_binary(ids.take(indices), "<u4")
