"""Compile tokenizer vocabularies into lookup tables for vectorized processing of words."""

import os
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tierwright.llm.arrays import MISSING, IntHashMap, pack, unpack

ROOT = 0
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Per-task cache size limits. A cache is cleared once it exceeds its limit.
_MAX_CACHED_PAIRS = 600_000
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_BATCH = 1 << 18


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)


class PieceTrie:
    """A byte-level trie of vocabulary pieces. `piece_at` maps each node to the piece that ends there, if any."""

    def __init__(self, pieces: Mapping[int, bytes]):
        edges, terminal_nodes = {}, []
        for piece_bytes in pieces.values():
            node = ROOT
            for byte in piece_bytes:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = IntHashMap(list(edges), list(edges.values()))
        self.piece_at = np.full(len(edges) + 1, MISSING)
        self.piece_at[terminal_nodes] = list(pieces)
        self.goes_on = np.zeros(len(edges) + 1, bool)
        self.goes_on[[edge >> 8 for edge in edges]] = True

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self._edges.get(nodes << 8 | data)


class MergeFilter:
    """Checks which pieces can be adjacent in BPE output.

    A sequence of pieces is the BPE encoding of its text if and only if the same holds for every adjacent pair.
    The merge loop can therefore be replaced by an automaton whose state is the last piece. Two pieces are compatible
    unless, at some stage of building them, the parts at their shared boundary would be the next to merge.

    `piece_symbols` maps pieces to their initial symbols, `merges` maps pairs to (rank, merged id), and all ids are
    less than `size`.
    """

    def __init__(
        self,
        piece_symbols: Mapping[int, Sequence[int]],
        merges: Mapping[tuple[int, int], tuple[int, int]],
        size: int,
    ):
        self.no_piece = size
        self._ranks = IntHashMap(
            [left << 32 | right for left, right in merges],
            [rank for rank, _ in merges.values()],
        )
        histories = {
            piece: _edge_histories(symbols, merges)
            for piece, symbols in piece_symbols.items()
        }
        histories = {
            piece: edges
            for piece, edges in histories.items()
            if edges[0][-1][0] == piece
        }
        self.reachable = set(histories)
        max_depth = max(len(edge) for edges in histories.values() for edge in edges)
        # Indexed by [side (first, last), piece, stage]. Holds the part at that edge and the rank at which it is merged.
        self._stages = np.full(
            (2, size + 1, max_depth, 2), (self.no_piece, _NO_MERGE_RANK), np.int32
        )
        for piece, edges in histories.items():
            for side, edge in enumerate(edges):
                self._stages[side, piece, : len(edge)] = edge
        self._judged = IntHashMap()

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if len(self._judged) > _MAX_CACHED_PAIRS:
            self._judged = IntHashMap()
        return self._judged.get_or_add(left << 32 | right, self._stay_apart) == 1

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        compatible = np.ones(len(pairs), np.int64)
        pending = np.arange(len(pairs))
        left_stage = right_stage = np.zeros(len(pairs), np.int64)
        while len(pending):
            left, left_rank = self._stages[
                1, pairs[pending] >> 32, left_stage
            ].T.astype(np.int64)
            right, right_rank = self._stages[
                0, pairs[pending] & 0xFFFFFFFF, right_stage
            ].T.astype(np.int64)
            rank = self._ranks.get(left << 32 | right)
            # Break rank ties in favour of the leftmost merge.
            merged = (rank != MISSING) & (rank < left_rank) & (rank <= right_rank)
            compatible[pending[merged]] = 0
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            left_stage = (left_stage + left_first)[active]
            right_stage = (right_stage + ~left_first)[active]
            pending = pending[active]
        return compatible


def _edge_histories(symbols: Sequence[int], merges: Mapping) -> tuple[list, list]:
    """Return the successive first and last parts during BPE, each with the highest rank merged during its lifetime."""
    parts = list(symbols)
    first, last = [[parts[0], 0]], [[parts[-1], 0]]
    while candidates := [
        (merges[pair][0], i) for i, pair in enumerate(pairwise(parts)) if pair in merges
    ]:
        rank, i = min(candidates)
        parts[i : i + 2] = [merges[parts[i], parts[i + 1]][1]]
        for edge, edge_idx in ((first, 0), (last, len(parts) - 1)):
            edge[-1][1] = max(edge[-1][1], rank)
            if i == edge_idx:
                edge.append([parts[i], 0])
    first[-1][1] = last[-1][1] = _NO_MERGE_RANK
    return first, last


class WordwiseEncoder:
    """Encodes texts word by word, caching the token ids of each distinct word.

    `can_split` flags the boundaries between adjacent bytes that the tokenizer never looks across. `encode_words`
    returns the concatenated token ids of a list of words and each word's offset.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    ):
        self._may_cut = can_split
        self._encode_words = encode_words
        self._remembered: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset."""
        data, offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        # Don't split before a text's last byte, where the lookahead in `can_split` may have read into the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pack(data, bounds)
        batch_starts = range(0, max(len(words), 1), _WORDS_PER_BATCH)
        ids, byte_offsets = unpack(
            pa.concat_arrays(
                [self._ids(words[i : i + _WORDS_PER_BATCH]) for i in batch_starts]
            )
        )
        return ids.view(np.int32), byte_offsets[np.searchsorted(bounds, offsets)] // 4

    def _ids(self, words: pa.Array) -> pa.Array:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [
            word for word in distinct_words if word not in self._remembered
        ]:
            ids, offsets = self._encode_words(cache_misses)
            encoded = pack(ids.astype(np.int32).view(np.uint8), offsets * 4)
            self._remembered.update(
                zip(cache_misses, encoded.to_numpy(zero_copy_only=False))
            )
        return pa.array(
            list(map(self._remembered.get, distinct_words)), pa.large_binary()
        ).take(dict_encoded.indices)
