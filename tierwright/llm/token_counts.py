"""Count byte-level BPE tokens without materializing them.

The tokenizer is compiled into two deterministic transducers. The one in `pretokens` splits text into pre-tokens.
The one in this module consumes the bytes of a pre-token, and each transition emits a token count delta.
"""

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tierwright.llm.arrays import (
    MISSING,
    IntHashMap,
    sizes_to_offsets,
    sum_segments,
    splitmix64,
    spread,
    unpack,
)
from tierwright.llm.batches import map_texts, sum_over_chunks
from tierwright.llm.corpus import text_or_empty
from tierwright.llm.pretokens import SplitTransducer
from tierwright.llm.vocabulary import ROOT, MergeFilter, PieceTrie

_CHUNK_BYTES = 64
# A task resets its transition cache once it exceeds this size, to bound memory use.
_MAX_TRANSITIONS = 600_000
_START_STATE = 0


def count_tokens(docs: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching `tokenizers` with `add_special_tokens=False`.

    A special token that appears in a text counts as one token. Null and empty texts have 0 bytes and 0 tokens.
    Texts are never truncated, and duplicate rows and null ids are preserved.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(
        compile_tokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    n_tokens = map_texts(
        docs.sparkSession, lambda: TokenCounter(compiled.value), "long"
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


@dataclass(frozen=True)
class CompiledTokenizer:
    splitter: SplitTransducer
    trie: PieceTrie
    merge_filter: MergeFilter
    special_tokens: list[str]


def is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the default split pattern and no text-altering options."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tokenizer.get("use_regex", True), pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(map(model.get, unsupported_options))
        and _byte_alphabet().keys() <= model["vocab"].keys()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def compile_tokenizer(source: str) -> CompiledTokenizer:
    config = json.loads(source)
    if not is_plain_byte_level(config):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    vocab = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    pieces = {
        piece_id: text
        for text, piece_id in vocab.items()
        if char_to_byte.keys() >= set(text)
    }
    piece_symbols = {
        piece_id: [vocab[symbol] for symbol in text]
        for piece_id, text in pieces.items()
    }
    merge_filter = MergeFilter(piece_symbols, merges, max(vocab.values()) + 1)
    trie = PieceTrie(
        {
            piece_id: bytes(map(char_to_byte.get, pieces[piece_id]))
            for piece_id in merge_filter.reachable
        }
    )
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    return CompiledTokenizer(SplitTransducer(), trie, merge_filter, special_tokens)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes use Latin-1; the rest are numbered from U+0100."""
    visible = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    remaining = [byte for byte in range(256) if chr(byte) not in visible]
    return visible | {chr(256 + i): byte for i, byte in enumerate(remaining)}


class CountingTransducer:
    """A deterministic transducer that counts BPE tokens, with lazily built states.

    A state is the set of possible start positions of the current token. Each is tracked as a thread, as in NFA
    simulation: the trie node for the bytes read since that position, the preceding token, and the token count at
    that position minus the current count. After each byte, exactly one thread completes a token that may follow its
    predecessor, which determines the count delta. The delta can be negative, since a byte can merge earlier tokens.
    """

    def __init__(self, trie: PieceTrie, merge_filter: MergeFilter):
        self._trie, self._filter = trie, merge_filter
        self.transitions = IntHashMap()
        self._states = IntHashMap()
        self._threads = np.empty((0, 3), np.int32)
        self._offsets = np.zeros(1, np.int64)
        self._numbered(np.array([0]), np.array([[ROOT, merge_filter.no_piece, 0]]))

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token.

        All chunks of all pre-tokens are processed in lockstep: first from the start state, then from every exit
        state of the previous chunk. This gives each chunk a map from entry states to exit states and counts. The
        maps are composed by pointer doubling, so a million-letter run takes only a few more steps than a word.
        """
        data, offsets = unpack(pretokens)
        pretoken_idx, chunk_pos = spread(-(-np.diff(offsets) // _CHUNK_BYTES))
        starts = offsets[pretoken_idx] + chunk_pos * _CHUNK_BYTES
        bytes_left = offsets[pretoken_idx + 1] - starts
        entries = np.arange(len(pretoken_idx)) << 32 | _START_STATE
        entry_index = IntHashMap(entries, np.arange(len(pretoken_idx)))
        counts = []
        successors = []
        while len(entries) or not counts:
            chunk = entries >> 32
            exits, emitted = self._run(
                data,
                starts[chunk],
                np.minimum(bytes_left[chunk], _CHUNK_BYTES),
                entries & 0xFFFFFFFF,
            )
            has_next = bytes_left[chunk] > _CHUNK_BYTES
            next_entries = (chunk[has_next] + 1) << 32 | exits[has_next]
            successor = np.full(len(chunk), MISSING)
            successor[has_next], unseen = entry_index.number(next_entries)
            counts.append(emitted)
            successors.append(successor)
            entries = next_entries[unseen]
        totals = np.concatenate(counts)
        successor = np.concatenate(successors)
        while len(pending := np.flatnonzero(successor != MISSING)):
            totals[pending] += totals[successor[pending]]
            successor[pending] = successor[successor[pending]]
        return totals[np.flatnonzero(chunk_pos == 0)]

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple:
        """Run the transducer over each chunk and return the exit states and token count deltas."""
        counts = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        for step in range(sizes.max(initial=0)):
            active = active[sizes[active] > step]
            transitions = self.transitions.get_or_add(
                states[active] << 8 | data[starts[active] + step], self._build
            )
            states[active] = transitions >> 16
            counts[active] += transitions.astype(np.int16)
        return states, counts

    def _build(self, keys: np.ndarray) -> np.ndarray:
        """Build the transition for each ``state << 8 | byte`` key, packed as ``next_state << 16 | delta & 0xFFFF``."""
        source_states = keys >> 8
        key_idx, thread_pos = spread(
            self._offsets[source_states + 1] - self._offsets[source_states]
        )
        threads = self._threads[
            self._offsets[source_states[key_idx]] + thread_pos
        ].astype(np.int64)
        threads[:, 0] = self._trie.step(threads[:, 0], keys[key_idx] & 0xFF)
        key_idx = key_idx[threads[:, 0] != MISSING]
        threads = threads[threads[:, 0] != MISSING]
        node, prev_piece, relative_count = threads.T
        piece = self._trie.piece_at[node]
        complete = np.flatnonzero(piece != MISSING)
        accepted = complete[self._filter.allows(prev_piece[complete], piece[complete])]
        delta = relative_count[accepted] + 1
        relative_count -= delta[key_idx]
        new_threads = np.column_stack(
            [np.full(len(keys), ROOT), piece[accepted], np.zeros(len(keys), np.int64)]
        )
        has_children = self._trie.goes_on[node]
        group_ids = np.concatenate([key_idx[has_children], np.arange(len(keys))])
        return (
            self._numbered(
                group_ids, np.concatenate([threads[has_children], new_threads])
            )
            << 16
            | delta & 0xFFFF
        )

    def _numbered(self, group_ids: np.ndarray, threads: np.ndarray) -> np.ndarray:
        """Return the state id for each group of threads, registering any new states."""
        threads = threads[np.argsort(group_ids, kind="stable")]
        sizes = np.bincount(group_ids)
        starts = sizes_to_offsets(sizes)[:-1]
        hashes = splitmix64(
            splitmix64(threads[:, 0] << 32 | threads[:, 1])
            + threads[:, 2].astype(np.uint64)
        )
        state_ids, unseen = self._states.number(
            (np.add.reduceat(hashes, starts) >> 1).view(np.int64)
        )
        state_idx, thread_pos = spread(sizes[unseen])
        self._threads = np.concatenate(
            [
                self._threads,
                threads[starts[unseen][state_idx] + thread_pos].astype(np.int32),
            ]
        )
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(sizes[unseen])]
        )
        return state_ids


class TokenCounter:
    """Per-task pipeline that splits on special tokens, pre-tokenizes, then counts BPE tokens."""

    def __init__(self, tokenizer: CompiledTokenizer):
        self._tokenizer = tokenizer
        self._transducer = CountingTransducer(tokenizer.trie, tokenizer.merge_filter)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._tokenizer.special_tokens:
            return pa.array(sum_over_chunks(texts, self._count_plain))
        special_pattern = "|".join(
            rf"\Q{token}\E" for token in self._tokenizer.special_tokens
        )
        segments = pc.split_pattern_regex(texts, special_pattern)
        counts = sum_over_chunks(segments.flatten(), self._count_plain)
        return pa.array(sum_segments(counts + 1, segments.offsets.to_numpy()) - 1)

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        if len(self._transducer.transitions) > _MAX_TRANSITIONS:
            self._transducer = CountingTransducer(
                self._tokenizer.trie, self._tokenizer.merge_filter
            )
        pretokens, offsets = self._tokenizer.splitter.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        return sum_segments(
            self._transducer.count(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ],
            offsets,
        )
