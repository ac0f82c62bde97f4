"""SentencePiece text normalisation: a character map, such as NFKC, followed by whitespace handling."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwright.llm.arrays import sizes_to_offsets, pack, is_utf8_start_byte, unpack
from tierwright.llm.piece_model import PieceModel

# Represents a space in model vocabularies. Normalised text uses a literal space instead.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Normaliser:
    def __init__(self, model: PieceModel):
        self._adds_dummy_prefix = model.adds_dummy_prefix
        self._collapses_blanks = model.collapses_blanks
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )

    def __call__(self, raw_texts: pa.Array) -> pa.Array:
        texts = (
            self._character_map(raw_texts) if self._character_map else raw_texts
        ).cast(pa.string())
        if self._collapses_blanks:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self._adds_dummy_prefix:
            texts = pc.if_else(
                pc.equal(raw_texts, ""),
                texts,
                pc.binary_join_element_wise("", texts, " "),
            )
        return pc.utf8_rtrim(texts, " ") if self._collapses_blanks else texts


class CharacterMap:
    """A transducer that replaces leftmost-longest matches, stored in the model as a double-array trie."""

    def __init__(self, serialized: bytes):
        trie_size = int.from_bytes(serialized[:4], "little")
        units = np.frombuffer(serialized, "<u4", trie_size // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._accepts = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        outputs = serialized[4 + trie_size :].split(b"\x00")
        self._outputs = pa.array(outputs, pa.large_binary())
        self._output_starts = sizes_to_offsets([len(output) + 1 for output in outputs])

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        starts, ends, outputs = self._matches(data, offsets)
        bounds = np.unique(np.concatenate([offsets, starts, ends]))
        segment_indices = np.arange(len(bounds) - 1) + len(self._outputs)
        segment_indices[np.searchsorted(bounds, starts)] = np.searchsorted(
            self._output_starts, outputs
        )
        rewritten, new_bounds = unpack(
            pa.concat_arrays([self._outputs, pack(data, bounds)]).take(segment_indices)
        )
        return pack(rewritten, new_bounds[np.searchsorted(bounds, offsets)])

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all characters in parallel, then drop matches that overlap an earlier match."""
        origins = np.flatnonzero(is_utf8_start_byte(data))
        cursors, node = origins, np.full(len(origins), self._children[0])
        (ends, outputs), is_text_end = np.zeros((2, len(data)), np.int64), np.zeros(
            len(data) + 1, bool
        )
        is_text_end[offsets] = True
        while len(origins):
            node = node ^ data[cursors]
            active = self._label[node] == data[cursors]
            origins, cursors, node = origins[active], cursors[active] + 1, node[active]
            accepted, node = self._accepts[node], self._children[node]
            ends[origins[accepted]], outputs[origins[accepted]] = (
                cursors[accepted],
                self._value[node[accepted]],
            )
            origins, cursors, node = (
                array[~is_text_end[cursors]] for array in (origins, cursors, node)
            )
        starts, last_end = [], 0
        for start, end in zip(np.flatnonzero(ends).tolist(), ends[ends > 0].tolist()):
            if start >= last_end:
                starts.append(start)
                last_end = end
        return np.array(starts, np.int64), ends[starts], outputs[starts]
