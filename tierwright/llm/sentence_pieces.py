"""SentencePiece encoding and decoding, using shortest paths through a weighted finite-state transducer.

The model is compiled into a transducer cascade. The normaliser rewrites characters and whitespace. The lexicon is a
trie with one accepting path per piece, plus byte fallback arcs for out-of-vocabulary characters. Composing it with a
text gives a lattice of all segmentations, and the encoding is its shortest path in the tropical semiring.

For a unigram model, an arc's weight is its piece's negated score. BPE scores are merge ranks, so optimising their
sum does not reproduce BPE. Instead, each arc has weight 1 and the cascade ends in a `MergeFilter`, which assigns
infinite weight to adjacent pieces that BPE would never produce. The resulting ids match the SentencePiece library.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tierwright.llm.arrays import (
    MISSING,
    to_code_points,
    sizes_to_offsets,
    pack,
    is_utf8_start_byte,
    unpack,
)
from tierwright.llm.batches import Kernel, map_texts, ship_package
from tierwright.llm.piece_model import ModelType, PieceModel, PieceType, parse_model
from tierwright.llm.piece_normaliser import SPACE_MARKER, Normaliser
from tierwright.llm.vocabulary import ROOT, MergeFilter, PieceTrie, WordwiseEncoder

# Terminates a word in the lattice. This byte never occurs in valid UTF-8, so no arc crosses it.
_END_MARKER = 0xFF
_FALLBACK_PENALTY = 10
# For text decoded with "surrogateescape". Control pieces are emitted as `_END_MARKER` to terminate a byte sequence.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
) | {0xDC00 + _END_MARKER: ""}


def encode(docs: DataFrame, model_path: Path | str) -> DataFrame:
    """Encode each row, returning `doc_id`, `ids`, `n_tokens` and `round_trips` (whether decoding restores the text).

    No BOS or EOS id is added. Null and empty texts have no ids and round-trip as the empty string. Texts changed by
    the normaliser do not round-trip, such as those containing U+2581, which is treated as a space. Texts are never
    truncated, and duplicate rows and null document ids are preserved. Ties between shortest paths are broken in
    favour of the longer last piece.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        compile_model(Path(model_path).read_bytes())
    )

    def create_kernel() -> Kernel:
        transducer = broadcast_model.value
        encoder = WordwiseEncoder(transducer.may_cut, transducer.shortest_paths)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder(transducer.normalise(texts))
            round_trips = pc.equal(transducer.decoded(ids, offsets), texts)
            columns = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                pa.array(np.diff(offsets)),
                round_trips,
            ]
            return pa.StructArray.from_arrays(
                columns, ["ids", "n_tokens", "round_trips"]
            )

        return encode_batch

    encoded = map_texts(
        docs.sparkSession,
        create_kernel,
        "struct<ids: array<int>, n_tokens: long, round_trips: boolean>",
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, model_path: Path | str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    A null `ids` array decodes to null. Control pieces are dropped, null or out-of-vocabulary ids decode to the
    unknown piece's text, and each fallback byte that is not part of a valid character decodes to U+FFFD.
    """
    spark = encoded.sparkSession
    transducer = compile_model(Path(model_path).read_bytes())
    broadcast_model = spark.sparkContext.broadcast(transducer)
    ship_package(spark)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(MISSING).to_numpy()
            yield broadcast_model.value.decoded(
                ids, sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            )

    return encoded.select(
        "doc_id", when(col("ids").isNotNull(), decode_ids("ids")).alias("text")
    )


@lru_cache(maxsize=1)
def compile_model(content: bytes) -> "PieceTransducer":
    return PieceTransducer(parse_model(content))


class PieceTransducer:
    def __init__(self, model: PieceModel):
        self.normalise = Normaliser(model)
        by_type = {piece_type: {} for piece_type in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            by_type[piece.type][piece_id] = piece.text.replace(SPACE_MARKER, " ")
        pieces, (self._unknown,) = by_type[PieceType.NORMAL], by_type[PieceType.UNKNOWN]
        fallback = {
            piece_id: bytes.fromhex(text[3:-1])
            for piece_id, text in by_type[PieceType.BYTE].items()
        }
        piece_bytes = {piece_id: text.encode() for piece_id, text in pieces.items()}
        scores = np.array([piece.score for piece in model.pieces])

        self._size = len(scores)
        self._filter = (
            _build_merge_filter(pieces, scores) if model.type == ModelType.BPE else None
        )
        self._weights = np.ones(self._size) if self._filter else -scores
        self._weights[list(fallback)] = (
            self._weights[list(pieces)].max() + _FALLBACK_PENALTY
        )
        self._trie = PieceTrie(
            {
                i: piece_bytes[i]
                for i in (self._filter.reachable if self._filter else pieces)
            }
        )
        self._piece_of_byte = np.array(sorted(fallback, key=fallback.get))
        self._has_piece = np.zeros(0x110000, bool)
        self._has_piece[[ord(text) for text in pieces.values() if len(text) == 1]] = (
            True
        )
        vocab_bytes = np.frombuffer(
            bytes([_END_MARKER]).join(piece_bytes.values()), np.uint8
        )
        self._separates = np.tile(is_utf8_start_byte(np.arange(256)), (256, 1))
        self._separates[vocab_bytes[:-1], vocab_bytes[1:]] = False

        outputs = (
            piece_bytes
            | fallback
            | {
                self._unknown: model.unknown_text,
                self._piece_of_byte[_END_MARKER]: b"\xfe",
            }
        )
        surfaces = [
            outputs.get(piece_id, bytes([_END_MARKER]))
            for piece_id in range(self._size)
        ]
        strip_prefix = model.adds_dummy_prefix or model.collapses_blanks
        initial_surfaces = [
            text.removeprefix(b" ") if strip_prefix and i in pieces else text
            for i, text in enumerate(surfaces)
        ]
        # The decoded form of each piece, followed at offset `_size` by its form at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._lengths = np.array(
            [len(outputs.get(piece_id, b"")) for piece_id in range(self._size)]
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Mark safe split points. Between bytes never adjacent in a piece, all paths share one lattice state."""
        return self._separates[data[:-1], data[1:]]

    def shortest_paths(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of piece ids and each word's offset into it."""
        data = np.frombuffer(bytes([_END_MARKER]).join([*words, b""]), np.uint8)
        ends = np.flatnonzero(data == _END_MARKER)
        last_piece = self._best_arcs(data, np.concatenate([[0], ends[:-1] + 1]))
        on_path = np.zeros(len(data), bool)
        positions = ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[last_piece[positions] != self._size]
        return last_piece[on_path], np.concatenate([[0], np.cumsum(on_path)[ends]])

    def _best_arcs(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the last piece on the shortest path to each position from the start of its word.

        The composition is expanded on the fly, one byte of every word per step, so no lattice is stored. The filter
        allows only one path to reach each position, so one state per position is enough.
        """
        code_points = to_code_points(str(data.data, "utf-8", "replace"))
        needs_fallback = ~self._has_piece[code_points][
            np.cumsum(is_utf8_start_byte(data)) - 1
        ]
        distance = np.full(len(data), np.inf)
        last_piece = np.full(len(data), self._size)
        distance[positions] = 0
        origins = cursors = node = np.empty(0, np.int64)
        while len(positions):
            origins = np.concatenate([origins, positions])
            cursors = np.concatenate([cursors, positions])
            node = self._trie.step(
                np.concatenate([node, np.full(len(positions), ROOT)]), data[cursors]
            )
            active = np.flatnonzero(node != MISSING)
            origins = origins[active]
            cursors = cursors[active] + 1
            node = node[active]

            piece = self._trie.piece_at[node]
            fallbacks = positions[needs_fallback[positions]]
            matched = np.flatnonzero(piece != MISSING)
            source = np.concatenate([origins[matched], fallbacks])
            target = np.concatenate([cursors[matched], fallbacks + 1])
            piece = np.concatenate(
                [piece[matched], self._piece_of_byte[data[fallbacks]]]
            )
            path_cost = distance[source] + self._weights[piece]
            if self._filter:
                path_cost[~self._filter.allows(last_piece[source], piece)] = np.inf
            np.minimum.at(distance, target, path_cost)
            best = np.flatnonzero(path_cost == distance[target])[::-1]
            last_piece[target[best]] = piece[best]
            positions = positions[data[positions + 1] != _END_MARKER] + 1
        return last_piece

    def decoded(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        non_empty = np.append(np.flatnonzero(self._lengths[ids]), len(ids))
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size
        data, piece_offsets = unpack(self._surfaces.take(ids))
        texts = pack(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    text.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                    for text in texts.tolist()
                ]
            )


def _build_merge_filter(pieces: dict[int, str], scores: np.ndarray) -> MergeFilter:
    """Build the BPE merge filter. SentencePiece merges any adjacent pair that forms a piece, highest score first."""
    piece_ids = {text: piece for piece, text in pieces.items()}
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    merges = {
        (piece_ids[text[:split]], piece_ids[text[split:]]): (ranks[piece], piece)
        for piece, text in pieces.items()
        for split in range(1, len(text))
        if text[:split] in piece_ids and text[split:] in piece_ids
    }
    return MergeFilter(
        {piece: [piece_ids[char] for char in text] for piece, text in pieces.items()},
        merges,
        len(scores),
    )
