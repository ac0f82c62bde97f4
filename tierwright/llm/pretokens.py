"""Byte-level BPE pre-tokenization as a deterministic transducer, evaluated with a parallel prefix scan.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``. Any chunk of text
defines a state transition map. There are only a few distinct maps, so each gets an id and their compositions are
precomputed. A scan of logarithmic depth then gives the state at every character.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tierwright.llm.arrays import to_code_points, pack, is_utf8_start_byte, unpack

# Character classes. The first four cover the letters used in contractions.
Kind = IntEnum("Kind", "STMD RV L E LETTER DIGIT SIGN QUOTE BLANK SPACE", start=0)
State = IntEnum(
    "State", "BETWEEN LETTERS DIGITS SIGNS BLANK SPACE QUOTE QUOTE_RV QUOTE_L", start=0
)
# Boundary flags emitted by a transition: a pre-token starts at the current character, the previous one, or both.
_HERE, _BEFORE = 1, 2

_CHARACTER_KINDS = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "l": Kind.L,
    "e": Kind.E,
    "'": Kind.QUOTE,
    " ": Kind.BLANK,
}
_RUN_STATES = {
    Kind.DIGIT: State.DIGITS,
    Kind.SIGN: State.SIGNS,
    Kind.QUOTE: State.SIGNS,
    Kind.BLANK: State.BLANK,
    Kind.SPACE: State.SPACE,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Kind.STMD): State.BETWEEN,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.BETWEEN,
    (State.QUOTE_L, Kind.L): State.BETWEEN,
}
_WHITESPACE_STATES = (State.BLANK, State.SPACE)
_PARTIAL_CONTRACTION_STATES = (State.QUOTE_RV, State.QUOTE_L)
_UNKNOWN = 255


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    run_state = _RUN_STATES.get(kind, State.LETTERS)
    start_state = State.QUOTE if kind == Kind.QUOTE else run_state
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state in _PARTIAL_CONTRACTION_STATES:
        next_state, boundary_flags = _transition(State.LETTERS, kind)
        return next_state, boundary_flags | _BEFORE
    if state in _WHITESPACE_STATES and run_state in _WHITESPACE_STATES:
        return run_state, 0
    if state == State.BLANK:
        return run_state, _BEFORE
    if state == State.SPACE:
        return start_state, _BEFORE | _HERE
    return (
        (run_state, 0)
        if run_state == (State.SIGNS if state == State.QUOTE else state)
        else (start_state, _HERE)
    )


def _transition_into_next_text(state: State, kind: Kind) -> tuple[State, int]:
    next_state, boundary_flags = _transition(State.BETWEEN, kind)
    return next_state, boundary_flags | (
        _BEFORE if state in _PARTIAL_CONTRACTION_STATES else 0
    )


def _classify_character(character: str) -> Kind:
    """Classify a character using the tokenizer's own pattern, so the result matches its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"a": Kind.LETTER, "1": Kind.DIGIT, "!": Kind.SIGN}
    return next(
        (
            kind
            for example, kind in examples.items()
            if len(split(example + character)) == 1
        ),
        Kind.SPACE,
    )


class SplitTransducer:
    """A transducer that reads one symbol per character: its `Kind`, offset by `len(Kind)` at the start of a text."""

    def __init__(self):
        rules = (_transition, _transition_into_next_text)
        table = np.array(
            [[rule(state, kind) for state in State] for rule in rules for kind in Kind],
            np.uint8,
        )
        self._cuts = table[:, :, 1]
        symbol_maps = [tuple(targets) for targets in table[:, :, 0].tolist()]
        maps = set(symbol_maps)
        while (
            new_maps := {
                _compose_transitions(first, second)
                for first in maps
                for second in symbol_maps
            }
            - maps
        ):
            maps |= new_maps
        map_ids = {state_map: index for index, state_map in enumerate(sorted(maps))}
        self._map_of_symbol = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.uint16
        )
        self._composed = np.array(
            [
                [map_ids[_compose_transitions(first, second)] for second in map_ids]
                for first in map_ids
            ],
            np.uint16,
        )
        self._state_after = np.array(
            [state_map[State.BETWEEN] for state_map in map_ids], np.uint8
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        for characters, kind in _CHARACTER_KINDS.items():
            self._kinds[to_code_points(characters)] = kind

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it."""
        data, offsets = unpack(texts)
        char_offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
        # Append a sentinel character, treated as the start of a new text, to flush the last text's pending boundaries.
        symbols = self._kinds_of(to_code_points(str(data.data, "utf-8") + " "))
        symbols[np.searchsorted(char_offsets, offsets)] += len(Kind)
        states = self._state_after[self._prefix_maps(self._map_of_symbol[symbols])]
        boundary_flags = self._cuts[symbols, np.insert(states[:-1], 0, State.BETWEEN)]
        is_start = boundary_flags & _HERE != 0
        is_start[:-1] |= boundary_flags[1:] & _BEFORE != 0
        bounds = char_offsets[is_start]
        return pack(data, bounds), np.searchsorted(bounds, offsets)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds[code_points]
        if len(unclassified := np.unique(code_points[kinds == _UNKNOWN])):
            self._kinds[unclassified] = [
                _classify_character(chr(code_point)) for code_point in unclassified
            ]
            return self._kinds[code_points]
        return kinds

    def _prefix_maps(self, maps: np.ndarray) -> np.ndarray:
        """Compose every prefix of `maps`: combine adjacent pairs, scan them recursively, then fill in the rest."""
        if len(maps) < 2:
            return maps
        prefixes = maps.copy()
        prefixes[1::2] = self._prefix_maps(self._composed[maps[:-1:2], maps[1::2]])
        prefixes[2::2] = self._composed[prefixes[1:-1:2], maps[2::2]]
        return prefixes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
