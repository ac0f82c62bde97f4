"""NumPy building blocks for the work inside tasks: ragged arrays, hashing and a hash table."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MISSING = -1
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these sizes: its run, and its place in that run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end and not copied, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `unpack`, as binary strings."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 are not continuation bytes."""
    return data & 0xC0 != 0x80


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of SplitMix64."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class RollingHash:
    """Polynomial hashes, modulo 2**64, of any spans of one sequence in constant time each.

    The hash of a concatenation is ``hash(left) + hash(right) * powers[len(left)]``.
    """

    def __init__(self, values: np.ndarray, spare_powers: int = 0):
        self.powers = self._powers(int(_GOLDEN_GAMMA), len(values) + 1 + spare_powers)
        self._inverse_powers = self._powers(
            pow(int(_GOLDEN_GAMMA), -1, 1 << 64), len(values) + 1
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values + np.uint64(1)) * self.powers[: len(values)], out=self._sums[1:]
        )

    def of(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse_powers[start]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, out=factors)


class IntHashMap:
    """A hash table between non-negative 64-bit integers that is read and filled an array at a time."""

    def __init__(self, keys=(), values=()):
        self._empty(bits=4)
        self.add(np.asarray(keys, np.int64), np.asarray(values, np.int64))

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or MISSING."""
        return self._values[self._slots(keys)]

    def get_or_add(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """The value of each key. `compute` supplies those of the keys not seen before, each given once."""
        values = self.get(keys)
        if len(unseen := np.flatnonzero(values == MISSING)):
            new, place = np.unique(keys[unseen], return_inverse=True)
            computed = compute(new)
            self.add(new, computed)
            values[unseen] = computed[place]
        return values

    def number(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Give new keys the next free numbers. Returns each key's number, and an index in `keys` for each new one."""
        known = len(self)
        numbers = self.get_or_add(keys, lambda new: known + np.arange(len(new)))
        example = np.empty(len(self) - known, np.int64)
        example[numbers[numbers >= known] - known] = np.flatnonzero(numbers >= known)
        return numbers, example

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that are not in the table yet."""
        if 3 * (self._size + len(keys)) > len(self._keys):
            held = self._keys != MISSING
            keys = np.concatenate([self._keys[held], keys])
            values = np.concatenate([self._values[held], values])
            self._empty(bits=(3 * len(keys)).bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]

    def _empty(self, bits: int) -> None:
        self._keys, self._values = np.full(1 << bits, MISSING), np.full(
            1 << bits, MISSING
        )
        self._size, self._shift = 0, 64 - bits

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where linear probing ends."""
        slots = (keys.view(np.uint64) * _GOLDEN_GAMMA >> self._shift).view(np.int64)
        found = self._keys[slots]
        probing = np.flatnonzero((found != keys) & (found != MISSING))
        while len(probing):
            slots[probing] = moved = (slots[probing] + 1) & (len(self._keys) - 1)
            found = self._keys[moved]
            probing = probing[(found != keys[probing]) & (found != MISSING)]
        return slots
