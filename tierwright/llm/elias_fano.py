"""Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(max_value / count) bits per value.

The low bits of the values are bit-packed. The high bits are unary-encoded: value `i` sets bit ``high + i`` of a
bit vector. The position of every 256th set bit is also stored, so locating the `i`-th set bit to decode a value
only scans the range between two samples.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")
_SAMPLE_RATE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode up to 2**30 unsigned 64-bit values as a header followed by the samples, low bits and high bits."""
    values, count = values.astype(np.uint64), len(values)
    if count > 1 << 30 or np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease, nor be more than 2**30")
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    set_bit_positions = (values >> low_width).astype(np.int64) + np.arange(count)
    high = np.zeros(set_bit_positions[-1] + 1 if count else 0, bool)
    high[set_bit_positions] = True
    samples = np.append(set_bit_positions[::_SAMPLE_RATE], len(high)).astype("<u4")
    parts = (
        samples,
        np.packbits(low, bitorder="little"),
        np.packbits(high, bitorder="little"),
    )
    return _HEADER.pack(count, low_width) + b"".join(part.tobytes() for part in parts)


class EliasFano:
    """Random-access reader that decodes values without decompressing the whole sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._width = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_RATE) + 1, _HEADER.size
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._samples.nbytes
        )
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values from index `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start <= end <= self._count:
            raise IndexError(f"{start}:{end} of {self._count} values")
        high = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        low = _unpack_bits(self._low, start * self._width, end * self._width).reshape(
            end - start, self._width
        )
        return high << self._width | low @ (
            np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        )

    def _select(self, start: int, end: int) -> np.ndarray:
        start_bit = int(self._samples[start // _SAMPLE_RATE])
        stop_bit = int(self._samples[-(-end // _SAMPLE_RATE)])
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, stop_bit))[
                start % _SAMPLE_RATE :
            ][: end - start]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
