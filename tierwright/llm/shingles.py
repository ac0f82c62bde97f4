"""Word shingling for batches of texts: bottom-k sketches and exact intersection sizes of shingle sets.

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tierwright.llm.arrays import sizes_to_offsets, splitmix64

# Maps the ids of n-grams and of their next words to the ids of the resulting (n+1)-grams.
ShingleIdFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Pads the single shingle of a short text.
_PADDING_WORD_ID = 0


def bottom_k_sketches(texts: pa.Array, shingle_words: int, k: int) -> pa.Array:
    """Return each text's `n_shingles` and `sketch`: its `k` smallest shingle hashes, in ascending order."""
    words, offsets = _split_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    shingle_sets = _build_shingle_sets(
        hashes[words.indices.to_numpy()], offsets, shingle_words, _hash_shingles
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bottom_k = np.concatenate([shingles[:k] for shingles in shingle_sets])
    sketches = pa.ListArray.from_arrays(
        sizes_to_offsets(np.minimum(sizes, k)).astype(np.int32), bottom_k
    )
    return pa.StructArray.from_arrays([sizes, sketches], ["n_shingles", "sketch"])


def shared_shingles(texts: pa.Array, others: pa.Array, shingle_words: int) -> pa.Array:
    """Count the distinct shingles shared by each row's pair of texts, using exact ids rather than hashes."""
    words, offsets = _split_words(pa.concat_arrays([texts, others]))
    shingle_sets = _build_shingle_sets(
        words.indices.to_numpy().astype(np.uint64) + 1,
        offsets,
        shingle_words,
        _numbered,
    )
    pairs = zip(shingle_sets[: len(texts)], shingle_sets[len(texts) :])
    return pa.array(
        [len(np.intersect1d(left, right, assume_unique=True)) for left, right in pairs],
        pa.int64(),
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of words and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word).dictionary_encode(),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def _build_shingle_sets(
    words: np.ndarray, offsets: np.ndarray, size: int, id_fn: ShingleIdFunction
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle ids of each text."""
    padded = np.insert(words, np.repeat(offsets[1:], size - 1), _PADDING_WORD_ID)
    shingle_ids = np.zeros(len(padded) - size + 1, np.uint64)
    for position in range(size):
        shingle_ids = id_fn(shingle_ids, padded[position : position + len(shingle_ids)])
    n_words = np.diff(offsets)
    starts = sizes_to_offsets(n_words + size - 1)[:-1]
    ends = starts + np.maximum(n_words - size + 1, n_words > 0)
    return [
        _sorted_unique(shingle_ids[start:end].view(np.int64))
        for start, end in zip(starts, ends)
    ]


def _hash_shingles(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(heads + words)


def _numbered(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (
        pa.array(heads << 32 | words)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
