import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tierwright.llm import elias_fano
from tierwright.llm.arrays import MISSING, IntHashMap, RollingHash, to_code_points


@given(st.lists(st.lists(st.integers(0, 50) | st.integers(0, 2**63 - 1))))
def test_int_hash_map_ids_match_reference_dict(batches):
    hash_map, expected = IntHashMap(), {}
    for keys in batches:
        assert hash_map.get(np.array(keys, np.int64)).tolist() == [
            expected.get(key, MISSING) for key in keys
        ]
        new_keys = sorted(set(keys) - set(expected))
        expected |= {key: len(expected) + offset for offset, key in enumerate(new_keys)}
        ids, new_key_indices = hash_map.number(np.array(keys, np.int64))
        assert ids.tolist() == [expected[key] for key in keys]
        assert [keys[i] for i in new_key_indices] == new_keys


def test_rolling_hashes_match_iff_substrings_are_equal():
    text = "abracadabra\x00\x00é"
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
    ]
    hashes = RollingHash(to_code_points(text)).of(*np.array(spans).T).tolist()
    substrings = [text[start:end] for start, end in spans]
    assert len(set(hashes)) == len(set(substrings)) == len(set(zip(hashes, substrings)))


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert encoded.values(0, len(values)).tolist() == list(encoded) == values


def test_elias_fano_has_near_optimal_size_and_decodes_across_sample_boundaries():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5000))
    encoded_bytes = elias_fano.encode(values)
    assert len(encoded_bytes) * 8 / len(values) < np.log2(1000) + 2.2
    encoded = elias_fano.EliasFano(encoded_bytes)
    for start, end in [
        (0, 1),
        (255, 257),
        (256, 512),
        (511, 511),
        (1000, 5000),
        (4999, 5000),
    ]:
        assert encoded.values(start, end).tolist() == values[start:end].tolist()


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError, match="must not decrease"):
        elias_fano.encode(np.array([2, 1]))
