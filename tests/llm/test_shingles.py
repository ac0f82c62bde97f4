import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tierwright.llm.shingles import bottom_k_sketches, shared_shingles

TEXTS = st.text("aAbÉé  \t\n\x0b\x0c\r\x00\x1c\x85\xa0", max_size=40)


def compute_reference_shingles(text: str, shingle_size: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=6), st.integers(1, 5))
def test_overlaps_and_untruncated_sketches_match_python_sets(pairs, size):
    left_texts, right_texts = (pa.array(side, pa.string()) for side in zip(*pairs))
    expected_overlaps = [
        len(
            compute_reference_shingles(left, size)
            & compute_reference_shingles(right, size)
        )
        for left, right in pairs
    ]
    assert (
        shared_shingles(left_texts, right_texts, size).to_pylist() == expected_overlaps
    )

    left_sketches, right_sketches = (
        bottom_k_sketches(side, size, 100).to_pylist()
        for side in (left_texts, right_texts)
    )
    assert [row["n_shingles"] for row in left_sketches] == [
        len(compute_reference_shingles(text, size)) for text, _ in pairs
    ]
    assert [
        len(set(left["sketch"]) & set(right["sketch"]))
        for left, right in zip(left_sketches, right_sketches)
    ] == expected_overlaps


def test_sketch_keeps_k_smallest_hashes_regardless_of_other_rows_in_batch():
    texts = pa.array(["x y", "", " ".join(f"w{i}" for i in range(50))])
    (untruncated,) = bottom_k_sketches(texts[2:], 4, 100).to_pylist()
    assert bottom_k_sketches(texts, 4, 8)[2].as_py() == {
        "n_shingles": 47,
        "sketch": sorted(untruncated["sketch"])[:8],
    }
