import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_words,
)
from tests.support import as_if_huge, assert_same_rows, stages_run
from tierwright.llm.line_dedup import (
    dedup_lines,
    iter_variant_hashes,
    is_within_edit_distance,
    drop_duplicate_lines,
)
from tierwright.llm.queries import deduplicated_lines


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("gaps", [1, 2])
def test_lines_share_variant_hash_iff_within_edit_distance(gaps):
    lines = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("aé", repeat=size)
    ]
    variant_hashes = {
        line: set(np.concatenate(list(iter_variant_hashes(line, gaps))))
        for line in lines
    }
    for left, right in combinations(lines, 2):
        expected = edit_distance(left, right) <= gaps
        assert (
            bool(variant_hashes[left] & variant_hashes[right])
            == is_within_edit_distance(left, right, gaps)
            == expected
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_char_level_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcé😀", k=rng.randint(4, 16))) for _ in range(25)
    ]

    def generate_line() -> str:
        text = rng.choice(base_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", "a", "x"]) + text[pos + rng.randrange(2) :]
            )
        return rng.choice([text, text, text, f" {text}\r", ""])

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(40)]
    seen = set()
    expected = []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_number, stripped in enumerate(line.strip() for line in lines):
            candidates = (
                other for other in seen if min(len(stripped), len(other)) >= 6
            )
            if stripped and (
                stripped in seen
                or any(
                    edit_distance(stripped, other) <= max_edits for other in candidates
                )
            ):
                removed.append(line_number)
            seen.add(stripped)
        expected.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                6,
                removed,
            )
        )
    with as_if_huge(spark):
        assert_same_rows(
            dedup_lines(documents(spark, list(enumerate(texts))[::-1]), max_edits, 6),
            expected,
        )


@pytest.mark.parametrize(("max_word_edits", "min_words"), [(1, 5), (2, 1)])
def test_word_level_dedup_matches_brute_force(spark, max_word_edits, min_words):
    rng = random.Random(max_word_edits)
    vocabulary = [*generate_words(0, 8), "é😀", "no\xa0break"]
    base_lines = [rng.choices(vocabulary, k=rng.randint(1, 12)) for _ in range(25)]
    lines = []
    for _ in range(150):
        words = list(rng.choice(base_lines))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(words) + 1)
            words[i : i + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        lines.append(words or vocabulary[:1])
    texts = [rng.choice([" ", " ", "\t "]).join(words) for words in lines]
    expected = []
    for i, line in enumerate(lines):
        candidates = (
            other for other in lines[:i] if min(len(line), len(other)) >= min_words
        )
        is_duplicate = texts[i] in texts[:i] or any(
            edit_distance(line, other) <= max_word_edits for other in candidates
        )
        expected.append((i, "", 1, [0]) if is_duplicate else (i, texts[i], 1, []))
    with as_if_huge(spark):
        result_df = dedup_lines(
            documents(spark, texts),
            0,
            max_word_edits=max_word_edits,
            min_words=min_words,
        )
        assert_same_rows(result_df, expected)


def test_drops_duplicates_with_one_word_substituted_inserted_or_deleted(spark):
    # The lines and their near duplicates are synthetic test data.
    original = "the parcel left our store on a rainy morning"
    near_duplicates = [
        original.replace("parcel", "letter"),
        original.replace("our", "our northern"),
        original.replace("rainy ", ""),
    ]
    distinct_lines = [
        original,
        "the parcel left our depot on a sunny morning",
        "open on Monday",
        "open on Saturday",
    ]
    assert_preserves_columns(
        drop_duplicate_lines(documents(spark, distinct_lines + near_duplicates)),
        list(enumerate(distinct_lines)),
    )


@pytest.mark.parametrize(
    ("options", "gone"),
    [({}, []), ({"min_chars": 12}, [1, 3]), ({"min_chars": 1}, [1, 3, 5, 6])],
)
def test_job_deduplicates_short_lines_with_lower_min_chars(
    spark, tmp_path, options, gone
):
    # The footers are synthetic test data.
    texts = [
        "Page 1 of 12",
        "Page 2 of 12",
        "All rights reserved",
        "All rights reserved.",
        "a",
        "b",
        "ax",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = deduplicated_lines(spark, str(tmp_path), **options)
    assert sorted(row.doc_id for row in result_df.collect() if row.removed) == gone


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows("one\ntwo\none"))
    assert_same_rows(
        dedup_lines(docs),
        [(1, "one\ntwo", 3, [2])] * 2
        + [
            (1, "other words", 1, []),
            (None, "", 3, [0, 1, 2]),
            (2, None, 0, []),
            (None, None, 0, []),
        ]
        + [(3, "", 1, []), (4, " \n\t", 2, [])],
    )
    expected = [
        row for row in make_edge_case_rows("one\ntwo") if row != (None, "one\ntwo")
    ]
    assert_preserves_columns(drop_duplicate_lines(docs), expected)


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = " ".join(generate_words(1, 10_000))
    rows = [
        long_line,
        long_line[:-9] + "#" + long_line[-8:],
        "#" + long_line[2:],
        "again\n" * 50_000,
    ]
    rows.append("#" + long_line[1:-1])
    result_df = dedup_lines(documents(spark, rows)).selectExpr(
        "doc_id", "length(text)", "size(removed)"
    )
    # Rows 2 and 4 are both two character edits from row 0, but only row 4's edits affect two different words.
    assert_same_rows(
        result_df,
        [
            (0, len(long_line), 0),
            (1, 0, 1),
            (2, 0, 1),
            (3, 6, 49_999),
            (4, len(long_line) - 1, 0),
        ],
    )


def test_shuffles_less_than_half_of_input_when_near_duplicates_are_rare(spark):
    # Use random synthetic words so that the lines compress poorly.
    rng = random.Random(0)
    lines = [" ".join(rng.randbytes(8).hex() for _ in range(100)) for _ in range(1200)]
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)] + [
        lines[6] + "s",
        lines[9] + " more",
    ]
    with as_if_huge(spark), stages_run(spark) as stages:
        result_df = dedup_lines(documents(spark, texts))
    assert_same_rows(
        result_df.filter("size(removed) > 0").select("doc_id", "removed"),
        [(300, [0]), (301, [0])],
    )
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, texts)) / 2
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
