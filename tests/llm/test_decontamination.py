import random
import re

import pytest

from tests.llm.support import (
    assert_matches_reference_sql,
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan
from tierwright.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from tierwright.llm.queries import benchmark_contamination


def make_benchmark_windows(spark, items: list[tuple], window_size: int = 10):
    return benchmark_windows(
        spark.createDataFrame(items, "item_id long, text string"), words=window_size
    )


@pytest.mark.parametrize("automaton_bytes", [10_000, 100])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(3)

    def generate_text(max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "ab", "é", "É", "7"], k=rng.randint(2, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    def tokenize(text: str) -> list:
        return list(re.finditer(r"[a-z0-9éÉ]+", text.replace("A", "a")))

    items = [(i * 3, generate_text(9)) for i in range(8)]
    texts = [generate_text(40) for _ in range(60)]
    expected = []
    for doc_id, document in enumerate(texts):
        tokens, hits, matched_item_ids = tokenize(document), set(), set()
        for item_id, item_text in items:
            words = [token[0] for token in tokenize(item_text)]
            for window in (words[i : i + 4] for i in range(max(len(words) - 3, 1))):
                for i in range(len(tokens)):
                    if [token[0] for token in tokens[i : i + len(window)]] == window:
                        hits |= set(range(i, i + len(window)))
                        matched_item_ids.add(str(item_id))
        hit_spans = zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i for i in hits if i + 1 not in hits),
        )
        passages = [
            (first, last + 1, tokens[first].start(), tokens[last].end())
            for first, last in hit_spans
        ]
        expected.append(
            (doc_id, len(tokens), len(hits), sorted(matched_item_ids), passages)
        )
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_windows(spark, items, 4),
        automaton_bytes,
    )
    assert_same_rows(result_df, expected)


def test_question_and_answer_matches_report_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "What is blue?", "The sky")],
        "item_id string, ask string, answer string",
    )
    text = "Größe 😀: WHAT... is\nblue; not the skyline, but the-sky."
    row = find_contamination(
        documents(spark, [text]), benchmark_windows(benchmark_df, ["ask", "answer"])
    ).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "WHAT... is\nblue",
        "the-sky",
    ]
    assert (row.n_hit, row.item_ids) == (5, ["q1"])


def test_handles_edge_case_rows_and_benchmark_items(spark):
    windows = make_benchmark_windows(
        spark, [(1, "red fox"), (1, "red fox"), (None, "other"), (2, None), (3, "...")]
    )
    docs = documents(spark, make_edge_case_rows("a red fox"))
    assert_same_rows(
        find_contamination(docs, windows).drop("passages"),
        [(1, 3, 2, ["1"])] * 2
        + [(1, 2, 1, []), (None, 3, 2, ["1"])]
        + [(doc_id, 0, 0, []) for doc_id in (2, 3, 4, None)],
    )
    assert_preserves_columns(
        drop_contaminated(docs, windows), make_edge_case_rows("")[4:]
    )


def test_scans_entire_long_text_without_shuffle(spark):
    result_df = find_contamination(
        documents(spark, ["pad " * 600_000 + "red fox"]),
        make_benchmark_windows(spark, [(1, "red fox")]),
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("passages"), [([(600_000, 600_002, 2_400_000, 2_400_007)],)]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_windows(spark, [(1, "red")])
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(
            documents(spark, ["red"]), make_benchmark_windows(spark, [])
        ),
        [(0, 1, 0, [], [])],
    )


def test_job_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    assert_matches_reference_sql(
        benchmark_contamination(spark, str(data_dir)),
        data_dir,
        "benchmark_contamination",
    )
