import math
from collections import defaultdict

import pytest
import regex

from tests.llm.support import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_same_rows
from tierwright.llm import language_id
from tierwright.llm.queries import document_languages

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to",
    "bb": "mér lun vo ne ri bé",
    "cc": "да ле ми ро су",
}


def generate_text(language: str, seed: int, num_words: int = 40) -> str:
    return " ".join(generate_words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return spark.createDataFrame(
        [*rows, *rows[:3], (None, "kaka"), ("aa", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.train(labelled)


def predict_language_reference(model, text: str) -> tuple[str, float]:
    gains = defaultdict(dict)
    totals = dict.fromkeys(model.languages, 0.0)
    for entry in model.gains.to_pylist():
        gains[entry["order"], entry["feature"]][entry["lang"]] = entry["gain"]
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]{1,64}", text.lower())]
    for word in words:
        backoff_levels = [[(0, word)]] + [
            [(n, word[i : i + n]) for i in range(len(word) - n + 1)]
            for n in (4, 3, 2, 1)
        ]
        known_features = next(
            filter(
                None,
                ([key for key in level if key in gains] for level in backoff_levels),
            ),
            [],
        )
        for feature in known_features:
            for language, gain in gains[feature].items():
                totals[language] += gain / len(known_features)
    best_language = max(totals, key=totals.get)
    return best_language, 1 / sum(
        math.exp((total - totals[best_language]) / len(words))
        for total in totals.values()
    )


def test_scores_match_per_word_backoff_reference(spark, model):
    texts = [
        "kaki",
        "KAKI, mérlun!",
        "kakakakakakaka mér",
        "xxkxx",
        "zzz",
        "kiвne да",
        "ta" * 100 + " vone ribé",
        "é",
    ]
    for row in language_id.identify_language(documents(spark, texts), model).collect():
        language, score = predict_language_reference(model, texts[row.doc_id])
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_handles_edge_case_rows(spark, model):
    predictions_df = language_id.identify_language(
        documents(spark, [*make_edge_case_rows("да"), (5, "12 ́ %"), (6, "中文")]),
        model,
    )
    undetermined_rows = predictions_df.filter("lang_pred = 'und'").collect()
    assert_same_rows(
        undetermined_rows, [(doc_id, "und", 0.0) for doc_id in (2, 3, 4, 5, None)]
    )
    assert_same_rows(
        predictions_df.filter("lang_pred = 'cc'").select("doc_id"),
        [(1,), (1,), (None,)],
    )
    assert_same_rows(predictions_df.filter("doc_id = 6"), [(6, "aa", 1 / 3)])


def test_long_text_is_not_truncated(spark, model):
    text = (generate_text("aa", 1) + " ") * 4500 + (generate_text("bb", 1) + " ") * 9000
    assert (
        language_id.identify_language(documents(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_filter_drops_low_confidence_and_unselected_languages(spark, model):
    rows = [
        (0, generate_text("aa", 50)),
        (1, generate_text("bb", 51)),
        (2, "中文"),
        (3, None),
        (4, "#####"),
    ]
    assert_preserves_columns(
        language_id.filter_by_language(documents(spark, rows), model), rows[:2]
    )
    assert_preserves_columns(
        language_id.filter_by_language(documents(spark, rows), model, languages=["bb"]),
        rows[1:2],
    )


def test_empty_tables(spark, labelled, model):
    assert language_id.identify_language(documents(spark, []), model).collect() == []
    empty_model = language_id.train(labelled.limit(0))
    assert_same_rows(
        language_id.identify_language(documents(spark, ["kaki"]), empty_model),
        [(0, "und", 0.0)],
    )


def test_training_respects_sample_and_model_size_limits(labelled):
    sampled_gains = language_id.train(
        labelled, examples_per_language=1
    ).gains.to_pylist()
    assert 0 < sum(entry["order"] == 0 for entry in sampled_gains) <= 3 * 40
    assert 0 < len(language_id.train(labelled, max_entries=150).gains) <= 150


def test_held_out_accuracy(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    predictions_df = document_languages(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert len(held_out) > 150
    assert sum(row.lang_pred == row.lang for row in held_out) / len(held_out) > 0.97
