import pytest

import corpus_pipeline
from tests.llm.support import generate_words
from tests.support import assert_same_rows
from tierwright.cli import build_parser
from tierwright.llm import sentence_pieces
from tierwright.llm.__main__ import JOBS
from tierwright.llm.queries import PIECE_MODEL
from tierwright.llm.vocabulary import resolve_tokenizer_path
from tierwright.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER, CLEAN, OTHER, QUESTION = (
    " ".join(generate_words(seed, size)) for seed, size in enumerate([8, 200, 50, 14])
)
TEXTS = {
    1: f"{CLEAN}\n{FOOTER}",
    2: f"{OTHER}\n{FOOTER}!",
    3: "12345 ###",
    4: None,
    5: f"{CLEAN}\n{FOOTER}",
    6: f"{CLEAN} with more words",
    7: f"{' '.join(generate_words(9, 40))} {QUESTION.upper()}",
}


def write_corpus(spark, data_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids_by_stage = [[1, 1, 2, 5, 6, 7], [1, 1, 2, 6, 7], [1, 2, 7], [1, 2]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert (sorted(row.doc_id for row in docs.collect()), docs.dtypes) == (
            expected_ids,
            expected_dtypes,
        )
    assert_same_rows(
        docs.select("text", "n_chars"), [(TEXTS[1], len(TEXTS[1])), (OTHER, len(OTHER))]
    )


def test_pipeline_output_decodes_to_cleaned_texts(spark, corpus_dir):
    decoded_df = sentence_pieces.decode(
        corpus_pipeline.run_pipeline(spark, corpus_dir),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    assert_same_rows(decoded_df, [(1, TEXTS[1]), (2, OTHER)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, {})).collect()
        == []
    )


def test_cli_exposes_all_operators():
    assert len(JOBS) == 10
    assert (
        build_parser(JOBS)
        .parse_args(["deduplicated_lines", "--data-dir", "in", "--max-edits", "2"])
        .max_edits
        == 2
    )
