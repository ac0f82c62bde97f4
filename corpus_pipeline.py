"""Pipeline that cleans and tokenizes raw documents for training. Each stage consumes the previous stage's output.

Each stage takes a SparkSession, the current documents DataFrame, and the source table directory. All stages process
text of any length without truncation, return empty output for empty input, and handle null IDs like any other row.
All stages except the last preserve the input columns, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tierwright.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    sentence_pieces,
)
from tierwright.llm.corpus import read_corpus_table
from tierwright.llm.queries import PIECE_MODEL
from tierwright.llm.staging import materialize
from tierwright.llm.vocabulary import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the documents it classifies confidently.

    Drops null and empty texts, texts with no letters, and ties between languages. If no document is labelled, all rows
    are dropped. Documents with a null label are excluded from training but still classified. Duplicates are preserved.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence and dropping documents that become empty.

    Documents are ordered by ascending ID, nulls last. Null and blank texts pass through unchanged, rows with the same
    ID and text have the same lines removed, and `n_chars` is recomputed.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Documents are ordered by ascending ID, nulls last. Null texts and texts with no words never match other documents
    and are kept. Rows with the same ID and text are deduplicated to one row.
    """
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the entire item if it is shorter.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Null or empty items never match.
    """
    windows = decontamination.benchmark_windows(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, windows)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and verify the round trip by decoding.

    Returns one row per input row, including duplicates. Null and empty texts produce no token IDs.
    """
    return sentence_pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
