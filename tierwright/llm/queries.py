"""Jobs that run each operator on a directory containing the `documents`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tierwright.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    sentence_pieces,
    token_store,
)
from tierwright.llm.corpus import read_corpus_table
from tierwright.llm.license_scan import scan_licenses
from tierwright.llm.surrogates import replace_personal_data
from tierwright.llm.token_counts import count_tokens
from tierwright.llm.vocabulary import resolve_tokenizer_path
from tierwright.scratch import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.tierwright.surrogates.secret"
_DEMO_KEY = "for trial runs only"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. The 20% marked `held_out` are excluded from training."""
    docs = _read_documents(spark, data_dir)
    predictions = language_id.identify_language(
        docs, language_id.train(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with the matching items and passages."""
    windows = decontamination.benchmark_windows(
        read_corpus_table(spark, data_dir, "benchmark"), words=window_words
    )
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), windows
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "passages",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document, with base phrase positions and the highest rule confidence."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.is_base)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(concat("base", "detections")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
        "detections",
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the corpus as binary token ids, then read it back and return each document's offset and checksum."""
    store_dir = out_dir or new_scratch_path(spark, "token-store")
    token_store.write_token_store(
        _read_documents(spark, data_dir),
        store_dir,
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
        end_id,
    )
    stored_tokens = token_store.read_token_store(spark, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = 1,
    min_chars: int = 20,
    max_word_edits: int = 1,
    min_words: int = 8,
) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus.

    Character edit distance applies to lines of at least `min_chars` characters, and word edit distance to lines of
    at least `min_words` words. Set a minimum to 1 to apply that distance to all lines.
    """
    return line_dedup.dedup_lines(
        _read_documents(spark, data_dir),
        max_edits,
        min_chars,
        max_word_edits,
        min_words,
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(col("vec_id") % query_every == 0),
        k,
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those exceeding a context length of `limit` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    return sentence_pieces.encode(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return near_dedup.group_near_duplicates(
        _read_documents(spark, data_dir),
        near_dedup.SimilarityConfig(shingle_words, percent),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in each document with realistic surrogates.

    The key is read from the session setting spark.tierwright.surrogates.secret. If it is unset, a public demo key is
    used, which lets anyone verify a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    pseudonymised = replace_personal_data(_read_documents(spark, data_dir), key)
    return pseudonymised.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities"), "entities"
    )
