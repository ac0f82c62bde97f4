"""Spark SQL helpers shared by the corpus operators: word tokenisation and document keys."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    regexp_extract_all,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from tierwright.functions.columns import ColumnOrName

# Matches runs of ASCII letters, digits and non-ASCII characters in lowercased text. A negated class is twice as slow.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# Matches runs of non-whitespace characters. Java regexes only recognise ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def extract_words(text: ColumnOrName = "text") -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text yields an empty array."""
    return regexp_extract_all(
        translate(text_or_empty(text), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def origin() -> Column:
    """Build the composite key that identifies and orders documents.

    Documents sort by ID, with nulls last. Different texts with the same ID are distinct documents and sort in an
    arbitrary but deterministic order. Rows with the same ID and text are the same document.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("origin")


def with_origin(docs: DataFrame) -> DataFrame:
    """Add the `origin` key and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), origin())


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across the lines of a large corpus."""
    return unhex(md5(text))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]
