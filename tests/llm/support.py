"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, get_physical_plan

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "origin",
    "found",
    "first",
    "once",
    "content",
    "score",
    "n_words",
    "removed",
    "line_numbers",
    "a.b",
]
# Text fragments that trigger special handling in tokenizers.
EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "s",
        "re",
        "r",
        "e",
        "l",
        "ll",
        "v",
        "a",
        "the",
        "1",
        "23",
        "!",
        "=",
        "é",
        "ß",
        "中",
        "😀",
        "𐍈",
    ),
    *(
        " ",
        " ",
        "  ",
        "     ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x85",
        "\x00",
        "\x1c",
        "�",
        "▁",
        "<s>",
    ),
    "<|endoftext|>",
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (id, text) pairs or plain texts (IDs start at 0), adding `CONFLICTING_COLUMNS`."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    extra_columns = {
        name: pa.array([name] * len(pairs), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return (id, text) rows that combine `text` with nulls, blank texts, duplicate rows and a duplicate ID."""
    return [
        (1, text),
        (1, text),
        (1, "other words"),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (None, None),
    ]


def generate_words(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu pra sto vin zu del"
) -> list[str]:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    long_texts = [
        "a" * 5000,
        " " * 777,
        "=" * 3001,
        "ab" * 999,
        "".join(rng.choices("ACGT", k=3000)),
    ]
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(count)
    ] + long_texts


def load_sample_texts(data_dir: Path) -> dict[int, str]:
    table = pq.read_table(data_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_preserves_columns(result_df: DataFrame, expected: list[tuple]) -> None:
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: Path, query_name: str
) -> None:
    """Assert that the result matches the DuckDB reference query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            files("tierwright.llm").joinpath(f"{query_name}.sql").read_text()
        )
        assert_same_rows(result_df.select(*expected.columns), expected.fetchall())


def assert_no_python_udfs(result_df: DataFrame) -> None:
    assert not [
        node
        for node in ("Python", "Pandas", "InArrow")
        if node in get_physical_plan(result_df)
    ]
