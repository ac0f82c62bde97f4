"""Test helpers for comparing results with each other or with DuckDB, and for simulating large inputs and failures."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tierwright.operators.skew import ROWS_PER_TASK_SETTING
from tierwright.schemas import SOURCE_TABLES
from tierwright.sources.files import Folder

NO_ROW = object()


def comparable(value):
    """Normalise a value to a hashable form so that structs, arrays and floats from Spark and DuckDB compare equal."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} rows too many, {len(missing)} missing"


class SqlResult(NamedTuple):
    columns: list[str]
    types: list[str]
    rows: list[tuple]


def run_sql(data_dir: Path | str, sql: str) -> SqlResult:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.sql(sql)
        return SqlResult(
            list(result.columns),
            [str(dtype).lower() for dtype in result.types],
            result.fetchall(),
        )


def assert_matches_sql(actual_df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that column names, non-nested column types and rows (including duplicates) match the DuckDB result."""
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.columns
    duckdb_to_spark_types = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    for (name, dtype), expected_dtype in zip(actual_df.dtypes, expected.types):
        if not dtype.startswith(("array", "struct")):
            assert (name, dtype) == (
                name,
                duckdb_to_spark_types.get(expected_dtype, expected_dtype),
            )
    assert expected.rows, "an empty result would prove nothing"
    assert_same_rows(actual_df, expected.rows)


def collect_by_account(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each account number to a column value, or to a tuple if several columns are given."""
    rows = df.select("accountnumber", *columns).collect()
    values_by_account = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_account) == len(rows), "an account has several rows"
    return values_by_account


def key_by_account_number(expected: list) -> dict:
    """Key expected values by account number, which is the list index. ``NO_ROW`` entries are skipped."""
    return {
        str(index): value for index, value in enumerate(expected) if value is not NO_ROW
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def as_if_huge(spark: SparkSession):
    """Simulate large tables by disabling automatic broadcast joins and setting the skew threshold to 12 rows per task."""
    return configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_SETTING: "12"},
    )


@contextmanager
def stopped_at_publish(attempt: int, just_after: bool = False):
    """Inject and expect a job failure once the data is written, just before or after the n-th manifest write."""
    call_counter = count(1)
    original_create_text = Folder.create_text

    def create_text_with_failure(folder, name, text):
        should_fail = next(call_counter) == attempt
        if just_after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with patch.object(Folder, "create_text", create_text_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stages_run(spark: SparkSession):
    """Yield a list that is populated on exit with the metrics Spark has retained for each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    stage_metrics.extend(
        map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids)
    )


def corrupt_files(files: list[Path]) -> None:
    """Overwrite files with invalid data so that a job fails if it reads any of them."""
    assert files
    for file in files:
        file.write_bytes(b"x" * file.stat().st_size)
