"""Intermediate tables in the shared folder, which let a long job survive lost executors without hoarding disk."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from tierwright.scratch import new_scratch_path

Step = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that `staged` has made within the innermost `leaving_only_result` step.
_staged_tables: ContextVar[list[str]] = ContextVar("made")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, into a new table, and continue from that table.

    The executors then drop the shuffle files that led to it. Nothing reads those again, and they would otherwise
    pile up from step to step.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    before = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, before)
    _staged_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def leaving_only_result(step: Step) -> Step:
    """Stage what a step returns, and then remove the tables that the step itself staged on the way."""

    @wraps(step)
    def tidy_step(*arguments, **options) -> DataFrame:
        scope = _staged_tables.set(folders := [])
        try:
            rows = step(*arguments, **options)
        finally:
            _staged_tables.reset(scope)
        result = materialize(rows, step.__name__.strip("_"))
        spark = rows.sparkSession
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), folders):
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)
        return result

    return tidy_step
