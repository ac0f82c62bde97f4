"""Read and write CSV extracts that round-trip every value losslessly.

Null is ``\\N`` and the empty string is ``""``; whitespace is never trimmed. Characters that would break a line
or be dropped by a CSV parser are percent-encoded, so each row is one line and large files stay splittable.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": r"\N",
}
# The percent sign is encoded first and decoded last, to preserve text that looks like an escape sequence.
_ESCAPES = [
    ("%", "%25"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\0", "%00"),
    ("\\", "%5C"),
    ('"', "%22"),
]


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        field.name: F.col(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    for old, new in replacements:
        string_cols = {
            name: replace(col, lit(old), lit(new)) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def write_extracts(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a directory that must not already exist."""
    escaped_df = _replace_in_string_columns(df, _ESCAPES)
    escaped_df.select(
        *(F.col(name).cast("string") for name in df.columns)
    ).write.options(**_CSV_OPTIONS).csv(path)


def read_extracts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV extracts with an explicit schema. A mismatched header or malformed record fails the job."""
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )
    return _replace_in_string_columns(
        df, [(escape, character) for character, escape in reversed(_ESCAPES)]
    )
