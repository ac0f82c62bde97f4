"""Helpers for running vectorised kernels over a partition's texts in size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.util import find_spec
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

import tierwright
from tierwright.llm.arrays import pack, unpack
from tierwright.llm.corpus import text_or_empty
from tierwright.scratch import new_scratch_path
from tierwright.sources.files import Folder

# Bytes of text processed at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

# Takes one text array per input column and returns one result per row.
Kernel = Callable[..., pa.Array]

# A space followed by a character that cannot be whitespace. The excluded lead bytes can start non-ASCII whitespace.
_WORD_BOUNDARY = regex.compile(rb" [^\x00-\x20\xC2\xE1-\xE3]")
_sessions_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers unless it is already installed there."""
    if spark.sparkContext not in _sessions_with_package and not _workers_can_import(
        spark, tierwright.__name__
    ):
        _ship_modules(spark, Path(tierwright.__file__).parent)
    _sessions_with_package.add(spark.sparkContext)


def _workers_can_import(spark: SparkSession, module_name: str) -> bool:
    def check_importable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = find_spec(module_name)
        return (
            pa.record_batch({"found": [bool(spec and spec.origin)]}) for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    )


def _ship_modules(spark: SparkSession, package_dir: Path) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.create_file("tierwright-modules.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/tierwright-modules.zip")


def iter_batch_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices with at most SLICE_BYTES of text in total. An oversized row gets its own slice."""
    offsets = sum(unpack(texts)[1] for texts in columns)
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sum_over_chunks(
    texts: pa.Array, metric_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Compute a per-text metric that is additive over words. Long texts are split into chunks at word boundaries."""
    data, offsets = unpack(texts)
    split_offsets = [
        boundary.start()
        for row in np.flatnonzero(np.diff(offsets) > SLICE_BYTES)
        for pos in range(offsets[row] + SLICE_BYTES, offsets[row + 1], SLICE_BYTES)
        if (
            boundary := _WORD_BOUNDARY.search(
                data.data, pos, min(pos + SLICE_BYTES, int(offsets[row + 1]))
            )
        )
    ]
    chunks = pack(
        data, np.sort(np.concatenate([offsets, np.array(split_offsets, np.int64)]))
    )
    chunk_metrics = np.concatenate(
        [metric_fn(chunks[row_slice]) for row_slice in iter_batch_slices(chunks)]
    )
    return np.add.reduceat(
        chunk_metrics,
        np.arange(len(texts)) + np.searchsorted(split_offsets, offsets[:-1]),
    )


def valid_text(column: str = "text") -> Column:
    """Sanitise text for Python workers, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def map_texts(
    spark: SparkSession,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    columns: Sequence[str] = ("text",),
) -> Column:
    """Apply a kernel to text columns as an Arrow UDF. Each task creates one kernel and calls it on every slice."""
    ship_package(spark)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            # Spark passes a single input column as an array and multiple columns as a tuple.
            inputs = batch if len(columns) > 1 else [batch]
            for row_slice in iter_batch_slices(*inputs):
                yield kernel(*(texts[row_slice] for texts in inputs))

    # Mark the UDF as nondeterministic so Spark does not evaluate it once for a filter and again for the output.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(
        *map(valid_text, columns)
    )
