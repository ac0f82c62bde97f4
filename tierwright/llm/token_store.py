"""Store a corpus as binary token ids for training, with Elias-Fano encoded document boundaries.

A store is a folder of shard files plus a Parquet `manifest` table that lists them. Each shard contains, in order:

- the concatenated token ids of its documents, as memory-mappable little-endian uint16 or uint32 values
- each document's start offset followed by the total token count, Elias-Fano encoded
- the non-null document ids relative to the first one, Elias-Fano encoded
- a footer with the section sizes

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt.
A lost executor can therefore leave orphan files, but cannot corrupt the store.
"""

import json
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil
from pathlib import Path
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tierwright.llm import elias_fano
from tierwright.llm.arrays import sizes_to_offsets, pack, unpack
from tierwright.llm.batches import ship_package, iter_batch_slices, valid_text
from tierwright.llm.token_counts import is_plain_byte_level
from tierwright.llm.vocabulary import WordwiseEncoder
from tierwright.operators.skew import estimated_bytes
from tierwright.sources.files import Folder

# Footer fields: byte sizes of the two encoded sequences, first document id, bytes per token id, magic bytes.
_FOOTER = struct.Struct("<QQqB7s")
_MAGIC = b"TWTOK01"
_MANIFEST_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_MAX_SHARDS = 1_000_000
_TOKENS_PER_BATCH = 1 << 20
# Mask of the bytes that cannot start a UTF-8 whitespace character.
_NON_WHITESPACE_BYTES = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: Path | str,
    eos_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each text, append `eos_id`, and write the token ids to a new folder in ascending `doc_id` order.

    No other tokens are added. Null and empty texts encode to just the EOS token, and texts are never truncated.
    Null ids sort first. Rows with duplicate ids are all written, in an arbitrary but deterministic order. Empty
    input produces a store with no shards. Defaults to one shard per input split of the source table.
    """
    spark = docs.sparkSession
    config_json = Path(tokenizer_path).read_text("utf-8")
    target = Folder(spark, folder)
    config_broadcast = spark.sparkContext.broadcast(config_json)
    target.create_folders("shards")
    uri = target.uri
    max_token_id = max(eos_id, *Tokenizer.from_str(config_json).get_vocab().values())
    id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    ship_package(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            entry = _write_shard(
                chain([first_batch], batches),
                uri,
                _build_encoder(config_broadcast.value),
                eos_id,
                id_dtype,
            )
            yield pa.record_batch({"shard": first_batch["shard"][:1], **entry})

    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), valid_text().alias("text"))
        .repartitionByRange(shards or _default_shard_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", spark_partition_id())
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{uri}/manifest")
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 token ids.
    """
    uri = Folder(spark, folder).uri
    ship_package(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Shard(uri, entry["file"]) as shard:
                yield from shard.batches(entry["first_token"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return (
        manifest.select("shard", "file", base_offset.alias("first_token"))
        .repartitionById(max(manifest.count(), 1), "shard")
        .mapInArrow(read_shards, "doc_id long, start long, n_tokens long, ids binary")
    )


class Shard:
    """Random-access reader for one shard file. It needs no Spark session, so data loaders can use it too."""

    def __init__(self, folder: str, name: str):
        self._file = _get_file_system(folder).open_input_file(name)
        footer_start = self._file.size() - _FOOTER.size
        bounds_size, ids_size, self._first_id, width, magic = _FOOTER.unpack(
            self._file.read_at(_FOOTER.size, footer_start)
        )
        if magic != _MAGIC:
            raise ValueError(f"{name} is not a whole token shard")
        self._id_type = np.dtype(f"<u{width}")
        self._bounds = elias_fano.EliasFano(
            self._file.read_at(bounds_size, footer_start - ids_size - bounds_size)
        )
        self._doc_ids = elias_fano.EliasFano(
            self._file.read_at(ids_size, footer_start - ids_size)
        )
        self._unnamed = len(self) - len(self._doc_ids)

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`."""
        return self._tokens(*self._bounds.values(index, index + 2))

    def places_of(self, doc_id: int) -> range:
        start, end = (
            search(self._doc_ids, doc_id - self._first_id)
            for search in (bisect_left, bisect_right)
        )
        return range(self._unnamed + start, self._unnamed + end)

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        start = 0
        while start < len(self):
            end = min(
                bisect_left(self._bounds, self._bounds[start] + _TOKENS_PER_BATCH),
                len(self),
            )
            bounds = self._bounds.values(start, end + 1).astype(np.int64)
            relative_ids = self._doc_ids.values(
                max(start - self._unnamed, 0), max(end - self._unnamed, 0)
            )
            doc_ids = [
                pa.nulls(end - start - len(relative_ids), pa.int64()),
                pa.array(relative_ids.view(np.int64) + self._first_id),
            ]
            buffers = [
                ((bounds - bounds[0]) * 4).astype(np.int32),
                self._tokens(bounds[0], bounds[-1]).astype("<u4"),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(doc_ids),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )
            start = end

    def _tokens(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(int(end - start) * width, int(start) * width),
            self._id_type,
        )


def _default_shard_count(docs: DataFrame) -> int:
    spark = docs.sparkSession
    size_bytes = estimated_bytes(docs)
    sql_conf = spark._jsparkSession.sessionState().conf()
    n_splits = ceil(size_bytes / sql_conf.filesMaxPartitionBytes())
    # Spark falls back to a very large estimate when the size is unknown.
    is_size_known = n_splits <= _MAX_SHARDS
    return max(
        n_splits if is_size_known else sql_conf.numShufflePartitions(),
        spark.sparkContext.defaultParallelism,
    )


def _get_file_system(folder: str) -> FileSystem:
    """Return an Arrow file system rooted at `folder`, a local path or an unescaped Hadoop-style URI."""
    uri = (
        quote(folder, safe=":/@")
        if urlsplit(folder).scheme
        else Path(folder).absolute().as_uri()
    )
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, fs)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encode: Encoder,
    eos_id: int,
    id_dtype: np.dtype,
) -> dict:
    """Stream rows to a new shard file and return its manifest row. Only document ids and lengths stay in memory."""
    name = f"shards/{uuid4().hex}.tokens"
    doc_id_batches = []
    sizes = []
    with _get_file_system(uri).open_output_stream(name) as file:
        for batch in batches:
            doc_id_batches.append(batch["doc_id"].drop_null().to_numpy().copy())
            for rows in iter_batch_slices(batch["text"]):
                ids, offsets = encode(batch["text"][rows])
                file.write(
                    np.insert(ids.astype(id_dtype), offsets[1:], eos_id).tobytes()
                )
                sizes.append(np.diff(offsets) + 1)
        bounds = sizes_to_offsets(np.concatenate(sizes))
        doc_ids = np.concatenate(doc_id_batches)
        first_id, last_id = (
            (int(doc_ids[0]), int(doc_ids[-1])) if len(doc_ids) else (None, None)
        )
        sections = elias_fano.encode(bounds), elias_fano.encode(
            (doc_ids - (first_id or 0)).view(np.uint64)
        )
        file.write(
            b"".join(sections)
            + _FOOTER.pack(
                *map(len, sections), first_id or 0, id_dtype.itemsize, _MAGIC
            )
        )
    stats = {
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": len(bounds) - 1,
        "n_tokens": bounds[-1],
    }
    return {"file": [name]} | {
        column: pa.array([value], pa.int64()) for column, value in stats.items()
    }


def _build_encoder(config_json: str) -> Encoder:
    """Build a cached word-level encoder if it yields identical token ids, otherwise a whole-text encoder."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    return (
        _build_wordwise_encoder(tokenizer)
        if is_plain_byte_level(json.loads(config_json))
        else encode_texts
    )


def _build_wordwise_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that splits after a run of letters or before a word's leading space.

    These splits are safe because the pre-tokenizer pattern never looks across either boundary.
    """
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    id_to_token = {
        token_id: token for token, token_id in tokenizer.get_vocab().items()
    } | added_tokens
    token_sizes = np.array(
        [len(id_to_token.get(token_id, "")) for token_id in range(max(id_to_token) + 1)]
    )
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_word_end = np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80))
    for token in added_tokens.values():
        is_word_end[list(token[:-1]), list(token[1:])] = False

    def can_split(data: np.ndarray) -> np.ndarray:
        is_boundary = is_word_end[data[:-1], data[1:]]
        is_boundary[:-1] |= (data[1:-1] == ord(" ")) & _NON_WHITESPACE_BYTES[data[2:]]
        return is_boundary

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and each word's offset.

        A word with a leading space can safely be appended to any other, and `tokenizers` is faster on a few long strings.
        """
        data, offsets = unpack(pa.array([*words, b" "], pa.large_binary()))
        starts, ends = offsets[:-2], offsets[1:-1]
        can_append = (
            (data[starts] == ord(" "))
            & _NON_WHITESPACE_BYTES[data[starts + 1]]
            & (ends - starts > 1)
            & (starts > 0)
        )
        strings = (
            pack(data, np.append(starts[~can_append], ends[-1]))
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.array(
            tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        )
        return ids, np.searchsorted(sizes_to_offsets(token_sizes[ids]), offsets[:-1])

    return WordwiseEncoder(can_split, encode_words)
