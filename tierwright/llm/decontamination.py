"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are both normalised to lowercase words separated by single spaces. Each sliding window
(word n-gram) of an item is a pattern, and a single pass over a document finds all matches for any number of patterns.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from math import ceil

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tierwright.llm.batches import Kernel, map_texts
from tierwright.llm.corpus import WORD_PATTERN, origin, extract_words
from tierwright.llm.staging import materialize

_WORD_IN_ANY_CASE = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALISATION_TABLE = bytes(
    byte if regex.match(WORD_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes(range(256)).lower()
)
_PASSAGE_FIELDS = ("first_word", "end_word", "start", "end")
_PASSAGES_SCHEMA = (
    f"array<struct<{', '.join(f'{field}: long' for field in _PASSAGE_FIELDS)}>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: long, item_ids: array<string>, passages: {_PASSAGES_SCHEMA}>"
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(pa.struct(dict.fromkeys(_PASSAGE_FIELDS, pa.int64()))),
    }
)


def benchmark_windows(
    benchmark: DataFrame, text_columns: Sequence[str] = ("text",), words: int = 10
) -> DataFrame:
    """Return distinct `item_id` (as a string) and `window` pairs from benchmark texts, such as questions and answers.

    A text shorter than the window size yields a single window. Null texts and texts without words yield none.
    """
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    items = texts.select("item_id", extract_words().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, words), " ")
    )
    return items.select("item_id", explode(windows).alias("window")).distinct()


def find_contamination(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int = 3_000_000
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), sorted `item_ids` and `passages` for each row.

    A passage is a maximal span of matched words, reported as both a word range and a character range in the
    original text. Ranges are zero-based and end-exclusive. Null and empty texts have no words, and an empty benchmark
    matches nothing. Items with a null ID still match but are omitted from `item_ids`. Texts are never truncated,
    and duplicate rows and null `doc_id` values are preserved.

    A single automaton is used if the windows total at most `automaton_bytes` of text. Otherwise they are sharded
    across several automata, each requiring one pass over the corpus. Sharding does not affect the result.
    """
    n_hit = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, passage: acc + passage.end_word - passage.first_word,
    )
    findings = _scan_documents(docs, col("doc_id"), windows, automaton_bytes)
    return findings.select(
        col("row").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "passages",
    )


def drop_contaminated(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int = 3_000_000
) -> DataFrame:
    """Return only the rows in which `find_contamination` finds no matches."""
    return (
        _scan_documents(docs, struct("*"), windows, automaton_bytes)
        .filter(size("passages") == 0)
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, passthrough_col: Column, windows: DataFrame, automaton_bytes: int
) -> DataFrame:
    spark, windows = docs.sparkSession, materialize(windows, "benchmark-windows")
    total_bytes = windows.select(
        F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    ).first()[0]
    n_shards = ceil((total_bytes or 1) / automaton_bytes)
    shard_id = pmod(xxhash64("window", "item_id"), lit(n_shards))
    shards = (
        spark.sparkContext.broadcast(windows.filter(shard_id == i).toArrow())
        for i in range(n_shards)
    )

    findings = docs.select(
        passthrough_col.alias("row"),
        origin(),
        _scan(spark, next(shards)).alias("found"),
    )
    findings = findings.select("row", "origin", "found.*")
    if n_shards == 1:
        return findings
    other_shard_hits = (
        reduce(DataFrame.unionByName, [_stage_hits(docs, shard) for shard in shards])
        .groupBy("origin")
        .agg(
            *(
                flatten(collect_set(name)).alias(f"more_{name}")
                for name in ("item_ids", "passages")
            )
        )
    )
    return findings.join(other_shard_hits, "origin", "left").withColumns(
        {
            "item_ids": coalesce(
                array_sort(array_union("item_ids", "more_item_ids")), "item_ids"
            ),
            "passages": coalesce(
                _merge_passages(concat("passages", "more_passages")), "passages"
            ),
        }
    )


def _stage_hits(docs: DataFrame, windows: Broadcast) -> DataFrame:
    findings = docs.select(
        origin(), _scan(docs.sparkSession, windows).alias("found")
    ).select("origin", "found.*")
    hits = materialize(findings.filter(size("passages") > 0), "benchmark-hits")
    windows.destroy()
    return hits


def _merge_passages(passages: Column) -> Column:
    """Merge overlapping or adjacent passages."""

    def merge_next(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = passage.withField("first_word", last.first_word).withField(
            "start", last.start
        )
        return (
            when(
                last.isNull() | (passage.first_word > last.end_word),
                array_append(acc, passage),
            )
            .when(
                passage.end_word > last.end_word,
                array_append(F.slice(acc, 1, size(acc) - 1), extended),
            )
            .otherwise(acc)
        )

    return aggregate(array_sort(passages), array().cast(_PASSAGES_SCHEMA), merge_next)


def _scan(spark: SparkSession, windows: Broadcast) -> Column:
    def create_kernel() -> Kernel:
        automaton = _build_automaton(windows.value)
        return lambda texts: pa.array(
            [
                _scan_text(automaton, text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            _FINDINGS_ARROW_TYPE,
        )

    return map_texts(spark, create_kernel, _FINDINGS_SCHEMA)


def _build_automaton(windows: pa.Table) -> ahocorasick.Automaton:
    """Build the automaton. Patterns use one character per byte and are space-padded so only whole words match."""
    item_ids_by_window = defaultdict(set)
    for window, item_id in zip(
        windows["window"].to_pylist(), windows["item_id"].to_pylist()
    ):
        item_ids_by_window[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in item_ids_by_window.items():
        automaton.add_word(
            f" {window} ".encode().decode("latin-1"),
            (window.count(" ") + 1, frozenset(ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = text.translate(_BYTE_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""]).decode("latin-1")
    word_ranges = []
    item_id_sets = set()
    end_word = 0
    prev_match_end = 0
    for match_end, (window_size, ids) in (
        automaton.iter(normalised) if len(automaton) else ()
    ):
        end_word += normalised.count(" ", prev_match_end, match_end)
        first_word = end_word - window_size
        prev_match_end = match_end
        while word_ranges and word_ranges[-1][1] >= first_word:
            first_word = min(first_word, word_ranges.pop()[0])
        word_ranges.append((first_word, end_word))
        item_id_sets.add(ids)
    char_spans = (
        [word.span() for word in _WORD_IN_ANY_CASE.finditer(text.decode())]
        if word_ranges
        else []
    )
    passages = [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in word_ranges
    ]
    return len(words), sorted(frozenset().union(*item_id_sets)), passages
