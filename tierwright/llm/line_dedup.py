"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Near duplicates are found with a deletion-neighbourhood join. A variant of a line has `max_edits` gap markers, each
either replacing a character or inserted without deleting one, and their positions are part of the variant. Two lines
are within the edit distance threshold if and only if they share a variant. All lines with the same variant are
therefore near duplicates of each other, so comparing each with the earliest is sufficient and no group needs an
all-pairs comparison. The same join is then repeated at the word level.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import or_
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tierwright.llm.arrays import RollingHash, to_code_points
from tierwright.llm.batches import ship_package, valid_text
from tierwright.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    fingerprint,
    let,
    origin,
    with_origin,
)
from tierwright.llm.sieve import (
    bloom_semi_join,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from tierwright.llm.staging import leaving_only_result, materialize

# The sequence that edit distance is measured on: a line's characters or its words.
Units = str | list[bytes]
# Maps a 1-based start position and a length to that slice of a line's units.
Span = Callable[[Column, Column], Column]

# Represents a gap in a variant's hash. Outside the Unicode range, so it cannot collide with a character.
_GAP_SENTINEL = np.uint64(0x110001)
# Approximate number of variants per Arrow batch. Emitting one batch per line would cost more than hashing the line.
_VARIANT_BATCH_SIZE = 1 << 16
_TRIM_CHARS = " \t\r"
_LINE_KEY = ["unnamed", "id", "text_hash", "line_number"]


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    max_word_edits: int = 1,
    min_words: int = 8,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and the `removed` line numbers for each row.

    A line is removed if any earlier line, even a removed one, is identical to it or is within `max_edits` character
    edits or `max_word_edits` word edits (insertions, deletions or substitutions). Words are split on ASCII whitespace.
    Unrelated short lines are often that close, so character edits apply only between lines of at least `min_chars`
    characters, and word edits only between lines of at least `min_words` words. Spaces, tabs and carriage returns are
    trimmed before comparison, and blank lines are always kept. Lines are ordered by document (see `corpus.origin`,
    which also covers null and duplicate ids) and then by 0-based line number.

    Rows with the same id and text count as one document and get the same result. A null text stays null and has no
    lines; an empty text has one blank line. Lines are never truncated. A near-duplicate candidate of `n` characters
    generates about ``(2n) ** max_edits`` join keys, and the word-level cost scales the same way.
    """
    rewritten = _rewrite_documents(
        docs.select("doc_id", "text"), max_edits, min_chars, max_word_edits, min_words
    )
    n_newlines = octet_length("row.text") - octet_length(replace("row.text", lit("\n")))
    n_lines = coalesce(n_newlines + 1, lit(0)).cast("long")
    return rewritten.select("row.doc_id", "text", n_lines.alias("n_lines"), "removed")


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    max_word_edits: int = 1,
    min_words: int = 8,
) -> DataFrame:
    """Deduplicate each row's text as in `dedup_lines`, dropping rows that lose all of their non-blank lines."""
    rewritten = _rewrite_documents(
        docs, max_edits, min_chars, max_word_edits, min_words
    )
    retained_docs = rewritten.filter(
        (size("removed") == 0) | col("text").rlike(f"[^{_TRIM_CHARS}\n]")
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(
    docs: DataFrame, max_edits: int, min_chars: int, max_word_edits: int, min_words: int
) -> DataFrame:
    duplicates = _repeated_lines(docs, max_edits, min_chars, max_word_edits, min_words)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "line_numbers"
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    text = when(isnull("line_numbers"), col("row.text")).otherwise(
        let(split("row.text", "\n"), rebuild_text)
    )
    removed = coalesce("line_numbers", array().cast("array<int>"))
    return (
        with_origin(docs)
        .join(duplicates, "origin", "left")
        .select("row", text.alias("text"), removed.alias("removed"))
    )


@leaving_only_result
def _repeated_lines(
    docs: DataFrame, max_edits: int, min_chars: int, max_word_edits: int, min_words: int
) -> DataFrame:
    """Find the line numbers to remove from each document. Line text is shuffled only for near-duplicate candidates."""
    # Compute the origin before splitting; in a single projection, the full text would be rehashed for every line.
    texts = docs.select(origin(), "text").select("origin.*", "text")
    tokenized = _with_length_and_words(_explode_lines(texts).filter(col("line") != ""))
    n_chars = col("n_chars")
    n_words = size("words")
    char_keys = when(
        n_chars >= min_chars, _segment_keys(col("line").substr, n_chars, max_edits)
    )
    word_keys = when(
        n_words >= min_words,
        _segment_keys(partial(F.slice, "words"), n_words, max_word_edits),
    )
    segments = (
        concat(char_keys.otherwise(array()), word_keys.otherwise(array()))
        if max_word_edits
        else char_keys
    )
    lines = materialize(
        tokenized.select(
            *_LINE_KEY, fingerprint("line").alias("content"), segments.alias("segments")
        ),
        "line-hashes",
    )
    line_stats = lines.groupBy("content").agg(
        F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("copies")
    )
    duplicate_groups = materialize(line_stats.filter(col("copies") > 1), "copied-lines")
    is_copy = coalesce(struct(*_LINE_KEY) > col("first"), lit(False))
    bloom_hits, unique_lines = split_by_bloom_filter(
        lines, duplicate_groups, ["content"]
    )
    flagged = bloom_hits.join(duplicate_groups, "content", "left").select(
        *_LINE_KEY, "segments", is_copy.alias("is_copy")
    )
    flagged = materialize(flagged, "marked-lines")
    duplicates = flagged.filter("is_copy").select(*_LINE_KEY)
    if not max_edits and not max_word_edits:
        return _group_lines_by_document(duplicates)
    distinct_lines = unique_lines.drop("content").unionByName(
        flagged.filter("NOT is_copy").drop("is_copy")
    )
    candidates = _with_length_and_words(_find_candidate_lines(texts, distinct_lines))
    if max_edits:
        filtered = _filter_character_candidates(
            candidates, char_keys, max_edits
        ).select(*_LINE_KEY, "line")
        duplicates = duplicates.unionByName(
            _find_near_duplicate_lines(filtered, max_edits, str, _with_earliest_bounded)
        )
    if max_word_edits:
        filtered = candidates.filter(n_words >= min_words).select(*_LINE_KEY, "line")
        duplicates = duplicates.unionByName(
            _find_near_duplicate_lines(
                filtered, max_word_edits, _split_words, _with_earliest_skewed
            )
        )
    return _group_lines_by_document(duplicates)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per trimmed `line`, identified by its line key."""
    lines = transform(
        split(valid_text(), "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    return texts.select(*_LINE_KEY[:-1], posexplode(lines).alias("line_number", "line"))


def _with_length_and_words(lines: DataFrame) -> DataFrame:
    """Add `n_chars` and `words`. Most lines use only single spaces, where a plain split is far cheaper than a regex."""
    line = col("line")
    needs_regex = reduce(or_, map(line.contains, ["  ", *"\t\v\f\r"]))
    words = when(
        needs_regex, regexp_extract_all(line, lit(NON_WHITESPACE_PATTERN), 0)
    ).otherwise(split(line, " "))
    return lines.withColumns({"n_chars": length(line), "words": words})


def _group_lines_by_document(line_keys: DataFrame) -> DataFrame:
    document_key = struct(*_LINE_KEY[:-1]).alias("origin")
    return line_keys.groupBy(document_key).agg(
        array_sort(collect_set("line_number")).alias("line_numbers")
    )


def _segment_keys(slice_fn: Span, n_units: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within `max_edits` edits share at least one.

    Split the shorter line into ``max_edits + 1`` segments. At least one is unedited and has no more edits on either
    side than there are segments on that side, so it appears in the longer line at nearly the same offset.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = greatest(n_units - length_diff, lit(0)).cast("long")
        bounds = [
            floor(shorter_length * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        ]
        for n_before in range(max_edits + 1):
            n_after = max_edits - n_before
            for shift in range(
                max(-n_before, length_diff - n_after),
                min(n_before, length_diff + n_after) + 1,
            ):
                segment = slice_fn(
                    greatest(bounds[n_before] + shift + 1, lit(1)),
                    bounds[n_before + 1] - bounds[n_before],
                )
                keys.append(xxhash64(shorter_length, lit(n_before), segment))
    return array(*keys)


def _find_lines_sharing_segments(segments: DataFrame) -> DataFrame:
    shared_segments = materialize(
        segments.groupBy("segment").count().filter(col("count") > 1), "shared-segments"
    )
    return bloom_semi_join(segments, shared_segments, ["segment"]).select(*_LINE_KEY)


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the key and text of lines that share a segment with another line. Only these can be near duplicates."""
    segments = distinct_lines.select(*_LINE_KEY, explode("segments").alias("segment"))
    candidate_keys = materialize(
        _find_lines_sharing_segments(segments).distinct(), "suspect-places"
    )
    # Split texts into lines before the join to avoid shuffling an entire document for a single line.
    lines = _explode_lines(apply_bloom_filter(texts, candidate_keys, ["id"]))
    return materialize(
        bloom_semi_join(lines, candidate_keys, _LINE_KEY).distinct(), "suspect-lines"
    )


def _filter_character_candidates(
    candidates: DataFrame, segment_keys: Column, max_edits: int
) -> DataFrame:
    """Prune most candidates that differ by whole words, to avoid generating character variants that cannot match.

    Characters are assigned to ``2 * max_edits + 1`` buckets. An edit affects at most two buckets, so lines within
    `max_edits` edits share a segment and also have the same code point sum in at least one bucket.
    """
    ship_package(candidates.sparkSession)
    n_buckets = 2 * max_edits + 1

    @arrow_udf("array<long>")
    def sum_by_bucket(lines: pa.Array) -> pa.Array:
        code_points = (to_code_points(line.as_py()).astype(np.int64) for line in lines)
        sums = [
            np.bincount(codes % n_buckets, codes, n_buckets).astype(np.int64)
            for codes in code_points
        ]
        return pa.array(sums, pa.list_(pa.int64()))

    line_sums = materialize(
        candidates.select(
            *_LINE_KEY, segment_keys.alias("keys"), sum_by_bucket("line").alias("sums")
        ),
        "line-sums",
    )
    exploded = line_sums.withColumn("key", explode("keys")).select(
        *_LINE_KEY, "key", posexplode("sums").alias("at", "sum")
    )
    segments = exploded.select(
        *_LINE_KEY, xxhash64("key", "at", "sum").alias("segment")
    )
    return candidates.join(
        materialize(_find_lines_sharing_segments(segments), "character-suspects"),
        _LINE_KEY,
        "left_semi",
    )


def _split_words(line: str) -> list[bytes]:
    """Split a line into the words matched by NON_WHITESPACE_PATTERN. Unlike str, bytes split only on ASCII whitespace."""
    return line.encode().split()


def _find_near_duplicate_lines(
    candidates: DataFrame,
    max_edits: int,
    tokenize: Callable[[str], Units],
    with_earliest: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair each line with the earliest line for each of its variants, then verify the pairs by edit distance."""
    ship_package(candidates.sparkSession)

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_keys = batch.select(_LINE_KEY)
            for row_indices, hashes in _iter_variant_batches(
                (tokenize(line.as_py()) for line in batch["line"]), max_edits
            ):
                yield line_keys.take(row_indices).append_column(
                    "variant", pa.array(hashes)
                )

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        tokenized_pairs = (
            (tokenize(left.as_py()), tokenize(right.as_py()))
            for left, right in zip(lines, earlier_lines)
        )
        return pa.array(
            [
                is_within_edit_distance(left, right, max_edits)
                for left, right in tokenized_pairs
            ]
        )

    repartitioned = candidates.repartition(
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *_LINE_KEY,
    )
    variants = repartitioned.mapInArrow(
        emit_variants,
        StructType([*candidates.select(*_LINE_KEY).schema]).add("variant", "long"),
    )
    pairs = with_earliest(variants).filter(struct(*_LINE_KEY) > col("earlier"))
    pairs = materialize(pairs.drop("variant").distinct(), "line-pairs")
    earlier = candidates.select(
        struct(*_LINE_KEY).alias("earlier"), col("line").alias("earlier_line")
    )
    return (
        pairs.join(candidates, _LINE_KEY)
        .join(earlier, "earlier")
        .filter(is_near_duplicate("line", "earlier_line"))
        .select(*_LINE_KEY)
    )


def _with_earliest_bounded(variants: DataFrame) -> DataFrame:
    """Add the earliest line key for each character variant using a window.

    Lines that share a variant differ only at its gaps, so the alphabet size bounds each window partition.
    """
    return variants.withColumn(
        "earlier", F.min(struct(*_LINE_KEY)).over(Window.partitionBy("variant"))
    )


def _with_earliest_skewed(variants: DataFrame) -> DataFrame:
    """Add the earliest line key for each shared word variant using an aggregation and a join.

    Any number of lines can share a word variant (e.g. templated text), and a window would send them all to one task.
    """
    variants = materialize(variants, "word-variants")
    shared_variants = materialize(
        variants.groupBy("variant").count().filter(col("count") > 1), "shared-variants"
    )
    matched = materialize(
        bloom_semi_join(variants, shared_variants, ["variant"]), "matched-variants"
    )
    earliest_lines = matched.groupBy("variant").agg(
        F.min(struct(*_LINE_KEY)).alias("earlier")
    )
    return matched.join(materialize(earliest_lines, "first-lines"), "variant")


def _iter_variant_batches(
    lines: Iterator[Units], n_gaps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, variant hashes) covering all variants of the input lines."""
    row_indices, hashes, batch_size = [], [], 0
    for row_idx, line in enumerate(lines):
        for chunk in iter_variant_hashes(line, n_gaps):
            row_indices.append(np.full(len(chunk), row_idx))
            hashes.append(chunk)
            batch_size += len(chunk)
            if batch_size >= _VARIANT_BATCH_SIZE:
                yield np.concatenate(row_indices), np.concatenate(hashes)
                row_indices, hashes, batch_size = [], [], 0
    if batch_size:
        yield np.concatenate(row_indices), np.concatenate(hashes)


def is_within_edit_distance(left: Units, right: Units, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`. Spark's `levenshtein` is quadratic on long lines."""
    if not max_edits or left == right:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def iter_variant_hashes(line: Units, n_gaps: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants with `n_gaps` gaps. Each hash takes constant time regardless of line length."""
    values = (
        to_code_points(line)
        if isinstance(line, str)
        else np.fromiter(map(xxh64_intdigest, line), np.uint64)
    )
    hasher = RollingHash(values, spare_powers=n_gaps)
    end = len(line)

    def extend_prefix(
        prefix_hash: np.ndarray, write_pos: int, read_pos: int, gaps_left: int
    ) -> Iterator[np.ndarray]:
        for n_deleted in (0, 1):
            edit_pos = np.arange(read_pos, end + 1 - n_deleted)
            gap_pos = write_pos + edit_pos - read_pos
            hashes = (
                prefix_hash
                + hasher.of(read_pos, edit_pos) * hasher.powers[write_pos]
                + _GAP_SENTINEL * hasher.powers[gap_pos]
            )
            if gaps_left == 1:
                yield (
                    hashes
                    + hasher.of(edit_pos + n_deleted, end) * hasher.powers[gap_pos + 1]
                ).view(np.int64)
                continue
            for i in range(len(edit_pos)):
                yield from extend_prefix(
                    hashes[i : i + 1],
                    gap_pos[i] + 1,
                    edit_pos[i] + n_deleted,
                    gaps_left - 1,
                )

    return extend_prefix(np.zeros(1, np.uint64), 0, 0, n_gaps)
