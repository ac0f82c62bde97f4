"""Pseudonymize PII with realistic, keyed surrogate values, using only DataFrame operations.

The text stays natural enough to train on. Each entity maps to one surrogate across the corpus, regardless of how its
mentions are formatted, and distinct entities map to distinct surrogates.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tierwright.llm import personal_data, surrogate_values
from tierwright.llm.staging import leaving_only_result, materialize

_ENTITY_KEY = ["kind", "value"]
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"
# Boundaries of the attempt batches. Nearly every entity is assigned a surrogate on its first attempt.
_ATTEMPT_BATCHES = [0, 1, 5, *range(21, 500, 16)]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text` and its `entities` (`start`, `end`, `kind`) for each row.

    Spans are zero-based, end-exclusive character offsets into the new text. Numbers keep their format and valid check
    digits, given names their gender and script, and surnames their script and gendered ending. If a text contains a
    full name, each of its words is also replaced elsewhere in that text. Except for given names, which are swapped
    with each other, no surrogate equals a real value found in the corpus.

    Null, empty and clean texts pass through unchanged, without a shuffle. Texts are never truncated, and duplicate
    rows and null ids are preserved. Staged tables contain the original values and query plans contain material
    derived from the key, so secure the shared folder and event logs to the same standard as the corpus.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = docs.select("doc_id", "text")
    may_contain_pii = personal_data.may_contain_personal_data(col("text"))
    flagged_docs = _extract_mentions(texts.filter(may_contain_pii))
    mentions = flagged_docs.select(
        "row_id", posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("row_id", "place", "mention.*")
    surrogates = assign_surrogates(mentions.filter(col("kind").isNotNull()), key)
    segments = zip_with(
        "gaps",
        coalesce("replacements", array()),
        lambda gap, new: concat_ws("", gap, new),
    )
    empty_entities = array().cast(_SPANS_SCHEMA)
    pseudonymized = flagged_docs.join(
        _build_replacements(mentions, surrogates), "row_id", "left"
    ).select(
        "doc_id",
        array_join(segments, "").alias("text"),
        coalesce("entities", empty_entities).alias("entities"),
    )
    return pseudonymized.unionByName(
        texts.filter(~may_contain_pii).withColumn("entities", empty_entities)
    )


@leaving_only_result
def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    Each entity selects its first candidate that is neither a real value nor already assigned. On a collision, the
    entity with the smallest value gets the surrogate and the others retry with the next batch of attempts.
    """
    pending = materialize(entities.select(*_ENTITY_KEY).distinct(), "entities")
    reserved = pending.filter(col("kind") != "given_name").toDF("kind", "surrogate")
    candidate = surrogate_values.generate_surrogate(
        col("kind"), col("value"), col("attempt"), key
    )
    assigned = []
    for start, end in pairwise(_ATTEMPT_BATCHES):
        attempts = pending.withColumn(
            "attempt", explode(sequence(lit(start), lit(end - 1)))
        )
        candidates = materialize(
            attempts.withColumn("surrogate", candidate), "proposals"
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        selected = available.groupBy(*_ENTITY_KEY).agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        assigned.append(
            materialize(
                selected.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                ),
                "surrogates",
            )
        )
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(assigned[-1].drop("value"))
    raise RuntimeError(
        "there are more entities of one kind than values that could stand in for them"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Split each text into `mentions` and the `gaps` around them, materialized so that `row_id` is stable."""
    text, names = col("text"), col("names")
    with_names = texts.withColumn("names", personal_data.extract_name_words(text))
    parts = with_names.withColumn(
        "parts", personal_data.split_at_candidates(text, names)
    ).select("doc_id", names, "parts.*")
    mentions = transform(
        "candidates",
        lambda x, i: personal_data.classify_candidate(x, names).withField(
            "gap_chars", length(col("gaps")[i])
        ),
    )
    classified = parts.select("doc_id", "gaps", mentions.alias("mentions"))
    return materialize(
        classified.withColumn("row_id", monotonically_increasing_id()), "mentions"
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Return each text's replacement strings in mention order, and the surrogates' spans in the new text."""
    formatted = surrogate_values.apply_original_format(
        col("written"), col("kind"), col("surrogate")
    )
    replacement = when(col("kind").isNull(), col("written")).otherwise(formatted)
    running_window = Window.partitionBy("row_id").orderBy("place")
    end_offset = F.sum(col("gap_chars") + length("lead") + length("new")).over(
        running_window
    )
    span = struct((col("end") - length("new")).alias("start"), "end", "kind")
    return (
        mentions.join(surrogates, _ENTITY_KEY, "left")
        .withColumn("new", replacement)
        .withColumn("end", end_offset)
        .groupBy("row_id")
        .agg(
            sort_array(
                collect_list(struct("place", concat("lead", "new").alias("piece")))
            ).alias("pieces"),
            sort_array(collect_list(when(col("kind").isNotNull(), span))).alias(
                "entities"
            ),
        )
        .select("row_id", col("pieces.piece").alias("replacements"), "entities")
    )
