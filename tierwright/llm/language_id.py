"""Language identification using whole-word features, with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its longest in-vocabulary n-grams. The prediction is the language with the highest total score.
"""

from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierwright.llm.arrays import (
    MISSING,
    IntHashMap,
    RollingHash,
    to_code_points,
    sizes_to_offsets,
    sum_segments,
    splitmix64,
    spread,
)
from tierwright.llm.batches import map_texts, sum_over_chunks
from tierwright.llm.staging import materialize
from tierwright.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Longer runs of letters, as in scripts written without spaces, are split into multiple words.
_MAX_WORD_LETTERS = 64
# The `order` value for whole-word features. For n-grams, `order` is the n-gram length.
_WORD_FEATURE_ORDER = 0
# Smoothing: a feature unseen in a language is treated as this many times rarer than any observed feature.
_UNSEEN_FEATURE_FACTOR = 10
# Largest k for which Spark applies a top-k limit within each partition before the shuffle.
_MAX_TOP_K = 1000


@dataclass(frozen=True)
class LanguageModel:
    """`gains` has columns `order`, `feature`, `lang` and `gain` (log frequency minus the unseen-feature baseline)."""

    languages: list[str]
    gains: pa.Table


def train(
    labelled_df: DataFrame,
    examples_per_language: int = 2000,
    max_entries: int = 600_000,
    max_order: int = 4,
) -> LanguageModel:
    """Train a model on `text` and `lang`, dropping duplicates and rows with a null in either column.

    Training uses at most `examples_per_language` full texts per language, sampled by hash. The model holds at most
    `max_entries` entries, with an equal quota for the most frequent features of each language and order.
    """
    examples_df = (
        labelled_df.select("lang", "text").dropna().withColumn("draw", xxhash64("text"))
    )
    num_strata = ceil(examples_per_language / _MAX_TOP_K)
    hashes_df = examples_df.select(
        "lang", "draw", pmod("draw", lit(num_strata)).alias("stratum")
    ).distinct()
    sample_keys_df = materialize(
        top_per_group(
            hashes_df,
            ["lang", "stratum"],
            ["draw"],
            examples_per_language // num_strata,
        ),
        "examples",
    )
    languages = sorted(
        row.lang
        for row in sample_keys_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    sample_df = examples_df.join(
        broadcast(sample_keys_df), ["lang", "draw"], "left_semi"
    ).distinct()
    counts_df = materialize(_count_features(sample_df, max_order), "language-features")
    gains = _compute_gains(
        counts_df, max_entries // (max(len(languages), 1) * (max_order + 1))
    ).toArrow()
    return LanguageModel(languages, gains)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on that row's full text.

    The score is the predicted language's normalized per-word likelihood, so it is lower for mixed-language texts.
    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties
    (e.g. for an unseen script) are broken alphabetically. Duplicate rows and null ids are preserved.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all model languages) with a score above `min_score`."""
    predictions_df = docs.select(
        struct("*").alias("row"),
        _predict_language(docs.sparkSession, model).alias("found"),
    )
    is_target_language = col("found.lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions_df.filter(
        is_target_language & (col("found.score") > min_score)
    ).select("row.*")


def _count_features(sample_df: DataFrame, max_order: int) -> DataFrame:
    """Count space-padded words and their character n-grams per language."""
    tokens = regexp_extract_all(
        lower("text"), lit(rf"[\p{{L}}\p{{M}}]{{1,{_MAX_WORD_LETTERS}}}"), 0
    )
    word_counts_df = (
        sample_df.select("lang", explode(tokens).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    padded = concat(lit(" "), "word", lit(" "))
    feature_length = when(
        col("order") == _WORD_FEATURE_ORDER, length(padded)
    ).otherwise(col("order"))
    return (
        word_counts_df.withColumn(
            "order", explode(sequence(lit(_WORD_FEATURE_ORDER), lit(max_order)))
        )
        .filter(feature_length <= length(padded))
        .withColumn(
            "start", explode(sequence(lit(1), length(padded) - feature_length + 1))
        )
        .groupBy(
            "lang",
            "order",
            padded.substr(col("start"), feature_length).alias("feature"),
        )
        .agg(F.sum("count").alias("count"))
        .filter(col("feature") != " ")
    )


def _compute_gains(counts_df: DataFrame, max_features: int) -> DataFrame:
    """Compute gains for the most frequent features, keeping at most `max_features` per language and order.

    Tied features that would exceed the limit are all dropped. Only the count histogram is sorted, not the features.
    """
    lang_order_window = Window.partitionBy("lang", "order")
    histogram_df = (
        counts_df.groupBy("lang", "order", "count")
        .agg(count("*").alias("features"))
        .withColumn(
            "reach", F.sum("features").over(lang_order_window.orderBy(desc("count")))
        )
        .withColumn(
            "total", F.sum(col("features") * col("count")).over(lang_order_window)
        )
        .withColumn(
            "absence",
            1
            / (
                F.max("total").over(Window.partitionBy("order"))
                * _UNSEEN_FEATURE_FACTOR
            ),
        )
        .filter(col("reach") <= max_features)
    )
    gain = log(col("count") / col("total") / col("absence"))
    top_features_df = counts_df.join(
        broadcast(histogram_df), ["lang", "order", "count"]
    )
    return top_features_df.select(
        "order", "feature", "lang", gain.cast("float").alias("gain")
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    scorer = spark.sparkContext.broadcast(_Scorer(model))
    return map_texts(
        spark, lambda: scorer.value, "struct<lang_pred: string, score: double>"
    )


@cache
def _build_character_mask(pattern: str) -> np.ndarray:
    all_characters = (
        np.arange(0x110000, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_characters), bool)
    for match in regex.finditer(f"{pattern}+", all_characters):
        mask[match.start() : match.end()] = True
    return mask


def _feature_keys(hashes: np.ndarray, is_word: np.ndarray | bool) -> np.ndarray:
    return (splitmix64(hashes) >> 2).view(np.int64) << 1 | is_word


class _Scorer:
    """Scores texts using a sparse feature-by-language matrix, with rows looked up by feature hash."""

    def __init__(self, model: LanguageModel):
        self._languages = np.array(model.languages or [UNDETERMINED], object)
        features = model.gains["feature"].to_pylist()
        orders = model.gains["order"].to_numpy()
        offsets = sizes_to_offsets([len(feature) for feature in features])
        hashes = RollingHash(to_code_points("".join(features))).of(
            offsets[:-1], offsets[1:]
        )
        self._keys, rows = np.unique(
            _feature_keys(hashes, orders == _WORD_FEATURE_ORDER), return_inverse=True
        )
        sort_idx = np.argsort(rows)
        lang_to_idx = {lang: idx for idx, lang in enumerate(model.languages)}
        self._row_offsets = sizes_to_offsets(np.bincount(rows))
        self._language = np.array(
            [lang_to_idx[lang] for lang in model.gains["lang"].to_pylist()], np.int16
        )[sort_idx]
        self._gain = model.gains["gain"].to_numpy()[sort_idx]
        self._max_order = int(orders.max(initial=0))
        self._rows = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._rows = self._rows or IntHashMap(self._keys, np.arange(len(self._keys)))
        text_stats = sum_over_chunks(texts, self._evidence)
        letter_counts = text_stats[:, 0]
        word_counts = text_stats[:, 1:2]
        total_gains = text_stats[:, 2:]
        margins = (total_gains - total_gains.max(axis=1, keepdims=True)) / np.maximum(
            word_counts, 1
        )
        is_scorable = (letter_counts > 0) & (
            self._languages[0] != UNDETERMINED or len(self._languages) > 1
        )
        predictions = np.where(
            is_scorable, self._languages[total_gains.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(is_scorable, 1 / np.exp(margins).sum(axis=1), 0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the letter count, word count and total gain per language for each text."""
        lowered = [f" {text.decode().lower()}" for text in texts.to_pylist()]
        code_points = to_code_points("".join(lowered) + " ")
        offsets = sizes_to_offsets([len(text) for text in lowered])
        letter_counts = sum_segments(
            _build_character_mask(r"\p{L}")[code_points], offsets
        )
        code_points, starts, ends, original_starts = _extract_padded_words(code_points)
        word_to_text = np.searchsorted(offsets, original_starts, "right") - 1

        word_idx, rows, weights = self._backoff(RollingHash(code_points), starts, ends)
        match_idx, positions = spread(
            self._row_offsets[rows + 1] - self._row_offsets[rows]
        )
        entry_idx = self._row_offsets[rows[match_idx]] + positions
        num_languages = len(self._languages)
        flat_idx = (
            word_to_text[word_idx[match_idx]] * num_languages
            + self._language[entry_idx]
        )
        total_gains = np.bincount(
            flat_idx,
            weights[match_idx] * self._gain[entry_idx],
            len(texts) * num_languages,
        ).reshape(-1, num_languages)
        return np.column_stack(
            [
                letter_counts,
                np.bincount(word_to_text, minlength=len(texts)),
                total_gains,
            ]
        )

    def _backoff(
        self, rolling_hash: RollingHash, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Return parallel arrays of word indices, feature rows and weights. Weights sum to 1 per matched word."""
        rows = self._rows.get(_feature_keys(rolling_hash.of(starts, ends), True))
        matched = np.flatnonzero(rows != MISSING)
        unmatched = np.flatnonzero(rows == MISSING)
        weighted_matches = [(matched, rows[matched], np.ones(len(matched)))]
        for order in range(self._max_order, 0, -1):
            word_idx, positions = spread(
                np.maximum(ends[unmatched] - starts[unmatched] - order + 1, 0)
            )
            ngram_starts = starts[unmatched][word_idx] + positions
            rows = self._rows.get(
                _feature_keys(
                    rolling_hash.of(ngram_starts, ngram_starts + order), False
                )
            )
            word_idx = word_idx[rows != MISSING]
            rows = rows[rows != MISSING]
            match_counts = np.bincount(word_idx, minlength=len(unmatched))
            weighted_matches.append(
                (unmatched[word_idx], rows, 1 / match_counts[word_idx])
            )
            unmatched = unmatched[match_counts == 0]
        return tuple(map(np.concatenate, zip(*weighted_matches)))


def _extract_padded_words(code_points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the space-separated text, each word's start and end in it (with padding), and its original start."""
    in_word = _build_character_mask(r"[\p{L}\p{M}]")[code_points]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    run_idx, chunk_idx = spread(
        -((boundaries[::2] - boundaries[1::2]) // _MAX_WORD_LETTERS)
    )
    starts = boundaries[::2][run_idx] + chunk_idx * _MAX_WORD_LETTERS
    ends = np.minimum(starts + _MAX_WORD_LETTERS, boundaries[1::2][run_idx])
    shift = np.cumsum(chunk_idx > 0)
    spaced = np.insert(
        np.where(in_word, code_points, ord(" ")), starts[chunk_idx > 0], ord(" ")
    )
    return spaced, starts + shift - 1, ends + shift + 1, starts
