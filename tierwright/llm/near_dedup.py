"""Near-duplicate document detection using bottom-k MinHash sketches.

A text's sketch is the `k` smallest hashes of its word shingles under a single hash function. An inverted index on
those values generates candidate pairs. Each pair's similarity is estimated from the bottom-k sketch of its union,
then verified with the Jaccard similarity of the full shingle sets. Groups are the connected components of the
verified pairs.

The following steps avoid expanding any posting list into all of its pairs:

1. Exact duplicates are collapsed into a single sketch row.
2. Prefix filtering indexes each text under only its rarest values, enough that any similar text must share one. This
   keeps texts out of boilerplate posting lists unless they are mostly boilerplate.
3. Each posting list's members are compared with two hub texts from that list, which connects a group of near
   duplicates at linear cost.
4. Posting lists that still span several groups are refined using all hashes of their members, which makes the overlap
   bounds exact. All cross-group pairs within those bounds are then compared, so no match is missed.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from math import comb
from sys import maxsize

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tierwright.llm.batches import map_texts
from tierwright.llm.components import find_connected_components, merge_components
from tierwright.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    fingerprint,
    origin,
    text_or_empty,
    with_origin,
)
from tierwright.llm.shingles import bottom_k_sketches, shared_shingles
from tierwright.llm.staging import leaving_only_result, materialize
from tierwright.operators.skew import repartition_if_small

# Target number of posting list members per salted tile in the cross-group join.
_TILE_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    `miss_chance` bounds the false negative probability: that a matching pair is rejected based on its sketches.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-7

    @cached_property
    def tolerated_misses(self) -> int:
        """The maximum number of values in a similar pair's union sketch that may appear in only one of the texts."""
        size = self.sketch_size
        miss_prob = 1 - self.percent / 100
        tail_prob = 0.0
        for misses in range(size, 0, -1):
            tail_prob += (
                comb(size, misses)
                * miss_prob**misses
                * (1 - miss_prob) ** (size - misses)
            )
            if tail_prob > self.miss_chance:
                return misses
        return 0

    def least_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum number of shingles that a set must share with any similar set."""
        return ceil(n_shingles * self.percent / 100)

    def least_agreement(self, n_shingles: Column) -> Column:
        """Return the minimum number of union sketch values that a set must share with any similar set."""
        max_unshared = floor(n_shingles * (100 - self.percent) / self.percent)
        max_misses = least(max_unshared, lit(self.tolerated_misses))
        return least(self.least_overlap(n_shingles), self.sketch_size - max_misses)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * 100 >= (size + other_size - overlap) * self.percent
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the id of the group's first document, and `kept` is true for that document. The first document
    has the smallest id; see `corpus.origin` for null and duplicate ids. Rows with the same id and text get the same
    result.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle. A text that is null or has no words has no shingles and forms its own group. Texts are never
    truncated.
    """
    rows = docs.select(
        "doc_id", origin(), fingerprint(text_or_empty()).alias("content")
    )
    first_origin = when(col("n_shingles") > 0, col("first")).otherwise(col("origin"))
    return rows.join(_grouped_texts(docs, similarity).drop("origin"), "content").select(
        "doc_id",
        "n_shingles",
        when(~first_origin.unnamed, first_origin.id).alias("component_id"),
        (first_origin == col("origin")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per group from `group_near_duplicates`, keeping the group's first document."""
    first_docs = (
        _grouped_texts(docs, similarity)
        .filter(col("first") == col("origin"))
        .select("origin", "first")
    )
    has_words = text_or_empty("row.text").rlike(NON_WHITESPACE_PATTERN)
    is_first_row = (
        row_number().over(Window.partitionBy("origin").orderBy("origin")) == 1
    )
    distinct_docs = with_origin(docs).withColumn("once", is_first_row).filter("once")
    return (
        distinct_docs.join(first_docs, "origin", "left")
        .filter(col("first").isNotNull() | ~has_words)
        .select("row.*")
    )


@leaving_only_result
def _grouped_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text: `content`, `n_shingles`, its earliest `origin` and its group's `first` origin."""
    sketches = _compute_sketches(docs, similarity)
    min_agreement = similarity.least_agreement(col("n_shingles"))
    postings = _build_prefix_postings(
        sketches.select("text_id", "n_shingles", explode("sketch").alias("value")),
        min_agreement,
    )
    node = struct("origin", "text_id")
    candidate_sketches = (
        sketches.join(postings, "text_id", "left_semi")
        .drop("content")
        .withColumn("node", node)
    )
    candidate_texts = (
        docs.select(origin(), "text").join(candidate_sketches, "origin").drop("origin")
    )
    texts = materialize(candidate_texts.dropDuplicates(["text_id"]), "listed-texts")

    hubs = _select_hubs(postings)
    roots = find_connected_components(
        _confirmed_links(_build_hub_pairs(postings, hubs), texts, similarity)
    )
    unresolved = _with_group(texts, roots).join(
        _find_unresolved_postings(postings, hubs, roots), "text_id", "left_semi"
    )
    all_hashes = _build_sketch_column(
        docs.sparkSession, similarity.shingle_words, k=maxsize
    ).sketch
    unresolved = materialize(
        unresolved.withColumn("hashes", all_hashes), "unsettled-texts"
    )
    if not unresolved.isEmpty():
        pairs = materialize(
            _build_cross_group_pairs(unresolved, similarity).distinct(), "further-pairs"
        )
        if not pairs.isEmpty():
            texts_by_root = unresolved.withColumn("node", coalesce("root", "node"))
            roots = merge_components(
                roots, _confirmed_links(pairs, texts_by_root, similarity)
            )
    first_origin = coalesce("root.origin", "origin")
    return _with_group(sketches, roots).select(
        "content", "n_shingles", "origin", first_origin.alias("first")
    )


def _build_sketch_column(spark: SparkSession, shingle_words: int, k: int) -> Column:
    kernel = partial(bottom_k_sketches, shingle_words=shingle_words, k=k)
    return map_texts(
        spark, lambda: kernel, "struct<n_shingles: long, sketch: array<long>>"
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one sketch per distinct text. `text_id` is a surrogate key, made stable by materializing the result."""
    sketch = _build_sketch_column(
        docs.sparkSession, similarity.shingle_words, similarity.sketch_size
    )
    sketches = (
        repartition_if_small(docs.select("doc_id", "text"), "doc_id")
        .select(
            origin(),
            fingerprint(text_or_empty()).alias("content"),
            sketch.alias("found"),
        )
        .select("origin", "content", "found.*")
    )
    distinct_sketches = sketches.groupBy("content", "n_shingles", "sketch").agg(
        F.min("origin").alias("origin")
    )
    return materialize(
        distinct_sketches.withColumn("text_id", monotonically_increasing_id()),
        "sketches",
    )


def _build_prefix_postings(postings: DataFrame, needed: Column) -> DataFrame:
    """Apply prefix filtering: keep postings whose `value` could be the rarest one shared with a similar text.

    With values ordered by document frequency, `remaining` counts the text's values from this one onward. It is an
    upper bound on the overlap with any text that first matches here, so postings where it is below `needed` are dropped.
    """
    shared_values = materialize(
        postings.groupBy("value").count().filter(col("count") > 1), "shared-values"
    )
    remaining = row_number().over(
        Window.partitionBy("text_id").orderBy(desc("count"), "value")
    )
    ranked = postings.join(shared_values, "value").withColumn("remaining", remaining)
    return materialize(
        ranked.filter(col("remaining") >= needed).drop("count"), "postings"
    )


def _select_hubs(postings: DataFrame) -> DataFrame:
    """Select each posting list's likeliest matches as hubs: the shortest text and the one with the highest overlap bound."""
    shortest = min_by("text_id", struct("n_shingles", -col("remaining"), "text_id"))
    highest_overlap = min_by(
        "text_id", struct(-col("remaining"), "n_shingles", "text_id")
    )
    return materialize(
        postings.groupBy("value").agg(array(shortest, highest_overlap).alias("hubs")),
        "hubs",
    )


def _build_hub_pairs(postings: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pair each text with the hubs of its posting lists, producing at most two pairs per sketch value."""
    pairs = (
        postings.join(hubs, "value")
        .select("text_id", explode("hubs").alias("hub"))
        .filter("text_id != hub")
    )
    hubs_by_text = pairs.groupBy("text_id").agg(collect_set("hub").alias("hubs"))
    return hubs_by_text.select("text_id", explode("hubs").alias("other_id"))


def _confirmed_links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return graph edges for the pairs that pass the sketch estimate and then the exact Jaccard check."""
    left = texts.select("text_id", "node", "n_shingles", "sketch", "text")
    right = left.toDF("other_id", *(f"other_{name}" for name in left.columns[1:]))
    size = col("n_shingles")
    other_size = col("other_n_shingles")
    union_sketch = F.slice(
        sort_array(array_union("sketch", "other_sketch")), 1, similarity.sketch_size
    )
    agreement = F.size(
        array_intersect(union_sketch, array_intersect("sketch", "other_sketch"))
    )
    passes_size_filter = similarity.is_reached(
        least(size, other_size), size, other_size
    )
    is_candidate = passes_size_filter & (
        agreement >= similarity.least_agreement(greatest(size, other_size))
    )
    candidates = (
        pairs.join(left, "text_id").join(right, "other_id").filter(is_candidate)
    )
    kernel = partial(shared_shingles, shingle_words=similarity.shingle_words)
    overlap = map_texts(
        pairs.sparkSession, lambda: kernel, "long", columns=("text", "other_text")
    )
    links = candidates.withColumn("overlap", overlap).filter(
        similarity.is_reached(col("overlap"), size, other_size)
    )
    return links.select("node", "other_node")


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each text's group `root` (null for the root itself) and the root's text id as `group_id`."""
    joined = df.join(roots.select("node.text_id", "root"), "text_id", "left")
    return joined.withColumn("group_id", coalesce("root.text_id", "text_id"))


def _find_unresolved_postings(
    postings: DataFrame, hubs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return non-hub postings whose list contains a text from another group that they have not been compared with."""
    is_non_hub = ~array_contains("hubs", col("text_id"))
    non_hubs = _with_group(postings.join(hubs, "value").filter(is_non_hub), roots)
    list_stats = non_hubs.groupBy("value", "hubs").agg(
        (F.min("group_id") != F.max("group_id")).alias("is_mixed")
    )
    return postings.join(
        materialize(list_stats.filter("is_mixed"), "mixed-lists"), "value"
    ).filter(is_non_hub)


def _build_cross_group_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of texts from different groups that could still meet the similarity threshold.

    At least one text in each pair is outside its posting list's largest group, so only those minority members are
    joined to the list. To limit skew, long lists are salted into tiles and minority members are replicated to each tile.
    """
    size = col("n_shingles")
    remaining = col("remaining")
    postings = texts.select(
        "text_id", size, "group_id", explode("hashes").alias("value")
    )
    members = _build_prefix_postings(postings, similarity.least_overlap(size))
    group_stats = members.groupBy("value", "group_id").agg(
        count("*").alias("members"), F.min(size).alias("shortest")
    )
    list_stats = group_stats.groupBy("value").agg(
        max_by("group_id", "members").alias("largest"),
        ceil(F.sum("members") / _TILE_SIZE).alias("tiles"),
        F.min("shortest").alias("shortest"),
        count("*").alias("groups"),
    )
    members = members.join(
        materialize(list_stats.filter(col("groups") > 1), "refined-lists"), "value"
    )
    members = members.filter(similarity.is_reached(remaining, size, col("shortest")))

    minority_members = members.filter(col("group_id") != col("largest")).select(
        "value",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        struct("text_id", "group_id", size, remaining).alias("other"),
    )
    other = col("other")
    pairs = members.withColumn("tile", pmod(xxhash64("text_id"), "tiles")).join(
        minority_members, ["value", "tile"]
    )
    return pairs.filter(
        ((col("group_id") == col("largest")) | (col("group_id") < other.group_id))
        & similarity.is_reached(
            least(remaining, other.remaining), size, other.n_shingles
        )
    ).select("text_id", other.text_id.alias("other_id"))
