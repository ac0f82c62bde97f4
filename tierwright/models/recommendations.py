"""Item-to-item recommendations based on co-purchases.

Two items are related if they share a buyer. A customer's candidates (offers) are all items related to their purchases,
so the cost scales with purchases times related items per purchase. Best sellers fill any remaining slots.

There are far too many combinations to materialize as rows. Instead, customers are hash-partitioned into customer
blocks (`block`) and offers into item blocks (`shelf`). Each pair of blocks forms a tile, which aggregates its scores
in memory and emits only the top offers per customer.
"""

from collections.abc import Callable
from datetime import datetime
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tierwright.functions import order_map
from tierwright.functions.times import timestamp_ntz_literal
from tierwright.operators.orders import current_versions
from tierwright.operators.ranking import running_totals, top_per_group
from tierwright.operators.skew import join_lookup
from tierwright.scratch import materialize

CUSTOMER_KEY = ["marketCode", "customerAccount"]
# Approximate basket size for salting the self-join: a customer's items are hashed into baskets, and each item joins
# every basket. This spreads the pairs of a very large customer over many tasks and does not affect the result.
MAX_BASKET_ITEMS = 24
# Target number of item pairs per task. Larger tasks allow more partial aggregation before the shuffle.
PAIRS_PER_TASK = 4_000_000
# Target purchases per customer block and related pairs per item block. These bound tile size without affecting results.
BLOCK_PURCHASES = 250_000
SHELF_PAIRS = 500_000
_SCORED_OFFER_SCHEMA = (
    "marketCode string, customerAccount string, offer string, weight long"
)


def recommend_items(orders: DataFrame, cutoff: datetime, count: int) -> DataFrame:
    """Return the top `count` unpurchased items per customer, based on current order versions sent before `cutoff`."""
    current_orders = current_versions(
        orders,
        customerAccount=col("detail.customer.id"),
        items=order_map.distinct_non_empty_strings("detail.line_items.sku"),
    )
    eligible = current_orders.filter(
        (col("sent_at") < timestamp_ntz_literal(cutoff)) & isnotnull("customerAccount")
    )
    purchases = materialize(
        eligible.select(*CUSTOMER_KEY, explode("items").alias("itemId")).distinct(),
        "purchases",
    )
    customers = materialize(
        purchases.groupBy(*CUSTOMER_KEY).agg(F.count("*").alias("owned")), "customers"
    )

    def select_top_unpurchased(offers: DataFrame) -> DataFrame:
        scores = offers.groupBy(*CUSTOMER_KEY, col("offer").alias("itemId")).agg(
            F.sum("weight").alias("weight")
        )
        unpurchased = scores.join(purchases, [*CUSTOMER_KEY, "itemId"], "left_anti")
        return top_per_group(
            unpurchased, CUSTOMER_KEY, [desc("weight"), "itemId"], count
        )

    offers = _top_offers_per_item_block(
        purchases, _compute_related_items(purchases, customers), count
    )
    personalized = materialize(
        top_per_group(offers, CUSTOMER_KEY, [desc("weight"), "offer"], count), "offers"
    )
    fallback_customers = customers.join(
        personalized.filter(col("place") == count), CUSTOMER_KEY, "left_anti"
    )
    candidates = personalized.drop("place").unionByName(
        _get_best_sellers(purchases, fallback_customers, count)
    )
    return select_top_unpurchased(candidates).select(*CUSTOMER_KEY, "place", "itemId")


def _compute_related_items(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute item-to-item transition probabilities from co-purchases.

    `weight` is the probability of reaching `offer` by picking a random buyer of the item and then another of their
    items. Weights are integers scaled by 1e9 so that their sums do not depend on row order.
    """
    with_counts = join_lookup(purchases, customers, CUSTOMER_KEY)
    n_baskets = F.ceil(col("owned") / MAX_BASKET_ITEMS)
    n_pairs = customers.select(F.sum(col("owned") * col("owned"))).first()[0] or 0
    n_partitions = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        ceil(n_pairs / PAIRS_PER_TASK),
    )
    baskets = (
        with_counts.withColumn(
            "basket", pmod(xxhash64(*CUSTOMER_KEY, "itemId"), n_baskets)
        )
        .repartition(n_partitions, *CUSTOMER_KEY, "basket")
        .groupBy(*CUSTOMER_KEY, "basket")
        .agg(collect_list("itemId").alias("items"))
    )
    co_purchases = (
        with_counts.withColumn("basket", explode(sequence(lit(0), n_baskets - 1)))
        .repartition(n_partitions, *CUSTOMER_KEY, "basket")
        .join(baskets, [*CUSTOMER_KEY, "basket"])
        .withColumn("offer", explode(array_remove("items", col("itemId"))))
        .groupBy("itemId", "offer")
        .agg(expr("sum(1000000000 div (owned - 1)) AS shared"))
    )
    related_items = co_purchases.join(purchases.groupBy("itemId").count(), "itemId")
    return materialize(
        related_items.selectExpr("itemId", "offer", "shared div count AS weight"),
        "related-items",
    )


def _make_partitioner(df: DataFrame, rows_per_partition: int) -> Callable[..., Column]:
    """Return a function that hashes key columns to a partition ID, targeting `rows_per_partition` rows of `df` each."""
    n_partitions = max(1, ceil(df.count() / rows_per_partition))
    return lambda *key_cols: pmod(xxhash64(*key_cols), lit(n_partitions))


def _top_offers_per_item_block(
    purchases: DataFrame, related_items: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased offers per item block, with their total `weight`.

    An item's neighbors (related items) are shuffled once per customer block that bought it, regardless of the number
    of buyers in that block. Each purchase is replicated to the item blocks containing its neighbors, and to its own
    item block so that it can be excluded from the offers.
    """
    item_partitioner = _make_partitioner(related_items, SHELF_PAIRS)
    purchases = purchases.withColumn(
        "block", _make_partitioner(purchases, BLOCK_PURCHASES)(*CUSTOMER_KEY)
    )
    grouped = related_items.groupBy(
        col("itemId").alias("source"), item_partitioner("offer").alias("source_shelf")
    )
    neighbors = materialize(
        grouped.agg(collect_list(struct("offer", "weight")).alias("partners")),
        "partners",
    )
    neighbor_blocks = neighbors.groupBy(col("source").alias("itemId")).agg(
        collect_list("source_shelf").alias("shelves")
    )
    item_block = explode(
        array_union("shelves", array(item_partitioner("itemId")))
    ).alias("shelf")
    tile_purchases = join_lookup(
        purchases, materialize(neighbor_blocks, "item-shelves"), ["itemId"]
    )
    tile_purchases = tile_purchases.select(*CUSTOMER_KEY, "itemId", "block", item_block)
    tile_neighbors = purchases.selectExpr(
        "itemId AS source", "block AS source_block"
    ).distinct()
    # Force a sort-merge join: the lists look small enough on disk to broadcast, but are much larger in memory.
    tile_neighbors = tile_neighbors.join(neighbors.hint("merge"), "source")
    tiles = tile_purchases.groupBy("block", "shelf").cogroup(
        tile_neighbors.groupBy("source_block", "source_shelf")
    )
    return tiles.applyInArrow(_make_tile_scorer(count), _SCORED_OFFER_SCHEMA)


def _make_tile_scorer(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile scoring function. It is nested so that it is pickled by value and executors don't need this package."""

    def score_tile(purchases: pa.Table, neighbors: pa.Table) -> pa.Table:
        pairs = pc.list_flatten(neighbors["partners"].combine_chunks())
        offer_ids = pc.unique(pairs.field("offer")).sort()
        # Splitting at every end offset leaves an empty last array, used (as index -1) for items with no neighbors here.
        end_offsets = np.cumsum(pc.list_value_length(neighbors["partners"]).to_numpy())
        offer_indices = np.split(
            pc.index_in(pairs.field("offer"), offer_ids).to_numpy().astype(np.intp),
            end_offsets,
        )
        weights = np.split(pairs.field("weight").to_numpy(), end_offsets)
        purchases = purchases.append_column(
            "source",
            pc.index_in(purchases["itemId"], neighbors["source"]).fill_null(-1),
        )
        purchases = purchases.append_column(
            "own", pc.index_in(purchases["itemId"], offer_ids).fill_null(len(offer_ids))
        )
        customers = purchases.group_by(CUSTOMER_KEY, use_threads=False).aggregate(
            [("source", "list"), ("own", "list")]
        )

        scores, last_seen = np.zeros((2, len(offer_ids) + 1), np.int64)
        top_indices, top_scores = np.full(
            (2, len(customers), min(count, len(offer_ids))), -1
        )
        for row, (sources, purchased) in enumerate(
            zip(*customers.select(["source_list", "own_list"]).to_pydict().values())
        ):
            candidates = np.concatenate([offer_indices[source] for source in sources])
            np.add.at(
                scores,
                candidates,
                np.concatenate([weights[source] for source in sources]),
            )
            last_seen[candidates] = positions = np.arange(len(candidates))
            last_seen[purchased] = -1
            unpurchased = candidates[last_seen[candidates] == positions]
            if len(unpurchased) > count:
                unpurchased = unpurchased[
                    scores[unpurchased]
                    >= np.partition(scores[unpurchased], -count)[-count]
                ]
            top = unpurchased[np.lexsort((unpurchased, -scores[unpurchased]))[:count]]
            top_indices[row, : len(top)], top_scores[row, : len(top)] = top, scores[top]
            scores[candidates] = 0

        mask = top_indices >= 0
        result = (
            customers.select(CUSTOMER_KEY)
            .take(np.nonzero(mask)[0])
            .append_column("offer", offer_ids.take(top_indices[mask]))
        )
        return result.append_column("weight", pa.array(top_scores[mask]))

    return score_tile


def _get_best_sellers(
    purchases: DataFrame, customers: DataFrame, count: int
) -> DataFrame:
    """Return enough best sellers per customer to include `count` unpurchased items, weighted below any related item."""
    item_popularity = purchases.groupBy(col("itemId").alias("offer")).agg(
        (-F.count("*")).alias("order")
    )
    ranked = running_totals(
        item_popularity.selectExpr("*", "1 AS shop", "1 AS one"),
        ["shop"],
        ["order", "offer"],
        "one",
    )
    best_sellers = materialize(
        ranked.selectExpr("offer", "running_total AS rank"), "best-sellers"
    )
    customer_ranks = customers.withColumn(
        "rank", explode(sequence(lit(1), col("owned") + count))
    )
    return join_lookup(customer_ranks, best_sellers, ["rank"]).selectExpr(
        *CUSTOMER_KEY, "offer", "-rank AS weight"
    )
