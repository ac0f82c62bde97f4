"""Traversal of the sales organisation hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    explode,
    isnotnull,
    struct,
    when,
)

from tierwright.domain import UNIT_KEY
from tierwright.scratch import materialize


def unit_ancestors(org_units: DataFrame) -> DataFrame:
    """Pair each unit with itself and all of its ancestors, as `ancestor_level` and `ancestor_code`.

    Uses pointer jumping: each unit tracks its chain of visited units and the next ancestor to visit. Each join
    appends that ancestor's own chain, doubling the length, so the number of joins is logarithmic in the depth.
    A chain ends at an unknown parent or when a cycle is detected.
    """
    unit = struct("unitlevel", "levelcode")
    parent = struct(
        col("parentlevel").alias("unitlevel"), col("parentcode").alias("levelcode")
    )
    chains = org_units.select(
        "dataset", unit.alias("unit"), array(unit).alias("chain"), parent.alias("next")
    )
    while True:
        chains = materialize(
            _extend_ancestor_chains(
                _extend_ancestor_chains(_extend_ancestor_chains(chains))
            ),
            "unit-chains",
        )
        if chains.filter(isnotnull("next")).isEmpty():
            break
    pairs = chains.select("dataset", "unit.*", explode("chain").alias("ancestor"))
    return pairs.selectExpr(
        *UNIT_KEY,
        "ancestor.unitlevel AS ancestor_level",
        "ancestor.levelcode AS ancestor_code"
    )


def _extend_ancestor_chains(chains: DataFrame) -> DataFrame:
    next_chains = chains.selectExpr(
        "dataset", "unit AS next", "chain AS further", "next AS beyond"
    )
    joined = chains.join(next_chains, ["dataset", "next"], "left")
    extended = joined.withColumn(
        "chain", coalesce(array_union("chain", "further"), "chain")
    )
    next_unvisited = when(~array_contains("chain", col("beyond")), col("beyond"))
    return extended.select("dataset", "unit", "chain", next_unvisited.alias("next"))
