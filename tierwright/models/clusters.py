"""Cluster accounts by purchasing behaviour, as a data-driven counterpart to the tiers."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    log1p,
    stddev_pop,
    to_date,
    when,
)

from tierwright.domain import ACCOUNT_KEY, ACCOUNT_NUMBER_FIRST_KEY
from tierwright.functions.money import total
from tierwright.models.fitting import feature_array
from tierwright.operators.sales import dated_purchases
from tierwright.operators.skew import join_lookup
from tierwright.scratch import materialize

MEASURES = ["days_idle", "purchase_count", "amount"]
# A standard deviation below this is floating-point noise on a measure that is constant within its market.
_ZERO_SPREAD_TOLERANCE = 1e-12


def account_clusters(
    invoices: DataFrame, year: int, n_clusters: int, seed: int
) -> DataFrame:
    """Cluster accounts with k-means on the recency, frequency and monetary value (RFM) of a year's purchases.

    Cluster ids are ordered by ascending monetary value. Each measure is log-transformed and standardised within
    its market, so that differences in currency and market size do not drive the clustering.
    """
    profiles = (
        dated_purchases(invoices)
        .filter(F.year("invoicedate") == year)
        .distinct()
        .groupBy(*ACCOUNT_NUMBER_FIRST_KEY)
        .agg(
            datediff(lit(date(year + 1, 1, 1)), to_date(F.max("invoicedate"))).alias(
                "days_idle"
            ),
            count("*").alias("purchase_count"),
            total("invoiceamount").alias("amount"),
        )
    )
    profiles = materialize(profiles, "buying-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    # Materialize first: k-means reads its input twice within one task, which a sort-merge join does not support.
    features = materialize(_standardise_features(profiles), "buying-points").withColumn(
        "features", array_to_vector("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.01).fit(features)
    centroid_amounts = [
        centroid[MEASURES.index("amount")] for centroid in model.clusterCenters()
    ]
    sorted_labels = sorted(
        range(len(centroid_amounts)), key=centroid_amounts.__getitem__
    )
    cluster_ids = lit(
        [sorted_labels.index(label) for label in range(len(centroid_amounts))]
    )
    return model.transform(features).select(
        *ACCOUNT_KEY, *MEASURES, get(cluster_ids, "prediction").alias("cluster_id")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    agg_exprs = [
        agg_func(log1p(measure)).alias(f"{measure}_{name}")
        for measure in MEASURES
        for name, agg_func in (("mean", avg), ("spread", stddev_pop))
    ]
    z_scores = []
    for measure in MEASURES:
        mean = col(f"{measure}_mean")
        stddev = col(f"{measure}_spread")
        z_scores.append(
            when(
                stddev > _ZERO_SPREAD_TOLERANCE, (log1p(measure) - mean) / stddev
            ).otherwise(0)
        )
    market_stats = materialize(
        profiles.groupBy("dataset").agg(*agg_exprs), "market-moments"
    )
    with_stats = join_lookup(profiles, market_stats, ["dataset"])
    return with_stats.select(*ACCOUNT_KEY, *MEASURES, feature_array(z_scores))
