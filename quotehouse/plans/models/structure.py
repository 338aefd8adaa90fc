"""Cross-asset analysis of daily returns: common factors, nearest neighbours and clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.measures import has_multiple_values
from quotehouse.operators.vectors import (
    NeighbourSearch,
    compute_gram_matrix,
    build_unit_vectors,
)
from quotehouse.plans.series import MIN_RETURNS, compute_daily_returns
from quotehouse.sources.scratch import materialize

# Eigenvalues below this fraction of the largest one are floating-point noise.
_RANK_TOLERANCE = 1e-12


def common_factors(quotes: DataFrame, count: int = 3) -> DataFrame:
    """Return the leading singular vectors, indexed by day, of the returns matrix with 0 for missing values.

    They are the eigenvectors of its days-by-days Gram matrix, which is aggregated on the executors.
    """
    days, gram = compute_gram_matrix(_get_return_series(quotes))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(
        eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1][:count]
    loadings = [
        eigenvectors[:, i]
        * np.sign(eigenvectors[np.abs(eigenvectors[:, i]).argmax(), i])
        for i in top_indices
    ]
    factors = {
        "factor": pa.array(
            np.repeat(np.arange(len(top_indices)) + 1, len(days)), pa.int32()
        ),
        "day": pa.array(np.tile(days, len(top_indices)), pa.int32()).cast(pa.date32()),
        "loading": pa.array(np.ravel(loadings), pa.float64()),
        "explained_share": pa.array(
            np.repeat(eigenvalues[top_indices] / np.trace(gram), len(days)),
            pa.float64(),
        ),
    }
    return quotes.sparkSession.createDataFrame(pa.table(factors))


def look_alikes(
    quotes: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Find five approximate nearest neighbours by return similarity for each asset with enough returns."""
    return search.run(
        build_unit_vectors(materialize(_get_return_series(quotes)), MIN_RETURNS)
    )


def behaviour_groups(quotes: DataFrame, groups: int = 4) -> DataFrame:
    """Cluster assets by mean and volatility of their returns, numbering clusters by ascending volatility."""
    feature_cols = ("mean_return", "volatility")
    asset_stats = materialize(
        compute_daily_returns(quotes)
        .groupBy("id")
        .agg(
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("volatility"),
            F.count("*").alias("returns"),
        )
        .where(F.col("returns") >= MIN_RETURNS)
        .select("id", *feature_cols)
    )
    feature_stats = asset_stats.agg(
        *(
            F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in feature_cols
        )
    ).first()
    if all(stddev is None for _, stddev in feature_stats):
        return asset_stats.withColumn("group_id", F.lit(1))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features_df = asset_stats.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    clustered = (
        KMeans(k=groups, seed=1, maxIter=100, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )

    # One row per cluster, so the unpartitioned window and the broadcast are safe.
    group_ids = clustered.groupBy("prediction").agg(F.avg("volatility").alias("level"))
    group_ids = group_ids.select(
        "prediction",
        F.row_number().over(Window.orderBy("level", "prediction")).alias("group_id"),
    )
    return clustered.join(F.broadcast(group_ids), "prediction").select(
        "id", *feature_cols, "group_id"
    )


def _get_return_series(quotes: DataFrame) -> DataFrame:
    return compute_daily_returns(quotes).select(
        "id", "day", F.col("log_return").alias("value")
    )
