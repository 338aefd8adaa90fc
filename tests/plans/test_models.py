"""Validate the models against brute-force results and held-out labels on synthetic data with known patterns."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotehouse.functions import clock
from quotehouse.operators.vectors import NeighbourSearch
from quotehouse.plans.models import anomalies, forecasts, structure
from quotehouse.plans.shared_sql import RETURNS_CTE
from quotehouse.sources import datasets
from tests.support import (
    assert_results_equal,
    at,
    make_quote,
    make_quotes_df,
    run_sql,
    get_sample_dir,
)

START = at("2025-01-01 21:00")
DAYS = 110
ASSETS = 160


def day(offset: int):
    return START + timedelta(days=offset)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate quotes with autocorrelated returns and noisy volumes; every other asset loses volume and is delisted."""
    rng, generated_rows = np.random.default_rng(7), []
    sector_returns = rng.normal(0, 0.02, (3, DAYS))
    for asset_idx in range(ASSETS):
        delisting_day = int(rng.integers(50, DAYS)) if asset_idx % 2 else 10 * DAYS
        price = 10.0
        log_return = 0.0
        base_log_volume = rng.uniform(5, 15)
        for day_idx in range(min(delisting_day, DAYS)):
            log_return = (
                0.4 * log_return
                + sector_returns[asset_idx % 3, day_idx]
                + rng.normal(0, 0.01 * (1 + asset_idx % 5))
            )
            price *= math.exp(log_return)
            volume = math.exp(
                base_log_volume
                - 0.06 * max(0, day_idx - delisting_day + 45)
                + rng.normal(0, 0.4)
            )
            measures = {
                "supply": 1e3,
                "marketcapusd": price * 1e3,
                "volumeusd24hr": volume,
                "vwap24hr": price,
            }
            generated_rows.append(
                make_quote(day(day_idx), f"asset-{asset_idx:03d}", price, **measures)
            )
    edge_case_rows = [
        make_quote(day(5), "asset-000", value, volumeusd24hr=value)
        for value in (math.nan, math.inf, 0.0, -1.0, None)
    ]
    constant_price_rows = [make_quote(day(day_idx), "", 1.0) for day_idx in range(DAYS)]
    return [
        *generated_rows,
        *generated_rows[:200],
        *edge_case_rows,
        *constant_price_rows,
        make_quote(day(DAYS - 1), "once", 1.0),
    ]


@pytest.fixture(scope="module")
def quotes(spark, rows):
    return make_quotes_df(spark, rows).cache()


@pytest.fixture(scope="module")
def returns(rows) -> pd.DataFrame:
    """Return daily log returns with one row per asset and one column per day."""
    quotes_pdf = pd.DataFrame(rows).query("0 < priceusd < inf")
    closes = (
        quotes_pdf.groupby(["id", quotes_pdf["timestamp"].dt.date])["priceusd"]
        .max()
        .unstack()
    )
    return np.log(closes).diff(axis=1).dropna(how="all", axis=1)


def compute_pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def perturb_future_quotes(quotes_df, cutoff_day: int):
    is_future = F.col("timestamp") >= clock.timestamp_literal(day(cutoff_day))
    perturbed_cols = {
        name: F.when(is_future, 3.0).otherwise(F.col(name))
        for name in ("priceusd", "volumeusd24hr")
    }
    return quotes_df.withColumns(perturbed_cols)


def test_factors_match_leading_singular_vectors(quotes, returns):
    _, singular_values, singular_vectors = np.linalg.svd(
        returns.fillna(0).to_numpy(), full_matrices=False
    )
    result_pdf = structure.common_factors(quotes).toPandas().sort_values("day")
    assert set(result_pdf["factor"]) == {1, 2, 3}
    for factor, factor_pdf in result_pdf.groupby("factor"):
        vector = singular_vectors[factor - 1]
        assert list(factor_pdf["day"]) == list(returns.columns)
        np.testing.assert_allclose(
            factor_pdf["loading"],
            vector * np.sign(vector[np.abs(vector).argmax()]),
            atol=1e-9,
        )
        np.testing.assert_allclose(
            factor_pdf["explained_share"],
            singular_values[factor - 1] ** 2 / (singular_values**2).sum(),
        )


def test_single_cell_search_returns_exact_five_nearest_neighbours(quotes, returns):
    eligible = returns[
        (returns.count(axis=1) >= 20) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = eligible.div(np.linalg.norm(eligible, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    single_cell_pdf = structure.look_alikes(
        quotes, NeighbourSearch(cells_per_root=0)
    ).toPandas()
    neighbours = (
        single_cell_pdf.sort_values("place").groupby("id")["neighbor_id"].agg(list)
    )
    assert neighbours.to_dict() == {
        asset_id: list(similarities[asset_id].drop(asset_id).nlargest(5).index)
        for asset_id in similarities
    }


def test_most_approximate_neighbours_are_near_exact_on_large_sample(spark):
    sample_dir = get_sample_dir("sf0.1")
    daily_returns = (
        run_sql(f"WITH {RETURNS_CTE} FROM returns", sample_dir)
        .to_pandas()
        .pivot(index="id", columns="day", values="log_return")
    )
    eligible = daily_returns[
        (daily_returns.count(axis=1) >= 20) & (daily_returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = eligible.div(np.linalg.norm(eligible, axis=1), axis=0)
    # Skip the highest cosine similarity, which is the asset's similarity to itself.
    fifth_best_similarity = dict(
        zip(
            unit_vectors.index,
            np.sort((unit_vectors @ unit_vectors.T).to_numpy(), axis=1)[:, -6],
        )
    )

    result_pdf = structure.look_alikes(datasets.quotes(spark, sample_dir)).toPandas()
    assert len(result_pdf) == 5 * len(unit_vectors)
    assert (
        result_pdf["similarity"] >= result_pdf["id"].map(fifth_best_similarity) - 0.05
    ).mean() >= 0.8


def test_clusters_are_compact_and_ordered_by_volatility(quotes, returns):
    result_pdf = (
        structure.behaviour_groups(quotes).toPandas().set_index("id").sort_index()
    )
    eligible = returns[returns.count(axis=1) >= 20]
    features = result_pdf[["mean_return", "volatility"]]
    np.testing.assert_allclose(
        features,
        np.column_stack([eligible.mean(axis=1), eligible.std(axis=1)]),
        atol=1e-12,
    )

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf["group_id"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["volatility"].is_monotonic_increasing
    )
    assert (
        squared_distances.argmin(axis=1) + 1 == result_pdf["group_id"]
    ).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() < 0.5 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_volume_forecast_beats_previous_day_baseline(spark, quotes, source):
    history_df = (
        quotes
        if source == "made up"
        else datasets.quotes(spark, get_sample_dir("sf0.1"))
    )
    result_pdf = forecasts.forecast_volume(history_df).toPandas()
    rmse = (
        result_pdf[["predicted", "baseline"]]
        .sub(result_pdf["actual"], axis=0)
        .pow(2)
        .mean()
        ** 0.5
    )
    assert (
        result_pdf["day"].nunique() <= 20 and np.isfinite(result_pdf["predicted"]).all()
    )
    assert rmse["predicted"] < 0.9 * rmse["baseline"]


def test_direction_forecast_captures_autocorrelation(quotes):
    result_pdf = forecasts.forecast_direction(quotes).toPandas()
    labelled_pdf = result_pdf.dropna(subset="rose")
    assert (
        result_pdf["probability"].between(0, 1).all()
        and result_pdf["day"].max() == day(DAYS).date()
    )
    assert (
        compute_pairwise_auc(
            labelled_pdf["probability"], labelled_pdf["rose"].astype(bool)
        )
        > 0.58
    )


@pytest.mark.parametrize(("source", "bar"), [("made up", 0.9), ("sample", 0.8)])
def test_delisted_assets_have_higher_risk_scores(spark, quotes, source, bar):
    history_df = (
        quotes
        if source == "made up"
        else datasets.quotes(spark, get_sample_dir("sf0.1"))
    )
    result_pdf = forecasts.forecast_delisting(history_df).toPandas()
    assert result_pdf["risk"].between(0, 1).all() and result_pdf["id"].is_unique
    assert compute_pairwise_auc(result_pdf["risk"], result_pdf["delisted"]) > bar


@pytest.mark.parametrize(
    ("forecast", "score"),
    [
        (forecasts.forecast_volume, "predicted"),
        (forecasts.forecast_direction, "probability"),
    ],
)
def test_daily_forecasts_have_no_same_day_leakage(quotes, forecast, score):
    def forecast_through_cutoff(history_df):
        return (
            forecast(history_df)
            .where(F.col("day") <= day(DAYS - 10).date())
            .select("id", "day", F.round(score, 6))
        )

    assert_results_equal(
        forecast_through_cutoff(perturb_future_quotes(quotes, DAYS - 10)),
        forecast_through_cutoff(quotes),
    )


def test_delisting_risk_has_no_leakage_past_cutoff(quotes):
    perturbed_df = perturb_future_quotes(quotes, DAYS - 21)
    assert_results_equal(
        forecasts.forecast_delisting(perturbed_df), forecasts.forecast_delisting(quotes)
    )


def test_injected_anomalies_score_highest_with_correct_cause(spark, quotes, rows):
    base_row = next(
        row
        for row in rows
        if row["id"] == "asset-000" and row["timestamp"] == day(DAYS - 2)
    )
    overrides_by_cause = {
        "cap_against_price": {"marketcapusd": base_row["marketcapusd"] * 5},
        "price_against_vwap": {"vwap24hr": base_row["vwap24hr"] * 3},
        "impossible_value": {"volumeusd24hr": -1.0},
    }
    timestamps = {
        cause: base_row["timestamp"] + timedelta(minutes=n + 1)
        for n, cause in enumerate(overrides_by_cause)
    }
    injected_df = make_quotes_df(
        spark,
        [
            base_row | overrides | {"timestamp": timestamps[cause]}
            for cause, overrides in overrides_by_cause.items()
        ],
    )
    result_pdf = anomalies.score_quotes(quotes.union(injected_df)).toPandas()
    top_anomalies = result_pdf.nlargest(len(overrides_by_cause), "score")
    assert dict(zip(top_anomalies["cause"], top_anomalies["timestamp"])) == timestamps
    assert (
        top_anomalies["needs_review"].all() and result_pdf["needs_review"].mean() < 0.05
    )


def test_models_return_finite_scores_on_edge_case_data(spark, odd_folder):
    edge_case_df = datasets.quotes(spark, odd_folder)
    for model, score_col in [
        (structure.common_factors, "loading"),
        (structure.look_alikes, "similarity"),
        (structure.behaviour_groups, "group_id"),
        (forecasts.forecast_volume, "predicted"),
        (forecasts.forecast_direction, "probability"),
        (forecasts.forecast_delisting, "risk"),
        (anomalies.score_quotes, "score"),
    ]:
        scores = model(edge_case_df).toPandas()[score_col]
        assert len(scores) and np.isfinite(scores).all(), model.__name__
