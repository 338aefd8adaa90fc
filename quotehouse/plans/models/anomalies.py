"""Score recent quotes for anomalies against the historical distribution."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse import schemas
from quotehouse.functions.clock import utc_date
from quotehouse.functions.measures import finite_or_null, is_finite, positive
from quotehouse.operators.joins import skew_join
from quotehouse.operators.selection import first_per_key
from quotehouse.plans.series import asset_days, max_quote_date
from quotehouse.sources.scratch import materialize

TRACKED_MEASURES = ("priceusd", "volumeusd24hr", "supply")
REVIEW_FRACTION = 0.01

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
# Some features have zero variance in a healthy feed, so floor the spread at 1%.
_MIN_SPREAD = 0.01
_MAX_DEVIATION = 100.0
_QUANTILE_ACCURACY = 1000


def score_quotes(quotes: DataFrame, new_days: int = 7) -> DataFrame:
    """Return ``score, cause, needs_review`` per timestamp and asset for the last ``new_days``.

    Measures differ by orders of magnitude between assets, so the features are scale-invariant:
    they compare a quote's measures with each other and with the asset's previous week. Each
    feature's centre and spread are estimated from the earlier days. The estimates use closing
    quotes, so that polling frequency doesn't affect an asset's weight, and percentiles, because
    the history contains outliers too. The score is the L2 norm of the standardised features and
    ``cause`` names the largest one. Scores above the historical 99th percentile need review.
    """
    dated_quotes = quotes.select(
        "timestamp", "id", utc_date().alias("day"), *schemas.MEASURES
    )
    is_new = F.col("day") > F.date_sub(max_quote_date(quotes), new_days)
    baselines = {
        f"usual_{name}": _median_of_previous_week(F.log(positive(name)))
        for name in TRACKED_MEASURES
    }
    closing_quotes = first_per_key(
        dated_quotes, ["id", "day"], ["timestamp desc", *schemas.MEASURES]
    )
    daily = materialize(closing_quotes.withColumns({**baselines, "is_new": is_new}))

    history = _with_features(daily.where(~F.col("is_new")))
    feature_stats = history.agg(
        *(
            F.percentile_approx(name, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(name)
            for name in _build_features()
        )
    )
    deviations = {
        "impossible_value": F.when(F.col("impossible_value"), _MAX_DEVIATION).otherwise(
            0.0
        )
    }
    for name, percentiles in feature_stats.first().asDict().items():
        p10, median, p90 = percentiles or (0.0, 0.0, 0.0)
        deviation = F.abs(F.col(name) - median) / max(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_SPREAD
        )
        deviations[name] = F.least(
            F.coalesce(deviation, F.lit(0.0)), F.lit(_MAX_DEVIATION)
        )
    score = F.sqrt(reduce(add, (F.col(name) * F.col(name) for name in deviations)))
    cause = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in deviations
        )
    )
    threshold = (
        history.withColumns(deviations)
        .agg(F.percentile_approx(score, 1 - REVIEW_FRACTION, _QUANTILE_ACCURACY))
        .scalar()
    )

    new_quotes = skew_join(
        dated_quotes.where(is_new),
        daily.where("is_new").select("id", "day", *baselines),
        ["id", "day"],
    )
    return (
        _with_features(new_quotes)
        .withColumns(deviations)
        .groupBy("timestamp", "id")
        .agg(
            F.max(F.struct(score.alias("score"), cause["name"].alias("cause"))).alias(
                "worst"
            )
        )
        .select("timestamp", "id", "worst.*")
        .withColumn(
            "needs_review",
            (F.col("score") > threshold).eqNullSafe(True)
            | (F.col("score") >= _MAX_DEVIATION),
        )
    )


def _median_of_previous_week(value: Column) -> Column:
    sorted_values = F.sort_array(F.collect_list(value).over(asset_days(-7, -1)))
    return F.get(
        sorted_values,
        F.shiftright(F.count(value).over(asset_days(-7, -1)).cast("int"), 1),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"impossible_value": _has_invalid_measure(), **_build_features()}
    )


def _build_features() -> dict[str, Column]:
    log_values = {name: F.log(positive(name)) for name in schemas.MEASURES}
    log_supply_ratio = log_values["supply"] - log_values["maxsupply"]
    return {
        "cap_against_price": log_values["marketcapusd"]
        - log_values["priceusd"]
        - log_values["supply"],
        "price_against_vwap": log_values["priceusd"] - log_values["vwap24hr"],
        "turnover": log_values["volumeusd24hr"] - log_values["marketcapusd"],
        "supply_over_limit": F.when(log_supply_ratio < 0, 0.0).otherwise(
            log_supply_ratio
        ),
        "reported_change": finite_or_null("changepercent24hr") / 100,
        **{
            f"{name}_against_week": log_values[name] - F.col(f"usual_{name}")
            for name in TRACKED_MEASURES
        },
    }


def _has_invalid_measure() -> Column:
    """Flag an infinite measure, a negative amount or a zero price. Null and NaN count as missing, not invalid."""
    infinite_checks = [~is_finite(name) & ~F.isnan(name) for name in schemas.MEASURES]
    negative_checks = [
        F.col(name) < 0 for name in schemas.MEASURES if name != "changepercent24hr"
    ]
    return reduce(
        or_, [*infinite_checks, *negative_checks, F.col("priceusd") == 0]
    ).eqNullSafe(True)
