"""Short-term forecasts for each asset, computed without look-ahead bias."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.clock import utc_date
from quotehouse.plans.models.fitting import clip_feature, fit_linear, fit_logistic
from quotehouse.plans.series import (
    asset_days,
    get_daily_closes,
    get_daily_last_value,
    lag_by_days,
    max_quote_date,
    latest_positive,
    with_returns,
)
from quotehouse.sources.scratch import materialize

HOLDOUT_DAYS = 20
DELISTING_HORIZON = timedelta(days=21)
WEEK = timedelta(days=7)


def forecast_volume(quotes: DataFrame) -> DataFrame:
    """Predict each asset's log volume for each of the last 20 days from the preceding days.

    Daily volume is a noisy observation of a slowly moving level, so the model fits mean reversion:
    how far volume moves from the previous day's value, the ``baseline``, towards its moving averages.
    """
    volumes = get_daily_last_value(quotes, "volumeusd24hr", "volume").withColumn(
        "actual", F.log("volume")
    )
    baseline = lag_by_days("actual")
    features = {
        f"to_mean_{window_days}d": clip_feature(
            F.avg("actual").over(asset_days(-window_days, -1)) - baseline, 10.0
        )
        for window_days in (3, 7, 14, 28)
    }
    features_df = materialize(
        volumes.withColumns(
            {"baseline": baseline, **features, "held_out": _is_holdout(quotes)}
        )
        .where(F.col("baseline").isNotNull())
        .drop("volume")
    )
    predicted_change = fit_linear(
        features_df.where(~F.col("held_out")),
        list(features),
        F.col("actual") - F.col("baseline"),
    )
    return features_df.where("held_out").select(
        "id",
        "day",
        "actual",
        "baseline",
        (F.col("baseline") + predicted_change).alias("predicted"),
    )


def forecast_direction(quotes: DataFrame) -> DataFrame:
    """Predict the probability that an asset closes higher on ``day`` than on the previous day.

    The last 20 days are held out from training. The model scores those days and the day after the
    table ends, each from earlier closes only. ``rose`` is the label, null where unknown.
    """
    close = F.col("close")
    features = {
        "last_return": clip_feature(F.col("log_return"), 0.5),
        "mean_return_7d": clip_feature(F.avg("log_return").over(asset_days(-6)), 0.5),
        "mean_return_30d": clip_feature(F.avg("log_return").over(asset_days(-29)), 0.5),
        "above_mean_7d": clip_feature(
            F.log(close) - F.avg(F.log(close)).over(asset_days(-6)), 0.5
        ),
        "volatility_30d": clip_feature(
            F.stddev_samp("log_return").over(asset_days(-29)), 0.5
        ),
    }
    features_df = materialize(
        with_returns(get_daily_closes(quotes))
        .withColumns({**features, "rose": lag_by_days("close", -1) > close})
        .select("id", F.date_add("day", 1).alias("day"), "rose", *features)
        .withColumn("held_out", _is_holdout(quotes))
    )
    train_df = features_df.where(~F.col("held_out") & F.col("rose").isNotNull())
    probability = fit_logistic(train_df, list(features), F.col("rose"))
    return features_df.where("held_out").select(
        "id", "day", probability.alias("probability"), "rose"
    )


def forecast_delisting(quotes: DataFrame, training_cutoffs: int = 6) -> DataFrame:
    """Score the risk that an asset listed three weeks before the table ends is absent in its last week.

    The model trains on earlier weekly cutoffs whose labels were all known by the scoring cutoff.
    ``training_cutoffs`` sets their number, which bounds the labelled rows per asset.
    Assets tend to decline before delisting, so the features include volume and price trends.
    """
    end_date = quotes.agg(F.max(utc_date())).first()[0] or date.today()
    cutoff = end_date - DELISTING_HORIZON
    cutoffs = [cutoff] + [
        cutoff - DELISTING_HORIZON - WEEK * weeks_back
        for weeks_back in range(training_cutoffs)
    ]
    daily = quotes.groupBy("id", utc_date().alias("day")).agg(
        F.log(latest_positive("volumeusd24hr")).alias("volume"),
        F.log(latest_positive("priceusd")).alias("price"),
    )

    def in_lookback(min_days: int, max_days: int) -> Column:
        return F.datediff("cutoff", "day").between(min_days, max_days)

    def compute_trend(
        col_name: str, recent_range: tuple[int, int], earlier_range: tuple[int, int]
    ) -> Column:
        means = [
            F.avg(F.when(in_lookback(*day_range), F.col(col_name)))
            for day_range in (recent_range, earlier_range)
        ]
        return clip_feature(means[0] - means[1], 3.0)

    features = {
        "volume_week_on_week": compute_trend("volume", (0, 6), (7, 13)),
        "volume_week_on_month": compute_trend("volume", (0, 6), (14, 41)),
        "volume_last_days": compute_trend("volume", (0, 2), (7, 34)),
        "price_week_on_month": compute_trend("price", (0, 6), (14, 41)),
        "days_unseen": F.datediff(
            "cutoff", F.max(F.when(in_lookback(0, 6), F.col("day")))
        ).cast("double"),
    }
    in_label_window = in_lookback(
        -DELISTING_HORIZON.days, WEEK.days - 1 - DELISTING_HORIZON.days
    )
    features_df = materialize(
        daily.repartition("id")
        .withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
        .groupBy("id", "cutoff")
        .agg(
            (~F.bool_or(in_label_window)).alias("delisted"),
            *(value.alias(name) for name, value in features.items()),
        )
        .where(F.col("days_unseen").isNotNull())
    )
    risk = fit_logistic(
        features_df.where(F.col("cutoff") < cutoff), list(features), F.col("delisted")
    )
    # Round the risk because its last digits depend on the order in which partial sums are merged.
    return features_df.where(F.col("cutoff") == cutoff).select(
        "id", "delisted", F.round(risk, 6).alias("risk")
    )


def _is_holdout(quotes: DataFrame) -> Column:
    return F.col("day") > F.date_sub(max_quote_date(quotes), HOLDOUT_DAYS)
