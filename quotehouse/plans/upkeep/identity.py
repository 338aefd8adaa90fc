"""Type 2 slowly changing dimension (SCD) that tracks each asset's symbol, name and explorer URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions.ordering import nulls_last_struct
from quotehouse.operators import timeline
from quotehouse.sources.scratch import ScratchDir

TRACKED_COLUMNS = ("symbol", "name", "explorer")
MISSING_LINK_VALUES = ("", "nan", "NaN")

ASSET_VERSION_SCHEMA = StructType(
    schemas.required(
        id=schemas.TEXT, version=schemas.INT, symbol=schemas.TEXT, name=schemas.TEXT
    )
    + schemas.optional(explorer=schemas.TEXT)
    + schemas.required(valid_from=schemas.TIMESTAMP)
    + schemas.optional(valid_to=schemas.TIMESTAMP)
)


def build_asset_versions(quotes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per period in which an asset's symbol, name and explorer URL were unchanged.

    Conflicts within a snapshot resolve to the row that sorts first. The current version has a null ``valid_to``.
    """
    explorer_url = F.when(
        ~F.col("explorer").isin(*MISSING_LINK_VALUES), F.col("explorer")
    )
    states = (
        quotes.withColumn("explorer", explorer_url)
        .groupBy("id", "timestamp")
        .agg(F.min(nulls_last_struct(TRACKED_COLUMNS)).alias("state"))
    )
    runs = timeline.find_constant_runs(
        states, ["id"], "timestamp", "state", timeline.long_series(quotes)
    )
    periods = scratch.keep(
        runs.select(
            "id",
            *(F.col("state")[name].alias(name) for name in TRACKED_COLUMNS),
            F.col("run_start").alias("valid_from"),
        )
    )
    skewed_assets = timeline.long_series(periods)
    numbered = timeline.with_sequence_number(
        periods, ["id"], "valid_from", "version", skewed_assets
    )
    versions = timeline.with_lag_lead(
        numbered,
        ["id"],
        "valid_from",
        F.col("valid_from"),
        {"valid_to": 1},
        skewed_assets,
    )
    return versions.withColumn("version", F.col("version").cast("int")).select(
        *ASSET_VERSION_SCHEMA.names
    )
