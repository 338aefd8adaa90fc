"""Extract the token contract addresses that the main load drops, and group assets that share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.functions import json_values as json
from quotehouse.operators.components import connected_components
from quotehouse.operators.envelopes import extract_records_with_id
from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import materialize

ZERO_ADDRESS_PATTERN = r"\A0x0+\z"

TOKEN_ADDRESS_SCHEMA = StructType(
    schemas.required(
        id=schemas.TEXT,
        chain=schemas.TEXT,
        address=schemas.TEXT,
        first_seen=schemas.TIMESTAMP,
        last_seen=schemas.TIMESTAMP,
        responses=schemas.LONG,
    )
)


def extract_token_addresses(responses: DataFrame) -> DataFrame:
    """Explode each record's ``tokens`` into one row per listed chain and lowercased address."""
    record_columns = ["request_id", "fetched_at", "id"]
    records = extract_records_with_id(responses, ["tokens"], marked=True)
    chains = records.select(*record_columns, F.inline(json.members(F.col("tokens"))))
    exploded = chains.select(
        *record_columns,
        F.col("key").alias("chain"),
        F.explode(json.elements(F.col("value"))).alias("address"),
    )
    address = F.col("address")
    return exploded.where(json.value_type(address) == "string").withColumn(
        "address", F.lower(json.value_text(address))
    )


def build_address_history(responses: DataFrame) -> DataFrame:
    """Return the first and last seen times and the response count per asset, chain and address."""
    return (
        extract_token_addresses(responses)
        .groupBy("id", "chain", "address")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("request_id").alias("responses"),
        )
    )


def find_token_families(addresses: DataFrame) -> DataFrame:
    """Group assets into connected components by the addresses they share on a chain.

    Assets that share an address are linked to the one with the smallest id rather than pairwise,
    so a widely shared address adds only one edge per asset.
    """
    contract_key = ["chain", "address"]
    nonzero_addresses = addresses.where(~F.col("address").rlike(ZERO_ADDRESS_PATTERN))
    asset_contracts = materialize(
        nonzero_addresses.select("id", *contract_key).distinct()
    )
    anchors = asset_contracts.groupBy(*contract_key).agg(F.min("id").alias("anchor"))
    edges = skew_join(asset_contracts, anchors, contract_key).select("id", "anchor")

    components = connected_components(edges).toDF("id", "family_id")
    members = (
        asset_contracts.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("family_id", F.coalesce("family_id", "id"))
    )
    family_sizes = components.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members_with_size = skew_join(members, family_sizes, ["family_id"], "left").fillna(
        1, ["family_size"]
    )
    return members_with_size.select("id", "family_id", "family_size")
