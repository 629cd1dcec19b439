"""Jobs about the gateways: how far each one carries, which places depend on one alone, and when one was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiomap.operators import receptions
from radiomap.plans.uplinks import uplink_receivers


def gateway_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway and full kilometre of distance, how many uplinks it received and how strongly."""
    return receptions.range_profile(receptions.receptions(uplink_receivers(spark, data_dir)))


def gateway_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study-area cell, how many gateways hear each uplink."""
    return receptions.gateway_diversity(receptions.with_gateways(uplink_receivers(spark, data_dir)))


def best_gateway_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study-area cell, the gateway that is strongest for most uplinks and the runner-up."""
    return receptions.serving_gateways(uplink_receivers(spark, data_dir))


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a gateway was silent for more than ten times its usual gap."""
    return receptions.outages(receptions.with_gateways(uplink_receivers(spark, data_dir)))


def essential_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many uplinks each gateway adds to those already covered, the most useful gateway first."""
    return receptions.essential_gateways(receptions.with_gateways(uplink_receivers(spark, data_dir)))
