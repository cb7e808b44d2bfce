"""Read and conform the staged feeds, which contain parsed records from multiple cycles, not yet validated or merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.conform import (
    conform_clients,
    is_ownerless,
    resolve_atm_owners,
    split_point_codes,
    union_sites,
)
from muster.operators.lookups import lookup_branch_and_city
from muster.sources.tables import read_lookups, read_table

# Staged feeds have no date column. New sites default to this fixed date so that reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 2, 1)


def read_client_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_clients(read_table(spark, data_dir, "client_feed"))


def point_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_point_codes(read_table(spark, data_dir, "point_feed"))


def atm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_atm_owners(read_table(spark, data_dir, "atm_feed"))


def read_site_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sites(point_records(spark, data_dir), atm_records(spark, data_dir))


def read_points_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point records and look up their branch and city."""
    return lookup_branch_and_city(
        point_records(spark, data_dir), *read_lookups(spark, data_dir)
    )


def read_sites_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sites(
        read_points_with_location(spark, data_dir), atm_records(spark, data_dir)
    )


def prepare_for_merge(
    records: DataFrame, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Set ``added_on`` and drop ATMs without an owner, which cannot be stored. No other validation is applied."""
    return records.filter(~is_ownerless()).withColumn("added_on", F.lit(run_date))
