"""Check job schemas and query plans, and compare output rows with hand-computed results where available."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from muster.jobs import JOBS
from muster.plans.sites import backfill_sites
from muster.sources.tables import read_table
from tests import by_hand, made_up
from tests.compare import assert_rows_equal

CATALOGS = {
    (1, "clients"): [{"client_code": "6", "tax_identification": "100"}],
    (1, "points"): [{"code": "88-C"}],
    (1, "atms"): [{"internal_code": "1085"}],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("small"),
        by_hand.TABLES | made_up.make_landing_tables(CATALOGS),
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is checkpointed or written to Parquet."""
    captured_plans = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture(checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(parquet, lambda writer: writer._df),
    )
    return captured_plans


@pytest.mark.parametrize("name", by_hand.EXPECTED_OVERLENGTH_RESULTS)
def test_job_handles_overlength_strings(spark, tmp_path, name):
    result_df = JOBS[name](
        spark, made_up.write_tables(tmp_path, by_hand.OVERLENGTH_TABLES)
    )
    assert Counter(result_df.collect()) == Counter(
        by_hand.EXPECTED_OVERLENGTH_RESULTS[name]
    )


def test_inserted_sites_have_all_48_defaults(spark, small_dir, tmp_path):
    backfill_sites(spark, small_dir, str(tmp_path))
    inserted_df = read_table(spark, tmp_path, "site_master").filter(
        "site_key IN ('88-C', '88-E')"
    )
    assert len(made_up.NEW_SITE_DEFAULTS) == 48 and len(inserted_df.columns) == 48 + 13
    assert_rows_equal(
        inserted_df.select(*made_up.NEW_SITE_DEFAULTS), [made_up.NEW_SITE_DEFAULTS] * 2
    )
