"""Serial number allocation. Each owner has one sequence, shared by its points and ATMs and stored as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.text import integer
from muster.operators.joins import skew_safe_join, hint_sort_merge
from muster.operators.ordered import WINDOW_ROWS, number_rows
from muster.operators.pinning import materialize_with_count
from muster.schemas import INT_MAX, INT_MIN, SERIALS_PER_OWNER


def serial_high_water(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site master's serial high-water mark for each row's ``client_id``.

    ``high_water`` is the owner's largest integer serial. An owner without one is ``seeded`` at the start of its own
    range, which is a default rather than a lower bound. ``serials_left`` is how many more fit the target's 32-bit integer.
    """
    high_water_marks = sites.groupBy("client_id").agg(
        F.max(integer("serial")).alias("high_water")
    )
    serials_left = f"""CASE
        WHEN high_water + 1 BETWEEN {INT_MIN} AND {INT_MAX} THEN {INT_MAX} - high_water
        WHEN client_id IS NOT NULL THEN 0 END"""
    return (
        skew_safe_join(df, hint_sort_merge(high_water_marks), "client_id")
        .withColumn("seeded", F.isnull("high_water"))
        .withColumn(
            "high_water",
            F.expr(
                f"coalesce(high_water, try_multiply(client_id, {SERIALS_PER_OWNER}))"
            ),
        )
        .withColumn("serials_left", F.expr(serials_left))
    )


def allocate_serials(
    new_sites: DataFrame, sites: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Assign each new site its owner's next ``serial``, in ``arrival`` order. A null owner gets a null serial.

    ``at_most`` is an upper bound on the row count if ``new_sites`` comes from a materialized table. If it is omitted
    or exceeds ``WINDOW_ROWS``, the input is materialized here, since numbering large groups reads it several times.
    """
    if at_most is None or at_most > WINDOW_ROWS:
        new_sites, at_most = materialize_with_count(new_sites)
    numbered = serial_high_water(
        number_rows(new_sites, ["client_id"], ["arrival"], "nth", at_most), sites
    )
    return numbered.select(
        *new_sites.columns, F.expr("CAST(high_water + nth AS string) AS serial")
    )
