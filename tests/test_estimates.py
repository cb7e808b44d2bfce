"""Check that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

from muster.plans.logs import approx_batch_latency
from muster.plans.profiles import approx_feed_cardinality, approx_heavy_owners
from muster.plans.sql import load_statement
from muster.schemas import FEEDS
from tests.compare import load, run_sql
from tests.one_by_one import fold


def test_distinct_counts_within_error_bounds(spark, data_dir):
    estimates = {
        (row.entity, row.cycle_no): row
        for row in approx_feed_cardinality(spark, data_dir).collect()
    }
    for entity, feed in FEEDS.items():
        codes_by_cycle = defaultdict(list)
        cumulative_keys = set()
        for record in load(data_dir, feed.table):
            codes_by_cycle[record["cycle_no"]].append(record[feed.code])
        for cycle_no, codes in sorted(codes_by_cycle.items()):
            keys = {fold(code[:50]) for code in codes if code is not None}
            cumulative_keys |= keys
            row = estimates.pop((entity, cycle_no))
            assert row.records == len(codes)
            assert abs(row.approx_codes - len(keys)) <= 0.03 * len(keys)
            assert abs(row.approx_codes_so_far - len(cumulative_keys)) <= 0.03 * len(
                cumulative_keys
            )
    assert not estimates


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    records = run_sql(data_dir, load_statement("resolve_points")) + run_sql(
        data_dir, load_statement("resolve_atm_owners")
    )
    counts = Counter(
        record["client_id"] for record in records if record["client_id"] is not None
    )
    total = counts.total()
    rows = approx_heavy_owners(spark, data_dir).collect()
    assert {owner for owner, count in counts.items() if count >= 0.01 * total} <= {
        row.client_id for row in rows
    }
    for row in rows:
        assert row.total_records == total
        assert counts[row.client_id] >= 0.005 * total
        assert abs(row.approx_records - counts[row.client_id]) <= 0.0025 * total


def test_batch_latency_percentiles_within_error_bounds(spark, data_dir):
    batches = run_sql(
        data_dir,
        """
        SELECT DISTINCT log_id, ts, split_part(message, ' ', 4) AS entity,
               (SELECT min(n.ts) FROM sync_logs n
                WHERE n.worker = s.worker AND n.level <> 'WARNING' AND (n.ts, n.log_id) > (s.ts, s.log_id)) AS done
        FROM sync_logs s
        WHERE regexp_full_match(message, 'batch [0-9]{1,9} of (clients|points|atms) sent with [0-9]{1,9} records')
        """,
    )
    durations = defaultdict(list)
    for batch in (batch for batch in batches if batch["done"]):
        durations[batch["ts"].date(), batch["entity"]].append(
            (batch["done"] - batch["ts"]) // timedelta(microseconds=1)
        )
    for row in approx_batch_latency(spark, data_dir).collect():
        exact_durations = durations.pop((row.log_date, row.entity))
        assert row.batches == len(exact_durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in exact_durations
            assert sum(value < estimate for value in exact_durations) <= (
                quantile + 0.005
            ) * len(exact_durations)
            assert sum(value <= estimate for value in exact_durations) >= (
                quantile - 0.005
            ) * len(exact_durations)
    assert not durations
