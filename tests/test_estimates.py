"""Test sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import col, explode, lit, sequence, when

from dealtally.audits.feed_quality import audit_sample
from dealtally.estimates import queries, sketches
from dealtally.sources.layouts import BOOKINGS
from tests.support import assert_same_rows, cleaned, sql_rows, collect_tuples

PURCHASES_SQL = """(SELECT * FROM booked_deals
    WHERE amount > 0 AND account_id IS NOT NULL AND close_date IS NOT NULL)"""


def assert_close_counts(estimated_df, exact_rows):
    """Assert that the estimate (last column) is within tolerance and all other columns match."""
    estimates = {row[:-1]: row[-1] for row in collect_tuples(estimated_df)}
    assert estimates.keys() == {row[:-1] for row in exact_rows}
    for row in exact_rows:
        assert abs(estimates[row[:-1]] - row[-1]) <= max(2, 0.05 * row[-1])


def test_approx_accounts_by_cell_is_within_tolerance(data):
    exact_rows = sql_rows(
        data,
        f"""SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter,
            if(grouping(region) = 1, 'GLOBAL', region), product, channel_type, grouping(region) = 1,
            count(*), count(DISTINCT account_id)
        FROM {PURCHASES_SQL} GROUP BY quarter, product, channel_type, ROLLUP (region)""",
    )
    assert_close_counts(
        queries.approx_accounts_by_cell(data.spark, data.path), exact_rows
    )


def test_approx_rolling_active_accounts_is_within_tolerance(data):
    exact_rows = sql_rows(
        data,
        f"""SELECT day.region, day.close_date, count(*), count(DISTINCT account_id)
        FROM (SELECT DISTINCT region, close_date FROM {PURCHASES_SQL}) AS day
        JOIN {PURCHASES_SQL} AS deal ON day.region IS NOT DISTINCT FROM deal.region
            AND deal.close_date BETWEEN day.close_date - 89 AND day.close_date
        GROUP BY ALL""",
    )
    assert_close_counts(
        queries.approx_rolling_active_accounts(data.spark, data.path), exact_rows
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(data):
    groups = sql_rows(
        data,
        """SELECT dataset, product_flag, list(net_new_acv_usd ORDER BY net_new_acv_usd)
        FROM (SELECT 'bookings' AS dataset, * FROM clean_bookings
            UNION ALL BY NAME SELECT 'open_deals' AS dataset, * FROM clean_open_deals)
        WHERE net_new_acv_usd > 0 GROUP BY ALL""",
    )
    result = collect_tuples(queries.approx_deal_size_quantiles(data.spark, data.path))
    estimates = {row[:3]: row[3:] for row in result}
    assert len(result) == len(groups)
    for dataset, product, amounts in groups:
        n = len(amounts)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates[dataset, product, n]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - (0.002 * n + 1) <= q * n <= max_rank + (0.002 * n + 1)


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    n = 300_000
    account_id = explode(sequence(lit(1).cast("long"), lit(n)))
    large_amount = (col("account_id") + Decimal("1000000000000000.01")).cast(
        "decimal(18,2)"
    )
    bookings = (
        cleaned(spark, BOOKINGS, "", ())
        .withColumn("account_id", account_id)
        .withColumn("net_new_acv_usd", large_amount)
        .repartition(7)
    )
    for estimator in (
        sketches.approx_accounts_by_cell,
        sketches.approx_rolling_active_accounts,
    ):
        assert (
            max(abs(row.accounts - n) for row in estimator(bookings).collect())
            < 0.05 * n
        )
    median = (
        sketches.approx_deal_size_quantiles(bookings, bookings.limit(0)).first().p50_acv
    )
    assert median % 1 == Decimal("0.01")
    assert abs(median - 10**15 - n // 2) < 0.002 * n


def test_approx_frequent_accounts_matches_exact_counts(data):
    exact_rows = sql_rows(
        data,
        """SELECT account_id, count(*) AS n, sum(count(*)) OVER () AS whole
        FROM deal_history WHERE account_id IS NOT NULL GROUP BY account_id
        QUALIFY n > 0.005 * whole""",
    )
    assert_same_rows(
        queries.approx_frequent_accounts(data.spark, data.path), exact_rows
    )


def test_detects_frequent_account_followed_by_long_tail(spark):
    account_id = (
        when(col("id") < 501, -1).when(col("id") < 1001, -2).otherwise(col("id"))
    )
    df = spark.range(0, 100_000, numPartitions=5).select(account_id.alias("account_id"))
    assert collect_tuples(sketches.approx_frequent_accounts(df)) == [(-1, 501, 100_000)]


def test_audit_sample_is_uniform_within_strata_and_deterministic(data):
    population = sql_rows(
        data,
        """SELECT row_index, region, dq_check, amount, count(*) OVER stratum AS n,
            (row_number() OVER (stratum ORDER BY row_index) - 0.5) / n
        FROM booked_deals WINDOW stratum AS (PARTITION BY region, dq_check)""",
    )
    relative_ranks = {row[:-1]: row[-1] for row in population}
    sample = collect_tuples(audit_sample(data.bookings))

    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(row[4], 50) for row in population
    }
    assert math.isclose(sum(row[-1] for row in sample), len(population))
    mean_rank = sum(relative_ranks[row[:-1]] for row in sample) / len(sample)
    assert abs(mean_rank - 0.5) < 1.5 / math.sqrt(len(sample))
    assert_same_rows(audit_sample(data.bookings.repartition(5)), sample)
    assert set(collect_tuples(audit_sample(data.bookings, seed=1))) != set(sample)
