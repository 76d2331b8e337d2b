"""Test models against iterative references, held-out outcomes and injected anomalies."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dealtally import Period
from dealtally.models import (
    accounts,
    balancing,
    queries,
    quarter_end,
    shortfall,
    stage_odds,
    suspects,
)
from dealtally.operators.cleaning import forecast_with_subtotals
from dealtally.sources.layouts import ACCOUNTS, BOOKINGS, FORECAST, OPEN_DEALS, TARGETS
from tests.support import (
    assert_same_rows,
    cleaned,
    history,
    raw,
    sql_rows,
    collect_tuples,
    week,
)


def result(query, data):
    return query(data.spark, data.path).toArrow().to_pandas()


def area_under_curve(labels, scores):
    is_labeled = labels.notna()
    positive = labels[is_labeled].astype(bool)
    ranks = scores[is_labeled].rank()
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def negate_amounts_from_date(bookings, start_date):
    amount = col("net_new_acv_usd")
    return bookings.withColumn(
        "net_new_acv_usd",
        when(col("close_date") >= start_date, -amount).otherwise(amount),
    )


def test_stage_win_probability_matches_fixed_point_iteration(data):
    transitions = sql_rows(
        data,
        """SELECT product_flag, stage, successor, count(*)
        FROM (SELECT *, lead(stage) OVER (PARTITION BY opp_id ORDER BY export_date) AS successor
            FROM weekly_records WHERE stage IS NOT NULL)
        WHERE product_flag IS NOT NULL AND successor IS NOT NULL AND stage NOT IN ('Won', 'Lost')
        GROUP BY ALL""",
    )
    totals, win_probs = Counter(), defaultdict(float)
    for product, stage, _, count in transitions:
        totals[product, stage] += count
    for _ in range(2000):
        prev_probs, win_probs = win_probs, defaultdict(float)
        for product, stage, successor, count in transitions:
            successor_prob = 1 if successor == "Won" else prev_probs[product, successor]
            win_probs[product, stage] += successor_prob * count / totals[product, stage]
    expected = [(*state, totals[state], win_probs[state]) for state in totals]
    assert_same_rows(queries.stage_win_probability(data.spark, data.path), expected)


def test_slowly_converging_markov_chain_is_solved_exactly(spark):
    # A symmetric random walk between Lost and Won takes about a million steps to be absorbed.
    stages = ["Lost", *(f"step {i}" for i in range(1, 2000)), "Won"]
    transitions = [
        (stages[i], stages[i + step]) for i in range(1, 2000) for step in (-1, 1)
    ]
    records = [
        (opp_id, week(n), pair[n])
        for opp_id, pair in enumerate(transitions)
        for n in (0, 1)
    ]
    assert_same_rows(
        stage_odds.stage_win_probability(
            history(spark, "opp_id export_date stage", *records)
        ),
        [("Keel", stages[i], 2, i / 2000) for i in range(1, 2000)],
    )


def test_outlook_weights_open_deals_by_stage_win_probability(sample):
    probs = result(queries.stage_win_probability, sample).set_index(
        ["product", "stage"]
    )
    unbooked = sql_rows(
        sample,
        """SELECT reporting_region, product_flag, stage, sum(net_new_acv_usd)
        FROM clean_open_deals ANTI JOIN bookings USING (opp_id)
        WHERE net_new_acv_usd > 0 AND close_date BETWEEN '2025-04-01' AND '2025-06-30'
        GROUP BY ALL""",
    )
    weighted = Counter()
    for region, product, stage, amount in unbooked:
        weighted[region, product] += float(amount) * probs.win_probability.get(
            (product, stage), 0
        )
    rows = queries.quarter_outlook(sample.spark, sample.path).collect()
    assert sum(row.likely_acv > 0 for row in rows) > 20
    for row in rows:
        assert float(row.likely_acv) == pytest.approx(
            weighted[row.region, row.product], abs=0.05
        )
        assert row.outlook == row.bookings + row.likely_acv


def test_stages_that_cannot_reach_won_have_zero_win_probability(spark):
    paths = ["A A B Won", "A B Lost A C", "A X Y X", "Z Z"]
    records = [
        (opp_id, week(n), stage, "Keel")
        for opp_id, path in enumerate(paths)
        for n, stage in enumerate(path.split())
    ]
    records += [(9, week(0), "A", "Vane"), (9, week(1), "Won", None)]
    deals = history(spark, "opp_id export_date stage product_flag", *records)
    assert_same_rows(
        stage_odds.stage_win_probability(deals),
        [("Keel", "A", 5, 0.25), ("Keel", "B", 2, 0.5), ("Vane", "A", 1, 1.0)]
        + [("Keel", stage, 1, 0.0) for stage in "XYZ"],
    )


def reference_balancing(data, passes):
    forecast_rows = sql_rows(
        data,
        """SELECT division_id, region, level, manager, product, forecast_value
        FROM forecast_with_subtotals
        WHERE forecast_value > 0 AND division_id IS NOT NULL AND region IS NOT NULL
            AND product IS NOT NULL
            AND (level = 'Region' OR level = 'Manager' AND manager IS NOT NULL)""",
    )
    entries = Counter()
    marginals = {2: Counter(), 3: Counter()}
    for division, region, level, manager, product, amount in forecast_rows:
        if level == "Region":
            marginals[3][division, region, product] += amount
        elif product.lower() == "total":
            marginals[2][division, region, manager] += amount
        else:
            entries[division, region, manager, product] += amount
    values = {entry: float(amount) for entry, amount in entries.items()}
    for axis in [2, 3] * passes:
        group_keys = {entry: (*entry[:2], entry[axis]) for entry in values}
        sums = Counter()
        for entry, key in group_keys.items():
            sums[key] += values[entry]
        for entry, key in group_keys.items():
            values[entry] *= float(marginals[axis].get(key, sums[key])) / sums[key]
    return [(*entry, entries[entry], values[entry]) for entry in entries]


def test_balancing(data):
    balanced = queries.balance_forecast_sheets(data.spark, data.path)
    assert_same_rows(balanced, reference_balancing(data, passes=20))


def test_balancing_sheets_too_large_for_a_task(sample):
    sheets = forecast_with_subtotals(sample.raw(FORECAST))
    balanced = balancing.balance_forecast_sheets(
        sheets, passes=3, max_entries_in_task=25
    )
    assert_same_rows(balanced, reference_balancing(sample, passes=3))


def test_win_probability_auc_on_held_out_deals(sample):
    deals = result(queries.predict_deal_win, sample)
    assert area_under_curve(deals.won, deals.win_probability) > 0.72


def test_every_deal_outside_training_set_is_scored(awkward):
    deals = queries.predict_deal_win(awkward.spark, awkward.path)
    expected = sql_rows(
        awkward,
        """SELECT opp_id, CASE last(stage ORDER BY export_date, record_id)
            WHEN 'Won' THEN true WHEN 'Lost' THEN false END AS won
        FROM typed_history WHERE opp_id IS NOT NULL GROUP BY opp_id
        HAVING (first(stage ORDER BY export_date, record_id) IN ('Won', 'Lost')) IS NOT TRUE
            AND (won IS NULL OR max(export_date) >= DATE '2025-04-14')""",
    )
    scored = deals.where("win_probability BETWEEN 0 AND 1")
    assert_same_rows(scored.select("opp_id", "won"), expected)


def test_estimated_acv_has_low_log_rmse(sample):
    deals = result(queries.estimate_missing_acv, sample).dropna()
    log_acv = np.log(deals.stated_acv.astype(float))
    assert (
        math.sqrt(((np.log(deals.estimated_acv) - log_acv) ** 2).mean())
        < 0.5 * log_acv.std()
    )


def test_every_open_deal_gets_an_estimate(awkward):
    deals = result(queries.estimate_missing_acv, awkward)
    assert len(deals) == deals.row_index.nunique() == awkward.open_deals.count()
    assert (np.isfinite(deals.estimated_acv) & (deals.estimated_acv > 0)).all()


def test_channel_accuracy_on_held_out_bookings(sample):
    deals = result(queries.predict_deal_channel, sample).dropna()
    assert (deals.known_channel == deals.predicted_channel).mean() > 0.9


def test_every_deal_outside_training_set_gets_one_channel(awkward):
    deals = queries.predict_deal_channel(awkward.spark, awkward.path)
    expected = sql_rows(
        awkward,
        """SELECT 'bookings', row_index,
            if(deal_type IN ('Direct', 'Channel'), deal_type, NULL) AS c
        FROM clean_bookings WHERE (c IS NOT NULL AND close_date < DATE '2025-01-01') IS NOT TRUE
        UNION ALL SELECT 'open_deals', row_index, NULL FROM open_deals""",
    )
    predicted = deals.where("predicted_channel IN ('Direct', 'Channel')")
    assert_same_rows(predicted.drop("predicted_channel"), expected)


def test_predicts_churn_without_data_leakage(sample):
    customers = result(queries.predict_account_churn, sample)
    assert area_under_curve(customers.churned, customers.churn_probability) > 0.68

    cutoff = date(2024, 6, 1)
    altered = negate_amounts_from_date(sample.bookings, cutoff)
    assert_same_rows(
        accounts.predict_account_churn(altered, sample.accounts, cutoff).drop(
            "churned"
        ),
        list(zip(customers.account_id, customers.churn_probability)),
    )


def test_every_customer_gets_a_churn_score(awkward):
    customers = queries.predict_account_churn(awkward.spark, awkward.path)
    expected = sql_rows(
        awkward,
        """SELECT account_id,
            bool_or(amount < 0 AND close_date BETWEEN '2024-06-01' AND '2025-05-31') IS TRUE
        FROM booked_deals WHERE account_id IS NOT NULL GROUP BY account_id
        HAVING bool_or(amount > 0 AND close_date < '2024-06-01')""",
    )
    scored = customers.where("churn_probability BETWEEN 0 AND 1")
    assert_same_rows(scored.select("account_id", "churned"), expected)


def test_projection_outperforms_run_rate_baseline(large_sample):
    quarters = result(queries.project_quarter_end, large_sample)
    past = quarters[quarters.quarter_start < date(2025, 4, 1)]
    days = past.quarter_start.map(lambda start: 90 if start.month == 1 else 92)
    booked = past.booked_acv.astype(float)
    baseline = past.early_acv.astype(float) * days / 45
    assert (past.projected_acv - booked).abs().sum() < 0.4 * (
        baseline - booked
    ).abs().sum()


def test_projection_covers_every_region_without_data_leakage(awkward):
    quarter = Period(date(2025, 4, 1), date(2025, 6, 30))
    projected = quarter_end.project_quarter_end(awkward.bookings, quarter)
    expected = sql_rows(
        awkward,
        """SELECT region, coalesce(sum(amount) FILTER (close_date <= '2025-05-15'), 0),
            coalesce(sum(amount), 0)
        FROM (SELECT unnest(['AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH']) AS region)
        LEFT JOIN (SELECT * FROM booked_deals WHERE in_quarter) USING (region) GROUP BY region""",
    )
    assert_same_rows(
        projected.dropna().select("region", "early_acv", "booked_acv"), expected
    )
    altered = negate_amounts_from_date(awkward.bookings, date(2025, 5, 16))
    reprojected = quarter_end.project_quarter_end(altered, quarter)
    assert_same_rows(reprojected.drop("booked_acv"), projected.drop("booked_acv"))


def test_outlook_weights_only_deals_that_are_due_and_not_booked(spark):
    open_deals = cleaned(
        spark,
        OPEN_DEALS,
        "opp_id stage close_date",
        (1, "Commit", "6/1/25"),
        (2, "Commit", "6/1/25"),
        (None, "Prospect", "6/1/25"),
        (3, None, "6/1/25"),
        (4, "Commit", "7/1/25"),
    )
    win_probs = spark.createDataFrame(
        [("Keel", "Commit", 0.9), ("Keel", "Prospect", 0.2), ("Vane", "Commit", 0.5)],
        "product string, stage string, win_probability double",
    )
    bookings = cleaned(spark, BOOKINGS, "opp_id", (1,), (None,))
    targets = cleaned(
        spark, TARGETS, "region net_new_acv_target", ("AMER", "400"), ("EMEA", "0")
    )
    assert_same_rows(
        quarter_end.quarter_outlook(bookings, open_deals, targets, win_probs).drop(
            "product"
        ),
        [
            ("AMER", 200, 300, 110, 400, 310, Decimal("0.78")),
            ("EMEA", 0, 0, 0, 0, 0, None),
        ],
    )


def test_account_segments_form_compact_clusters(sample):
    customers = result(queries.segment_accounts, sample)
    expected = sql_rows(
        sample,
        """SELECT account_id, DATE '2025-06-02' - max(close_date), count(*), sum(amount)
        FROM booked_deals WHERE account_id IS NOT NULL AND amount > 0 AND close_date <= '2025-06-02'
        GROUP BY account_id""",
    )
    assert_same_rows([row[:4] for row in customers.itertuples(index=False)], expected)

    points = np.log(
        customers[["recency_days", "deals", "gross_acv"]].to_numpy(float) + [1, 0, 0]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = customers.cluster_id.to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.35 * (points**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_share_a_segment(spark, customers):
    bookings = cleaned(spark, BOOKINGS, "account_id", *zip(range(customers)))
    assert (
        collect_tuples(accounts.segment_accounts(bookings), "cluster_id")
        == [(0,)] * customers
    )


def get_products_by_account(data, condition):
    rows = sql_rows(
        data,
        f"""SELECT account_id, list(DISTINCT product) FROM booked_deals
        WHERE amount > 0 AND account_id IS NOT NULL AND product IS NOT NULL AND {condition}
        GROUP BY account_id""",
    )
    return {account: set(products) for account, products in rows}


def test_recommendations_outperform_popularity_baseline(large_sample):
    owned = get_products_by_account(large_sample, "close_date < '2025-01-01'")
    held_out = get_products_by_account(large_sample, "close_date >= '2025-01-01'")
    popularity = Counter(product for products in owned.values() for product in products)
    predictions = collect_tuples(
        queries.recommend_next_product(large_sample.spark, large_sample.path)
    )

    assert sorted(row[:2] for row in predictions) == sorted(
        (a, len(p)) for a, p in owned.items()
    )
    assert all(
        product in popularity.keys() - owned[account]
        for account, _, product in predictions
    )
    hits = sum(
        product in held_out.get(account, ()) for account, _, product in predictions
    )
    baseline_hits = sum(
        max(popularity.keys() - owned[account], key=popularity.get)
        in held_out.get(account, ())
        for account in owned
    )
    assert hits > 1.3 * baseline_hits


def test_recommendation_falls_back_to_full_catalog(spark):
    owned = {1: "AB", 2: "A", 3: "ABCD", 4: "C", 5: "D", 6: "D"}
    rows = [
        (account, product, "2024-01-01")
        for account in owned
        for product in owned[account]
    ]
    bookings = cleaned(spark, BOOKINGS, "account_id product_flag close_date", *rows)
    customers = raw(
        spark, ACCOUNTS, "account_id industry", (1, "Media"), (2, "Media"), (3, None)
    )
    assert_same_rows(
        accounts.recommend_next_product(bookings, customers, date(2025, 1, 1)),
        [(1, 2, "D"), (2, 1, "B"), (4, 1, "D"), (5, 1, "C"), (6, 1, "C")],
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_flags_injected_anomalies_regardless_of_frequency(spark, copies):
    # Generate normal deals, then five kinds of synthetic anomaly.
    rng = random.Random(0)
    prices = {"Keel": 100, "Vane": 10_000}
    rows = [
        (
            size,
            product,
            str(prices[product] * size * rng.uniform(0.7, 1.4)),
            *seller,
            "1/1/25",
        )
        for size in (1, 10)
        for product in prices
        for seller in [("Ada", "AMER", "Direct"), ("Bo", "EMEA", "Channel")] * 200
    ]
    anomaly_by_reason = {
        "amount": (1, "Keel", "10000", "Ada", "AMER", "Direct", "1/1/25"),
        "region": (1, "Keel", "100", "Ada", "EMEA", "Direct", "1/1/25"),
        "channel": (1, "Keel", "100", "Bo", "EMEA", "Direct", "1/1/25"),
        "product": (1, "keel", None, "Ada", "AMER", "Direct", "1/1/25"),
        "dates": (1, "Keel", "100", "Ada", "AMER", "Direct", "1/1/52"),
    }
    already_flagged = (1, "Keel", "900000", "Ada", "amer", "Direct", "1/1/25")
    columns = """account_id product_flag net_new_acv_usd reporting_manager reporting_region
        deal_type created_date"""
    anomalies = [*anomaly_by_reason.values()] * copies
    bookings = cleaned(spark, BOOKINGS, columns, *anomalies, already_flagged, *rows)
    customers = raw(spark, ACCOUNTS, "account_id segment", (1, "Small"), (10, "Large"))

    ranked = (
        suspects.flag_suspect_bookings(bookings, customers)
        .orderBy("suspect_rank")
        .collect()
    )
    assert [row.suspect_rank for row in ranked] == list(
        range(1, len(rows) + len(anomalies) + 1)
    )
    flagged = [row for row in ranked if row.is_suspect]
    assert flagged == ranked[: len(anomalies)]
    reasons = sorted((row.row_index, row.reason) for row in flagged)
    assert reasons == list(enumerate([*anomaly_by_reason] * copies))
    # The 100x outliers slightly inflate their own expected ACV.
    assert flagged[0].expected_acv == pytest.approx(
        100, rel=0.1 if copies == 1 else 0.25
    )


def test_flags_every_backdated_booking(large_sample):
    ranked = result(queries.flag_suspect_bookings, large_sample).set_index("row_index")
    dq_passed = sql_rows(
        large_sample,
        "SELECT row_index, close_date < created_date FROM clean_bookings WHERE dq_check = 'Pass'",
    )
    backdated = [row_index for row_index, is_backdated in dq_passed if is_backdated]
    assert len(ranked) == len(dq_passed) and len(backdated) > len(dq_passed) / 1000
    assert ranked.is_suspect[backdated].all()
    assert ranked.is_suspect.mean() < 0.05


def test_shortfall_is_attributed_to_underperforming_slices(spark):
    markets = [
        (region, product) for region in ("AMER", "EMEA") for product in ("Keel", "Vane")
    ]
    leaves = [
        (*market, manager, size)
        for market in markets
        for manager in "ABC"
        for size in (1, 2)
    ]

    def get_current_acv(region, product, manager, size):
        if (region, size) == ("EMEA", 2):
            return "0"
        return "60" if (product, manager) == ("Keel", "B") else "100"

    rows = [(*leaf, "1/1/25", "300") for leaf in leaves]
    rows += [(*leaf, "5/1/25", get_current_acv(*leaf)) for leaf in leaves]
    targets = [(*market, "600") for market in markets]
    keys = "reporting_region product_flag reporting_manager account_id"
    explained = shortfall.explain_target_shortfall(
        cleaned(spark, BOOKINGS, f"{keys} close_date net_new_acv_usd", *rows),
        cleaned(spark, OPEN_DEALS, keys, ("EMEA", "Keel", "A", 2)),
        cleaned(spark, TARGETS, "region product net_new_acv_target", *targets),
        raw(spark, ACCOUNTS, "account_id segment", (1, "Small"), (2, "Large")),
    )
    assert collect_tuples(
        explained, *explained.columns[:5], "shortfall", "coverage_ratio"
    ) == [
        (1, "EMEA", None, None, "Large", 600, Decimal("0.17")),
        (2, None, "Keel", "B", None, 120, 0),
        (3, None, None, None, None, 0, None),
    ]


def test_slices_sum_to_total_shortfall(sample):
    slices = result(queries.explain_target_shortfall, sample)
    ((target, booked),) = sql_rows(
        sample,
        """SELECT (SELECT sum(amount) FROM leaf_targets),
            (SELECT sum(amount) FROM booked_deals WHERE in_quarter)""",
    )
    assert list(slices.kind[-2:]) == [shortfall.REST, shortfall.UNTARGETED]
    assert slices.bookings.sum() == booked
    assert abs(slices.shortfall.sum() - (target - booked)) < Decimal("0.05")
