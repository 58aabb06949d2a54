"""Layer models and reports on the hand-built edge fixture."""

import pytest
from pyspark.sql import functions as F

from staylake.functions import columns as C
from staylake.jobs import Selection
from staylake.operators.relational import hashed_side, join_date_window
from staylake.plans import layers as L
from staylake.plans import quality as Q
from staylake.plans import reports as R
from tests.edge_fixture import tables


@pytest.fixture(scope="module")
def gold(spark):
    return L.Layers.from_raw(*tables(spark))


def test_row_counts(gold):
    assert gold.silver_listings.count() == 5
    assert gold.silver_reviews.count() == 7
    assert gold.fact_reviews.count() == 6
    assert gold.full_moon_reviews.count() == 3


def test_reviews_are_not_sorted_to_join_listings(spark, gold, monkeypatch):
    monkeypatch.setattr("staylake.operators.relational.estimated_bytes", lambda df: 1 << 40)
    selection = Selection(L.Layers.from_raw(*tables(spark)))
    for reviews in (selection.reviews, selection.events):
        plan = reviews._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort [listing_id" not in plan and "Sort [host_id" not in plan
    assert selection.layers.fact_reviews.count() == 6
    two = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert two.join(hashed_side(two.distinct(), max_bytes=-1), "k").count() == 3


def test_dim_listings(gold):
    rows = {r.listing_id: r for r in gold.dim_listings.collect()}
    assert sorted(rows) == [10, 11, 12, 13, 16]
    r = rows[10]
    assert (r.host_name, r.price, r.minimum_nights, r.number_of_reviews) == ("Ada", 100.0, 1, 3)
    assert (r.positive_reviews, r.negative_reviews, r.neutral_reviews, r.review_scores_rating) == (2, 0, 1, 4.33)
    assert (rows[11].price, rows[11].minimum_nights, rows[11].review_scores_rating) == (1250.0, 30, 1.0)
    assert (rows[12].host_name, rows[12].price, rows[12].minimum_nights) == ("Anonymous", None, None)
    assert (rows[12].number_of_reviews, rows[12].positive_reviews, rows[12].review_scores_rating) == (1, 0, None)
    assert (rows[13].host_name, rows[13].is_superhost, rows[13].review_scores_rating) == (None, None, None)
    r = rows[16]
    assert (r.number_of_reviews, r.positive_reviews, r.avg_sentiment, r.first_review) == (0, None, None, None)


def test_dim_hosts(gold):
    rows = {r.host_id: r for r in gold.dim_hosts.collect()}
    assert (rows[1].total_listings, rows[1].avg_price, rows[1].total_reviews, rows[1].is_multi_host) == (
        2, 675.0, 4, True)
    assert (rows[2].host_name, rows[2].total_listings, rows[2].avg_price, rows[2].total_reviews) == (
        "Anonymous", 1, None, 1)
    assert (rows[3].total_listings, rows[3].avg_price, rows[3].total_reviews, rows[3].is_superhost) == (
        0, None, None, False)
    assert (rows[4].total_listings, rows[4].avg_price, rows[4].total_reviews) == (1, 500.0, 0)


def test_headline_figures(gold):
    k = R.headline_kpis(gold.dim_listings, gold.fact_reviews).first()
    assert k.avg_price == pytest.approx(472.5) and k.avg_rating == pytest.approx(2.665)
    s = R.host_flag_shares(gold.dim_hosts).first()
    assert (s.superhost_pct, s.multi_host_pct) == (25.0, 25.0)
    assert R.event_review_share(gold.full_moon_reviews, gold.fact_reviews).first().event_pct == 50.0


def test_default_selection(gold):
    sel = Selection(gold)
    assert tuple(R.price_bounds(gold.dim_listings).first()) == (40.0, 1000.0)
    assert sorted(r.listing_id for r in sel.listings.collect()) == [10, 13, 16]
    assert sel.reviews.count() == 4 and sel.events.count() == 2
    k = R.sentiment_kpis(sel.reviews).first()
    assert k.labelled == 3 and k.positive_pct == pytest.approx(200 / 3) and k.neutral_pct == pytest.approx(100 / 3)
    e = R.event_vs_overall_sentiment(sel.reviews, gold.bronze_full_moon_dates).first()
    assert e.event_avg == pytest.approx(0.5) and e.overall_avg == pytest.approx(2 / 3)


def test_empty_selection_gives_zero_means_and_no_groups(gold):
    sel = Selection(gold, price_range=(5000.0, 6000.0))
    e = R.event_vs_overall_sentiment(sel.reviews, gold.bronze_full_moon_dates).first()
    assert (e.event_reviews, e.event_avg, e.reviews, e.overall_avg) == (0, 0.0, 0, 0.0)
    assert R.room_type_mix(sel.listings).count() == 0
    f = R.price_five_number(sel.listings).first()
    assert f.listings == 0 and f.median is None
    assert R.sentiment_kpis(sel.reviews).first().positive_pct == 0.0


def test_room_type_filter_and_histogram_edge(gold):
    sel = Selection(gold, room_types=["Boat"])
    assert [r.listing_id for r in sel.listings.collect()] == [16]
    h = R.price_histogram(Selection(gold).listings).collect()
    assert {(r.bin, r.listings) for r in h} == {(11, 1), (5, 1), (50, 1)}


def test_quality_report_flags_exactly_three(gold):
    rep = Q.quality_report({n: getattr(gold, n) for n in Q.RULES}).collect()
    assert len(rep) == 33
    failing = sorted((r.table_name, r.column_name, r.check_name) for r in rep if not r.passed)
    assert failing == [
        ("silver_listings", "minimum_nights", "not_null"),
        ("silver_listings", "price", "not_null"),
        ("silver_listings", "room_type", "accepted_values"),
    ]


def test_window_join_equals_between_join(spark, gold):
    # Overlapping windows: one review may match two events, once each.
    cal = spark.createDataFrame([("2020-01-10",), ("2020-01-11",), ("2020-02-09",)], "d string").select(
        F.col("d").cast("date").alias("full_moon_date"))
    rev = gold.silver_reviews
    fast = join_date_window(rev, cal, before=1, after=2)
    slow = rev.join(cal, F.col("review_date").between(F.date_sub("full_moon_date", 1),
                                                      F.date_add("full_moon_date", 2)))
    assert sorted(fast.collect()) == sorted(slow.select(*fast.columns).collect())


def test_window_join_plans_an_equi_join(gold):
    plan = gold.full_moon_reviews._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Join [review_date" in plan.replace("SortMergeJoin", "Join").replace(
        "BroadcastHashJoin", "Join")


def test_window_join_broadcasts_the_small_calendar(spark, sf0001):
    from staylake.jobs import build_layers

    plan = build_layers(spark, sf0001).full_moon_reviews._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin [review_date" in plan


def test_no_python_udfs_in_report_plans(gold):
    sel = Selection(gold)
    for df in [R.room_type_stats(sel.listings), R.event_lift_by_room_type(sel.reviews, gold.bronze_full_moon_dates),
               gold.dim_hosts, R.price_box_stats(sel.listings)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_results_survive_repartitioning(spark):
    hosts, listings, reviews, cal = tables(spark)
    a = L.Layers.from_raw(hosts, listings, reviews, cal)
    b = L.Layers.from_raw(hosts.repartition(3), listings.repartition(4), reviews.repartition(5), cal)
    for name in ["dim_listings", "dim_hosts", "fact_reviews", "full_moon_reviews"]:
        assert sorted(getattr(a, name).collect()) == sorted(getattr(b, name).collect())


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("$1,250.00", 0, "t", " Positive ", 1.025), ("ask", None, "T", "NEGATIVE", None),
         ("€85", 99, None, "mixed", 0.125), ("", -3, "", None, 2.5), ("-5", 30, "f", "\tneutral", -1.0)],
        "p string, n int, f string, s string, x double")
    rows = df.select(
        C.parse_money("p").alias("price"), C.clamp("n").alias("nights"), C.flag_to_boolean("f").alias("flag"),
        C.normalize_label("s").alias("label"), C.label_to_score(C.normalize_label("s")).alias("score"),
        C.round_half_even("x", 2).alias("even"), C.score_to_rating("x").alias("rating"),
    ).collect()
    assert [r.price for r in rows] == [1250.0, None, None, None, -5.0]
    assert [r.nights for r in rows] == [1, None, 30, 1, 30]
    assert [r.flag for r in rows] == [True, False, False, False, False]
    assert [r.label for r in rows] == ["positive", "negative", "mixed", None, "\tneutral"]
    assert [r.score for r in rows] == [1, -1, None, None, None]
    assert [r.even for r in rows] == [1.02, None, 0.12, 2.5, -1.0]
    assert rows[4].rating == 1.0 and rows[1].rating is None


def test_one_pass_event_figures_equal_event_facts_with_overlapping_windows(spark):
    hosts, listings, reviews, _ = tables(spark)
    # Made-up calendar whose windows overlap on 2020-01-11.
    cal = spark.createDataFrame([("2020-01-10",), ("2020-01-11",), ("2020-02-09",)], "d string").select(
        F.col("d").cast("date").alias("full_moon_date"))
    g = L.Layers.from_raw(hosts, listings, reviews, cal)
    sel = Selection(g)
    one = R.event_vs_overall_sentiment(sel.reviews, g.bronze_full_moon_dates).first()
    events = sel.events
    assert one.event_reviews == events.count()
    expected = events.agg(F.avg("sentiment_score")).first()[0]
    assert one.event_avg == pytest.approx(expected)
    summary = R.selection_summary(sel.listings, sel.reviews, g.bronze_full_moon_dates).first()
    assert summary.event_reviews == events.count() and summary.reviews == sel.reviews.count()


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf0001):
    from staylake import jobs

    plan = jobs.review_coverage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "raw_reviews.parquet" in line]
    assert scans and all("reviewer_name" not in s and "sentiment" not in s for s in scans)
    assert all("IsNotNull(date)" in s for s in scans)


def test_host_concentration_with_ties_and_a_dominant_host(spark):
    # Made-up host portfolio: one host with a third of all listings, ties at the 10% cut.
    counts = [100] + [20] * 5 + [2] * 44 + [1] * 50 + [0] * 7
    hosts = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "host_id bigint, total_listings bigint")
    r = R.host_portfolio_concentration(hosts).first()
    total = sum(counts)
    assert (r.hosts, r.listings, r.top1pct_hosts, r.top10pct_hosts) == (100, total, 1, 10)
    assert r.top1pct_listing_share == pytest.approx(100 * 100 / total)
    assert r.top10pct_listing_share == pytest.approx(100 * (100 + 5 * 20 + 4 * 2) / total)
    assert r.pro_host_listing_share == pytest.approx(100 * 200 / total)
    empty = R.host_portfolio_concentration(hosts.where("total_listings > 1000")).first()
    assert (empty.hosts, empty.listings, empty.top1pct_listing_share, empty.pro_host_listing_share) == (0, 0, 0.0, 0.0)
