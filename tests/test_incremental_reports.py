"""Reports from pre-aggregated or merged figures equal the direct ones; windows and inferred types on made-up rows."""

import datetime as dt
import tempfile

import pytest

from staylake import jobs
from staylake.operators.relational import join_date_window
from staylake.plans import reports as R
from staylake.plans.figures import figures_for
from staylake.plans.listing_checks import update_check_history
from staylake.sources.ingest import land_csv_inferred
from staylake.sources.parts import PartedTable
from staylake.sources.raw import RawTables
from staylake.sources.store import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_stored_figures_answer_any_filter_like_the_direct_reports(spark, odd):
    store = _store(spark)
    jobs.filtered_report_figures(spark, odd, store)
    layers = jobs.build_layers(spark, odd)
    for room_types, price_range in [((), (0, 1000)), (("Private room", "Boat"), (85, 85)), (("Shared room",), (40, 300)), (("None",), (0, 5))]:
        s = jobs.Selection(layers, room_types, price_range)
        summary = R.selection_summary(s.listings, s.reviews, layers.bronze_full_moon_dates).first()
        labels = R.sentiment_kpis(s.reviews).first()
        events = layers.full_moon_reviews.join(s.listing_ids, "listing_id", "left_semi").count()
        found = figures_for(store.read("filter_figures"), room_types, price_range).first()
        assert (found.listings, found.reviews, found.event_reviews, found.labelled) == (
            summary.listings, summary.reviews, events, labels.labelled), room_types
        for name in ("avg_price", "avg_rating"):
            assert found[name] == (None if summary[name] is None else pytest.approx(summary[name]))
        assert found.positive_pct == pytest.approx(labels.positive_pct)
    with pytest.raises(ValueError):
        figures_for(store.read("filter_figures"), (), (0, 7))


def test_check_history_is_the_same_however_the_feed_is_cut(spark, sf0001):
    raw, once, parts = RawTables(spark, sf0001), _store(spark), _store(spark)
    expected = update_check_history(once, raw.raw_listings, raw.listing_changes)
    for some in ("change_id % 3 = 1", "change_id % 2 = 0", "true"):  # later changes first, and some of them again
        found = update_check_history(parts, raw.raw_listings, raw.listing_changes.where(some))
    assert expected.exceptAll(found).isEmpty() and found.exceptAll(expected).isEmpty()
    before = parts.current_path("listing_check_history")
    update_check_history(parts, raw.raw_listings, raw.listing_changes)
    assert parts.current_path("listing_check_history") == before
    folders = PartedTable(parts, "listing_check_steps").folders
    event = raw.listing_changes.limit(1).selectExpr("change_id + 10000000 as change_id", "* except (change_id)")
    update_check_history(parts, raw.raw_listings, event)
    after = PartedTable(parts, "listing_check_steps").folders
    assert sum(after[p] != folders[p] for p in folders) == 1


@pytest.mark.parametrize("before, after", [(0, 0), (0, 1), (3, 0), (30, 60), (0, 365), (1825, 1825)])
def test_event_windows_of_any_length(spark, before, after):
    day = lambda n: dt.date(1969, 11, 1) + dt.timedelta(n)
    rows = [(i, day(i * 37 % 5000)) for i in range(300)] + [(999, None)]
    events = [day(i * 29) for i in range(120)]
    facts = spark.createDataFrame(rows, "id int, review_date date")
    joined = join_date_window(facts, spark.createDataFrame([(e,) for e in events], "full_moon_date date"), before=before, after=after)
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
    expected = [(i, d, e) for i, d in rows if d for e in events if -before <= (d - e).days <= after]
    assert sorted(map(tuple, joined.collect())) == sorted(expected)


def test_inferred_types_take_every_record_into_account(spark, tmp_path):
    path, store = tmp_path / "made_up.csv", _store(spark)
    rows = ["number,big,plain,day,time,text,void,flag", '1,9223372036854775807,1.5,2020-02-29,2020-01-01 10:00:00,"a,""b""\nc","",t']
    rows += ["-2,1,+2,2021-01-01,2020-01-01 24:00:01,$5.00,,f"] * 50
    path.write_text("\n".join([*rows, "+3,9223372036854775808,3,,,2020,,"]) + "\n")
    report = land_csv_inferred(spark, str(path), "made_up", store).collect()
    assert [(r.column_name, r.position, r.data_type, r.filled) for r in report] == [
        ("number", 1, "bigint", 52), ("big", 2, "double", 52), ("plain", 3, "double", 52), ("day", 4, "date", 51),
        ("time", 5, "string", 51), ("text", 6, "string", 52), ("void", 7, "string", 0), ("flag", 8, "string", 51)]
    landed = store.read("made_up")
    assert [t for _, t in landed.dtypes] == ["bigint", "double", "double", "date", "string", "string", "string", "string"]
    assert landed.where("day = '2020-02-29'").first().text == 'a,"b"\nc' and landed.count() == 52
    path.write_text("number,other\n1,2\n3\n")
    with pytest.raises(Exception):
        land_csv_inferred(spark, str(path), "made_up", store)
    assert store.read("made_up").count() == 52
