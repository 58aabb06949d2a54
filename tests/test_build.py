"""Materialised builds: reruns are identical, bronze copies raw, stored and lazy checks agree."""

import tempfile

import pytest

from staylake import jobs
from staylake.plans import layers as L
from staylake.plans import quality as Q
from staylake.plans.build import StoredLayers, build_all_layers, build_bronze_layer
from staylake.plans.dashboard import SAMPLE, dashboard_reports
from staylake.plans.refresh import refresh_gold
from staylake.sources.parts import PartedTable
from staylake.sources.raw import RawTables
from staylake.sources.store import TableStore
from tests.edge_fixture import tables


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_rebuild_gives_identical_tables_and_counts(spark):
    raw = tables(spark)
    store = _store(spark)
    first = _sorted(build_all_layers(spark, *raw, store).collect())
    snapshot = {name: _sorted(getattr(StoredLayers(store), name).collect()) for name in L.TABLE_ORDER}
    second = _sorted(build_all_layers(spark, *raw, store).collect())
    assert first == second
    assert [r.table_name for r in build_all_layers(spark, *raw, store).collect()] == L.TABLE_ORDER
    for name in L.TABLE_ORDER:
        assert _sorted(store.read(name).collect()) == snapshot[name], name
    counts = dict((r.table_name, r.row_count) for r in first)
    assert counts["silver_listings"] == 5 and counts["fact_reviews"] == 6 and counts["full_moon_reviews"] == 3


def test_bronze_copies_raw_rows(spark):
    hosts, listings, reviews, cal = tables(spark)
    store = _store(spark)
    counts = {r.table_name: r.row_count for r in build_bronze_layer(spark, hosts, listings, reviews, cal, store)
              .collect()}
    assert counts == {"bronze_hosts": 4, "bronze_listings": 7, "bronze_reviews": 11, "bronze_full_moon_dates": 2}
    assert _sorted(store.read("bronze_reviews").collect()) == _sorted(reviews.collect())
    assert store.read("bronze_listings").columns == listings.columns


def test_checks_over_stored_tables_equal_checks_over_lazy_layers(spark):
    raw = tables(spark)
    store = _store(spark)
    build_all_layers(spark, *raw, store)
    lazy = L.Layers.from_raw(*raw)
    expected = Q.quality_report({n: getattr(lazy, n) for n in Q.RULES})
    assert _sorted(jobs.quality_report(spark, store).collect()) == _sorted(expected.collect())


def test_published_reports_come_from_stored_tables_and_equal_those_from_raw(spark, sf0001):
    store = _store(spark)
    published = jobs.publish_dashboard_reports(spark, sf0001, store)
    assert published.count() == published.select("report", "row_key", "measure").distinct().count()
    stored = dashboard_reports(jobs.default_selection(spark, store))
    for name, report in stored.items():
        assert all(store.root in path for path in report.inputFiles()), name
        expected = _sorted(getattr(jobs, name)(spark, sf0001).collect())
        got = _sorted(store.read(f"report_{name}").collect())
        assert [[pytest.approx(x) if isinstance(x, float) else x for x in row] for row in expected] == [list(r) for r in got], name
    reported = {r.report for r in published.select("report").distinct().collect()}
    assert reported == set(stored) - {SAMPLE}
    row = published.where("report = 'top_hosts' and row_key = '1' and measure = 'is_superhost'").first()
    assert row.number is None and row.text in ("true", "false")


def test_feeds_in_several_runs_give_the_same_gold_tables_as_in_one(spark, sf0001):
    raw, base = RawTables(spark, sf0001), jobs.build_layers(spark, sf0001)
    once, parts = _store(spark), _store(spark)
    assert refresh_gold(once, base, raw.listing_changes, raw.review_exports)
    late_first = ["change_id % 2 = 1", "change_id % 3 = 0", "true"]  # the later runs repeat events of the earlier ones
    for i, some in enumerate(late_first):
        refresh_gold(parts, base, raw.listing_changes.where(some),
                     raw.review_exports.where(f"record_no = 0 or record_no % 3 >= {2 - i}"))
    for name in ("dim_listings", "dim_hosts", "fact_reviews", "full_moon_reviews"):
        one, several = once.read(name), parts.read(name)
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty(), name
    before = parts.current_path("fact_reviews")
    assert not refresh_gold(parts, base, raw.listing_changes, raw.review_exports)
    assert parts.current_path("fact_reviews") == before


GOLD = ("dim_listings", "dim_hosts", "fact_reviews", "full_moon_reviews")


def test_one_change_and_one_review_rewrite_only_their_parts(spark, sf0001):
    raw, base, store = RawTables(spark, sf0001), jobs.build_layers(spark, sf0001), _store(spark)
    refresh_gold(store, base, raw.listing_changes, raw.review_exports)
    before = {name: PartedTable(store, name).folders for name in GOLD}
    state = store.read("dim_listings").where("price is not null and number_of_reviews > 2").orderBy("listing_id").first()
    event = raw.listing_changes.where("op = 'upsert'").limit(1).selectExpr(
        "10000000L as change_id", f"{state.listing_id}L as id", "op", "listing_url", "name", "'Hotel room' as room_type",
        "minimum_nights", f"{state.host_id}L as host_id", "'$77.00' as price", "timestamp_ntz'2030-01-01' as updated_at")
    # A record made up for the test, about another listing.
    other = store.read("dim_listings").where(f"listing_id > {state.listing_id}").orderBy("listing_id").first()
    record = spark.createDataFrame([("exports/2030-01-01/reviews-0001.csv", 1, f"{other.listing_id},2021-05-26,Ann,Fine,positive")],
                                   raw.review_exports.schema)
    assert refresh_gold(store, base, event, record)
    after = {name: PartedTable(store, name).folders for name in GOLD}
    changed = {name: {p for p in after[name] if after[name][p] != before[name].get(p)} for name in GOLD}
    assert 1 <= len(changed["dim_listings"]) <= 2 and changed["fact_reviews"] == changed["dim_listings"]
    assert changed["full_moon_reviews"] <= changed["dim_listings"] and len(changed["dim_hosts"]) <= 2 < len(after["dim_hosts"])

    whole = _store(spark)
    refresh_gold(whole, base, raw.listing_changes.unionByName(event), raw.review_exports.unionByName(record))
    for name in GOLD:
        one, several = whole.read(name), store.read(name)
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty(), name
    row = store.read("dim_listings").where(f"listing_id = {state.listing_id}").first()
    assert (row.price, row.room_type) == (77.0, "Hotel room")


def test_refresh_makes_up_for_one_that_failed(spark, sf0001, monkeypatch):
    raw, base, store, whole = RawTables(spark, sf0001), jobs.build_layers(spark, sf0001), _store(spark), _store(spark)
    refresh_gold(store, base, raw.listing_changes.where("change_id % 2 = 0"), raw.review_exports.where("record_no < 3"))
    with monkeypatch.context() as broken:
        broken.setattr(L, "fact_reviews", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_gold(store, base, raw.listing_changes, raw.review_exports)
    assert refresh_gold(store, base, raw.listing_changes.limit(0), raw.review_exports.limit(0))
    refresh_gold(whole, base, raw.listing_changes, raw.review_exports)
    for name in GOLD:
        one, several = whole.read(name), store.read(name)
        assert one.exceptAll(several).isEmpty() and several.exceptAll(one).isEmpty(), name


def test_parts_are_replaced_extended_and_merged(spark):
    table = PartedTable(_store(spark), "numbers")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "value long, _part long")
    table.change(rows((1, 1), (2, 2), (3, 3)), notes={"a": 1})
    table.change(rows((4, 2)))
    table.change(rows((5, 3)), replaced=[3, 1], made_from={3: "x"})
    again = PartedTable(table.store, "numbers")
    assert sorted(r.value for r in again.read().collect()) == [2, 4, 5] == sorted(r.value for r in table.store.read("numbers").collect())
    assert (again.made_from, again.notes, sorted(r.value for r in again.read([2, 9]).collect())) == ({3: "x"}, {"a": 1}, [2, 4])
    for i in range(25):
        table.change(rows((10 + i, 2)))
    assert len(table.folders[2]) < 20 and table.read([2]).count() == 27
    table.change(rows().limit(0), replaced=[2, 3])
    assert table.store.read("numbers").count() == 0 and table.store.read("numbers").columns == ["value"]
