"""CSV landing: strict and tolerant reads, all-or-nothing replacement, missing files, reruns."""

import tempfile
from pathlib import Path

import pytest

from staylake.sources.csv import csv_scan_strict, csv_scan_tolerant, write_csv
from staylake.sources.ingest import ingest_sources, land_csv, load_event_calendar, table_row_counts
from staylake.sources.store import TableStore

# Made-up rows for the test: a multi-line quoted text with doubled quotes,
# a bad id, an extra field, a missing field and an empty quoted text.
DIRTY = 'k,d,t\n1,2020-01-01,"a\nb ""q"""\nx,2020-01-01,bad\n3,2020-01-01,a,extra\n4,2020-01-01\n5,2020-01-01,""\n'

HOSTS_OK = (
    "id,name,is_superhost,created_at,updated_at\n"
    '1,"Ada, Ltd ",t,2015-07-16 15:17:47,2021-01-06 18:35:58\n'
    "2,,f,2010-10-16 07:56:24,2021-03-07 12:11:56\n"
    '3,"Cy ""the host""",,2019-08-09 06:37:58,2021-02-27 11:05:18\n'
)
HOSTS_BAD = HOSTS_OK + "4x,Di,f,2018-02-16 22:47:34,2021-02-14 08:26:29\n"

REVIEWS = (
    "listing_id,date,reviewer_name,comments,sentiment\n"
    '10,2020-01-10,Ann,"good, ""really""\nsecond line", Positive \n'
    "11,2020-31-01,Bo,bad date,negative\n"
    "12,2020-01-11,Cy,fine,neutral\n"
)


def _write(tmp: Path, name: str, text: str) -> str:
    p = tmp / name
    p.write_text(text, encoding="utf-8")
    return str(p)


@pytest.fixture()
def tmp():
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_tolerant_scan_keeps_only_parsable_rows(spark, tmp):
    path = _write(tmp, "dirty.csv", DIRTY)
    store = TableStore(spark, str(tmp / "tables"))
    n = store.replace("dirty", csv_scan_tolerant(spark, path, "k long, d date, t string"), count=True)
    rows = sorted(store.read("dirty").collect())
    assert n == 2
    assert [r.k for r in rows] == [1, 5]
    assert rows[0].t == 'a\nb "q"'


def test_strict_load_fails_and_keeps_earlier_table(spark, tmp):
    store = TableStore(spark, str(tmp / "tables"))
    good = _write(tmp, "hosts.csv", HOSTS_OK)
    assert land_csv(spark, good, "raw_hosts", store, strict=True) == 3
    first = store.current_path("raw_hosts")
    bad = _write(tmp, "hosts_bad.csv", HOSTS_BAD)
    with pytest.raises(Exception):
        land_csv(spark, bad, "raw_hosts", store, strict=True)
    assert store.current_path("raw_hosts") == first
    rows = {r.id: r for r in store.read("raw_hosts").collect()}
    assert rows[1].name == "Ada, Ltd "
    assert rows[2].name is None
    assert rows[3].name == 'Cy "the host"'
    assert rows[3].is_superhost is None
    assert str(rows[1].created_at) == "2015-07-16 15:17:47"


def test_ingest_reports_counts_and_keeps_table_of_missing_file(spark, tmp):
    store = TableStore(spark, str(tmp / "tables"))
    files = {
        "raw_hosts": _write(tmp, "h.csv", HOSTS_OK),
        "raw_reviews": _write(tmp, "r.csv", REVIEWS),
        "raw_listings": str(tmp / "missing.csv"),
    }
    counts = {r.table_name: r.row_count for r in ingest_sources(spark, files, store).collect()}
    assert counts == {"raw_hosts": 3, "raw_listings": 0, "raw_reviews": 2}
    reviews = sorted(store.read("raw_reviews").collect())
    assert reviews[0].comments == 'good, "really"\nsecond line'
    assert reviews[0].sentiment == " Positive "
    # A rerun with the hosts file gone keeps the hosts table and gives the same reviews.
    files["raw_hosts"] = str(tmp / "gone.csv")
    again = {r.table_name: r.row_count for r in ingest_sources(spark, files, store).collect()}
    assert again == {"raw_hosts": 0, "raw_listings": 0, "raw_reviews": 2}
    assert store.read("raw_hosts").count() == 3
    assert sorted(store.read("raw_reviews").collect()) == reviews


def test_calendar_load_types_dates(spark, tmp):
    path = _write(tmp, "cal.csv", "full_moon_date\n2020-01-10\n2020-02-09\n")
    cal = load_event_calendar(spark, path, TableStore(spark, str(tmp / "tables")))
    assert cal.schema.simpleString() == "struct<full_moon_date:date>"
    assert sorted(str(r.full_moon_date) for r in cal.collect()) == ["2020-01-10", "2020-02-09"]


def test_row_counts_count_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x long")
    rows = table_row_counts({"a": df, "b": df.limit(1)}).collect()
    assert {r.table_name: r.row_count for r in rows} == {"a": 3, "b": 1}


def test_large_tables_are_written_to_several_csv_files(spark, tmp):
    rows = spark.range(0, 1_100_000, 1, 1).selectExpr("id", "if(id % 7 = 0, 'two\\nlines, \"quoted\"', null) text")
    write_csv(rows, f"{tmp}/rows")
    assert len(list((tmp / "rows").glob("*.csv"))) == 3
    back = csv_scan_strict(spark, f"{tmp}/rows", "id long, text string")
    assert back.exceptAll(rows).count() == 0 and back.count() == 1_100_000
