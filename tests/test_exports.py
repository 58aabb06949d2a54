"""Export record parsing, quarantine, incremental loading and the export stream."""

import tempfile

from staylake.functions.columns import normalize_label, parse_money
from staylake.sources.store import TableStore
from staylake.streaming import review_exports
from staylake.streaming.review_exports import ingest_export_stream

HEADER = "listing_id,date,reviewer_name,comments,sentiment"
# Made-up export records for the test, valid and malformed.
RECORDS = [
    ('1,2022-01-01,Ann,"good, ""really""\nnew line", Positive ', True),
    ("2,2021-12-30,Bo,plain text,neutral", True),
    ("3,,Cy,no date,positive", True),
    (",2022-01-02,Di,no listing,", True),
    ("-4,2022-01-02,Ed,,negative", True),
    ("5,2022-01-02,Fa,six,fields,positive", False),
    ("6,2022-01-02,Gi,four fields", False),
    ("7x,2022-01-02,Ha,bad id,positive", False),
    ("8,31/01/2022,Io,bad date,positive", False),
    ("9,2022-02-30,Jo,no such day,positive", False),
    ('10,2022-01-02,Ka,"unclosed,positive', False),
    ("11,2022-01-02,Li,a,positive;11,2022-01-02,Li,a,positive", False),
    ("99999999999999999999,2022-01-02,Mo,too big,positive", False),
    ('12,2022-01-02,Na,x"y,positive', False),
]


def _exports(spark, files):
    rows = []
    for f, recs in files.items():
        rows.append((f, 0, HEADER))
        rows += [(f, i + 1, r) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, "export_file string, record_no bigint, record string")


def test_backlog_takes_few_batches(spark, tmp_path, monkeypatch):
    """However many files wait, the number of batches is bounded (the records are made up)."""
    monkeypatch.setattr(review_exports, "BACKLOG_BATCHES", 2)
    exports = _exports(spark, {f"exports/2022-01-{d:02d}/r-0000.csv": [f"{d},2022-01-01,Ann,text,positive"]
                               for d in range(1, 7)})
    exports.repartitionByRange(6, "export_file").write.parquet(f"{tmp_path}/landing")
    assert review_exports.landed_files(spark, f"{tmp_path}/landing") == 6
    assert review_exports.landed_files(spark, f"{tmp_path}/nothing/*") == 0
    store = TableStore(spark, f"{tmp_path}/tables")
    clean = ingest_export_stream(spark, f"{tmp_path}/landing", store, f"{tmp_path}/cp", files_per_batch=1)
    assert clean.count() == 6
    assert sorted(f.name for f in (tmp_path / "cp/commits").iterdir() if f.name.isdigit()) == ["0", "1"]
