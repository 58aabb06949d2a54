"""DuckDB SQL stating what each report returns, used to test the Spark plans.

``sql/_layers.sql`` defines the silver, gold and selection tables as common
table expressions over the raw tables; every other file in ``sql/`` is the
SELECT of one report, named after it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def layer_ctes() -> str:
    return (SQL_DIR / "_layers.sql").read_text()


def query_sql(name: str) -> str:
    """Full DuckDB statement for one report: the layer CTEs, then its SELECT."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {layer_ctes()}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_sql() -> dict[str, str]:
    return {name: query_sql(name) for name in names()}


def run_duckdb(name: str, data_dir: str, tables=("raw_hosts", "raw_listings", "raw_reviews", "full_moon_dates",
                                                 "review_exports", "listing_changes", "partner_reviews",
                                                 "language_words")):
    """Run one report's SQL in DuckDB over ``<data_dir>/<table>.parquet``; returns a list of dicts."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query_sql(name))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]
