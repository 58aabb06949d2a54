"""The corpus pipeline's stages on rows that were loaded more than once."""

import os

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies, keep_good
from staylake.llm.tables import SMALL, stored


@pytest.mark.parametrize(("stage", "kept"), [(drop_exact_copies, 2), (drop_near_copies, 1)])
def test_one_row_of_each_group_stays(spark, stage, kept):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (2, "a b c"), (None, "a b c"),
            (None, "d e f"), (None, "d e f"), (5, "g h i"), (5, "g h i"), (5, "j k l")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == [
        (kept, "a b c"), (None, "d e f"), (5, "g h i"), (5, "j k l")]


def test_quality_stage_leaves_columns_as_they_are(spark, tmp_path):
    rows = [(i, "Fine words here." if i % 2 else "BAD $$$ !!! $$$", "en", "s", 15, float(i)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _quality double")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(map(tuple, keep_good(spark, docs, str(tmp_path)).collect())) == rows[1::2]


def test_higher_level_takes_less_disk(spark):
    """The texts are made up."""
    docs = spark.range(0, 20000, 1, 1).selectExpr("concat_ws(' ', transform(sequence(1, 40), i -> hash(id, i) % 900)) as text")
    size = lambda table: sum(os.path.getsize(file.removeprefix("file:")) for file in table.inputFiles())
    small = stored(docs, "small", SMALL)
    assert size(small) < 0.98 * size(stored(docs, "usual"))
    assert small.exceptAll(docs).isEmpty() and small.count() == 20000
