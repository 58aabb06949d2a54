"""Encoding, packing, scoring, classification, licences and revisits on small tables."""

import datetime as dt
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylake.llm import licenses, ppm, quality
from staylake.llm.bpe import codec, decode_ids, default_vocabulary, encode_texts
from staylake.llm.licenses import MIT, known_licenses, scan_licenses, stated_licenses
from staylake.llm.packing import pack_documents
from staylake.llm.quality import score_quality, train_quality
from staylake.llm.revisits import canonical_url, resolve_revisits

ODD_TEXTS = [None, "", " ", "a  b\n\n c's 'll!'s", "x<|endoftext|>y", "　    é1\x85", "字😀 \x00\x1c", "word " * 20_000]


def test_encoding_equals_the_tokenizers_library(spark):
    path = default_vocabulary()
    library = Tokenizer.from_file(path)
    table = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string").withColumn("token_ids", F.lit(1))
    found = decode_ids(encode_texts(table, path), path).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    rng = np.random.default_rng(5)
    parts = [" ", "\n", "\t", "a", "'s", "'", "!", "é", "1", "　", "字", "ll", "-", ",", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert np.frombuffer(codec(path).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_loses_no_token_and_pads_little(spark):
    path = default_vocabulary()
    texts = ODD_TEXTS + [f"text {i} " * (i % 40) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    pieces = pack_documents(table, path, size=128, open_sequences=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        tokens = codec(path).encode(text) + np.array([1], "<u4").tobytes()
        assert b"".join(bytes(p.tokens) for p in own) == tokens
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) <= 128
    assert sum(p.length for p in pieces) / (128 * len(by_sequence)) > 0.9
    assert pack_documents(table.where("doc_id < 0"), path).count() == 0


def brute_force_ppm(texts, training, order):
    """Log10 probability of each text by walking from the longest context to the shortest."""
    trie = defaultdict(lambda: defaultdict(int))
    steps = lambda t: [((b" " * order + t)[i:i + order], t[i]) for i in range(len(t))]
    for text in training:
        for context, byte in steps(text):
            for start in range(len(context) + 1):
                trie[context[start:]][byte] += 1
    result = []
    for text in texts:
        score = 0.0
        for context, byte in steps(text):
            excluded = set()
            for start in range(len(context) + 1):
                seen = {b: n for b, n in trie[context[start:]].items() if b not in excluded and n}
                if not seen:
                    continue
                total = sum(seen.values())
                if byte in seen:
                    score += np.log10((seen[byte] - 0.5) / total)
                    break
                score += np.log10(len(seen) / (2 * total))
                excluded |= set(seen)
            else:
                score -= np.log10(ppm.SYMBOLS - len(excluded))
        result.append(score)
    return result


def test_scores_match_a_brute_force_trie(spark):
    texts = ["the cat sat", "The hat", "that cat", None, "", "a theatre", "zebra", "the the the", "sat the cat"]
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in ppm.score_texts(table, F.col("doc_id") < 5, F.lit("en"), order=3).collect()}
    tokens = [(t or "").lower().encode().split() + [b""] for t in texts]
    counts = defaultdict(int)
    for own in tokens[:5]:
        for w in own:
            counts[w] += 1
    running = [b" ".join(own) + b" " for own in tokens]
    scores = brute_force_ppm(running, running[:5], 3)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        assert np.isclose(found[i].score, scores[i])  # both models saw the same texts
        assert np.isclose(found[i].base_score, sum(np.log10((counts.get(w, 0) + .1) / (total + .1 * (len(counts) + 1)))
                                                   for w in own))
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), total)
    assert found[0].score > found[8].score + 0.1  # the same words in another order
    assert ppm.score_texts(table.where("doc_id < 0"), F.lit(True), F.lit(None)).count() == 0


def test_scores_mix_the_common_model_with_that_of_a_text_s_kind(spark):
    rows = [(0, "the cat sat", "en"), (1, "le chat dort", "fr"), (2, "the hat", "en"), (2, "the hat", "en"),
            (3, "le hat", "fr"), (None, "that chat", None), (5, None, "fr"), (6, "sat " * 30_000, "en")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, gram int, block string")
    trains = F.col("doc_id") < 3
    found = {r.doc_id: r for r in ppm.score_texts(table.repartition(3), trains, F.col("lang"), order=3).collect()}
    running = [b" ".join((t or "").encode().split() + [b""]) + b" " for _, t, _ in rows]
    learnt = [i for i, r in enumerate(rows) if r[0] is not None and r[0] < 3]
    common = brute_force_ppm(running, [running[i] for i in learnt], 3)
    for kind in ("en", "fr", None):
        own = [i for i in learnt if rows[i][2] == kind]
        special = brute_force_ppm(running, [running[i] for i in own], 3)
        share = np.log10((len(own) + 1) / (len(learnt) + 3))
        for i, row in enumerate(rows):
            if row[2] == kind:
                expected = np.logaddexp(common[i] * np.log(10), (special[i] + share) * np.log(10)) / np.log(10) - np.log10(2)
                assert np.isclose(found[row[0]].score, expected)


def test_held_out_texts_score_better_than_by_word_frequency(spark, data_root):
    scores = ppm.document_scores(spark, str(data_root / "sf0.01")).where("held_out")
    total = scores.agg(F.sum("score").alias("ppm"), F.sum("base_score").alias("base")).first()
    assert total.ppm > total.base


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = train_quality(docs, labels.where(~test))
    judged = score_quality(docs, model).join(labels.where(test).select("doc_id", F.col("quality").alias("good")), "doc_id")
    right = judged.agg(F.avg(((F.col("quality") >= 0.5) == (F.col("good") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_quality_can_depend_on_words_alone(spark):
    # Made-up words of one length: good and bad documents differ in nothing but which ones they use.
    rng = np.random.default_rng(6)
    words = np.array(["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(600)])
    rows = [(i, " ".join(rng.choice(words[i % 2::2], 60)), "en", f"s{i % 5}", 359, i % 2, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good int, content string")
    model = train_quality(docs, docs.where("doc_id < 2000").selectExpr("doc_id", "good as quality"))
    right = score_quality(docs, model).where("doc_id >= 2000").agg(F.avg(((F.col("quality") >= 0.5) == (F.col("good") == 1)).cast("double")))
    assert right.first()[0] > 0.95


def test_few_quality_labels_among_many_rows_are_all_used(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 20)
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'Fine words', 'BAD $$$') as text",
                                        "'en' as lang", "'s' as source", "10L as n_chars")
    labels = docs.selectExpr("doc_id", "if(doc_id < 10, cast(doc_id % 2 = 0 as int), null) as quality")
    assert train_quality(docs, labels) is not None


def test_the_surest_of_all_unlabelled_documents_are_handed_over(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 40)
    rng = np.random.default_rng(5)
    figures = [(rng.normal(size=2).tolist(), [float(i)], i) for i in range(3000)]
    pool = quality.Unlabelled(spark.createDataFrame(figures, "content array<double>, metadata array<double>, order long"))
    x = rng.normal(size=(200, 2))
    model = quality.Logistic(x, (x[:, 0] > 0).astype(float))
    logit = model.logit(np.array([f[0] for f in figures]))
    best = np.argsort(-logit, kind="stable")
    assert pool.surest(model, 0, 1)[:, 0].tolist() == best[:2].tolist()
    assert pool.surest(model, 0, 1)[:, 0].tolist() == best[2:4].tolist()
    assert pool.surest(model, 0, 0)[:, 0].tolist() == best[::-1][:2].tolist()


def test_quality_of_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, "", "en", "s", 0), (None, "Fine words here.", "en", "s", -3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert train_quality(table, labels) is None
    assert {r.quality for r in score_quality(table, None).collect()} == {1.0}
    assert score_quality(table.where("doc_id > 5"), None).count() == 0


def test_license_texts_match_despite_variants(spark):
    variant = "Copyright (c) 2020 Someone Else\n\n" + MIT.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ,")
    rows = [(1, variant), (2, MIT + " More."), (3, None), (4, ""), (5, "(c) 2019 Someone"), (6, "ALL RIGHTS RESERVED")]
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("license", F.lit("x"))
    found = scan_licenses(table, known_licenses(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (6, "all-rights-reserved")}


def test_rows_that_share_an_id_are_judged_apart(spark):
    rows = [(1, MIT), (1, "hello"), (None, MIT), (None, None), (2, MIT), (2, MIT), (3, "word " * 50_000 + "\nAll rights reserved.")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, license string")
    found = stated_licenses(docs.repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.license_text or "", len(r.notices) > 0) for r in found) == [
        (0, "", False), (0, "MIT", True), (1, "", False), (1, "MIT", True), (2, "MIT", True), (2, "MIT", True), (3, "", True)]
    assert stated_licenses(docs.where("row > 1")).count() == 0


def test_common_licenses_and_their_headers_are_known(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    texts = {path.stem: path.read_text() for path in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)
    texts["BSD-3-Clause"] = "\n\n".join([
        "BSD 3-Clause License", "Copyright (c) 2021, Someone", licenses.BSD_GRANT,
        *(f"{i}. {c}" for i, c in enumerate(licenses.BSD_CONDITIONS, 1)), licenses.BSD_DISCLAIMER,
    ]).format(owner="copyright holder", owners="COPYRIGHT HOLDERS", liable="COPYRIGHT OWNER")
    header = """#!/bin/sh
#
# Copyright 2020 Someone
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
echo done"""
    table = spark.createDataFrame([*texts.items(), ("header", header), ("none", None)], "doc_id string, text string")
    found = {r.doc_id: r for r in stated_licenses(table).collect()}
    assert {name: found[name].license_text for name in texts} == {name: name for name in texts}
    assert (found["header"].license_text, found["header"].notices, found["header"].line_numbers) == (None, ["Apache-2.0"], [2])
    assert (found["none"].license_text, found["none"].notices) == (None, [])


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1 + hour // 24, hour % 24, minute)
    tag = lambda value, **more: {"ETag": value, **more}
    rows = [  # made-up captures of one page under several spellings of its address
        (1, "http://Ex.com/a/", at(1), False, tag("1", Server="old", **{"Content-Length": "9"}), "one"),
        (2, "https://ex.com/a#x", at(30), False, tag("2"), "two"),
        (3, "https://ex.com/a", at(1, 5), True, tag("W/1", server="new", **{"Content-Length": "0"}), None),
        (4, "//ex.com:80/a", at(29), True, tag("1"), None),
        (5, "ex.com/a", at(31), True, tag("1"), None),
        (6, "ex.com/a", at(0), True, None, None),
        (7, None, at(5), True, None, None),
        (8, "ex.com/a", None, True, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, is_revisit boolean,"
                                        "headers map<string,string>, payload string")
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.resolution, r.response_id, r.payload) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", 2, None),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None)}
    assert found[3].headers == {"etag": "W/1", "server": "new", "content-length": "9"}
    assert resolve_revisits(table.where("record_id < 0")).count() == 0
    address = table.select(canonical_url(F.lit("HTTPS://u:p@Ex.com:443/A/?b=2&a=1#x")).alias("u")).first().u
    assert address == "ex.com/A?a=1&b=2"


def test_checksum_of_packed_tokens(spark):
    path = default_vocabulary()
    row = pack_documents(spark.createDataFrame([(1, "hello")], "doc_id int, text string"), path).select(
        F.crc32("tokens").alias("crc"), "tokens").first()
    assert row.crc == zlib.crc32(bytes(row.tokens))
