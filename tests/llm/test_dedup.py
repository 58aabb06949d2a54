"""Duplicate detection against brute force, on small tables with odd rows."""

import hashlib

import numpy as np
import pytest

from staylake.llm import simhash
from staylake.llm.components import connected_components
from staylake.llm.content_dedup import exact_duplicates
from staylake.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "doc_id long, text string, fingerprint string, kept string, run long"


def documents(spark, texts, first=0):
    """Documents with columns that clash with names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 7) for i, t in enumerate(texts, first)], SCHEMA)


def test_components_of_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    edges = spark.createDataFrame([*chain, *star, *star, (5000, 5000), (None, 3)], "a long, b long")
    groups = {}
    for row in connected_components(edges.repartition(5)).collect():
        groups.setdefault(row.root, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(1, 61)), list(range(1000, 1100))]
    assert connected_components(edges.where("a < 0")).count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    # 600 copies of one text, spread over several partitions; É is not lower-cased.
    texts = ["Same TEXT"] * 300 + ["same text"] * 300 + ["", None, "É", "é", "a" * 200_000, "A" * 200_000, "a" * 200_001]
    found = exact_duplicates(documents(spark, texts).repartition(7), keep=keep).collect()
    low = [(t or "").encode().lower() for t in texts]
    pick = min if keep == "smallest" else max
    assert len(found) == len(texts)
    for row in found:
        same = [i for i, t in enumerate(low) if t == low[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (pick(same), len(same), row.doc_id == pick(same))
        assert row.text_sha256 == hashlib.sha256(low[row.doc_id]).hexdigest()


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(rows).collect()
    assert sorted((r.text_sha256, r.keep_id) for r in found if r.kept) == sorted(
        [(hashlib.sha256(b"a").hexdigest(), 1), (hashlib.sha256(b"b").hexdigest(), None)], key=lambda x: x[0])
    assert exact_duplicates(rows.where("doc_id > 9")).count() == 0


def test_linked_fingerprints_always_share_a_key():
    rng = np.random.default_rng(1)
    first = rng.integers(-2**63, 2**63 - 1, 3000)
    second = first.copy()
    for i in range(len(second)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            second[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = [[set() for _ in first] for _ in range(2)]
    for side, values in zip(keys, (first, second)):
        for key, row in zip(*simhash.bucket_keys(values)):
            side[row].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_simhash_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(rng.choice(["ab", "Cd", "ef", "gh", "ij", "kl", "mn"], 300)) for _ in range(12)]
    texts = [None, "", "one", "one two", "ONE two", *base]
    for text in base:
        for _ in range(12):  # near copies with one word changed, so that groups are large enough for single steps
            words = text.split()
            words[rng.integers(300)] = "changed"
            texts.append("\t".join(words))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = np.array([simhash.fingerprint(t) for t in texts])
    assert [found[i].fingerprint for i in range(len(texts))] == prints.tolist()
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(texts))
    for _ in texts:
        label = np.array([label[row].min() for row in near])
    assert [found[i].component_id for i in range(len(texts))] == label.tolist()
    assert found[0].fingerprint == 0 and len(set(label.tolist())) < len(texts) - 50
    assert simhash.near_duplicates(documents(spark, ["a"]).where("doc_id > 9")).count() == 0


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 12))
    data[100:180] = data[0] + rng.normal(size=(80, 12)) * 0.25
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12]
    rows += [(1000 + i, v, 2) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table, tile_rows=64).collect()}
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(300)
    for _ in range(300):
        label = np.array([label[row].min() for row in near])
    for i in range(300):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, label[i], label[i] == i)
    assert all((found[1000 + i].n_links, found[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert near_duplicate_vectors(table.where("vec_id < 0")).count() == 0
