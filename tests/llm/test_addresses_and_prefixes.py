"""Address rules, the conversation trie and whitening against brute force, on made-up rows with odd ones among them."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staylake.llm import prefix_trie, url_filter
from staylake.llm.prefix_trie import PerfectHash, conversation_trie, shared_beginnings
from staylake.llm.url_filter import bit_masks, judge_urls, rule_table
from staylake.llm.whitening import leading_components, whitened_vectors

RULES = [("allow", "com", "/"), ("block", "bad.com", ""), ("allow", "ok.bad.com", "/a/"), ("block", "net", "/es/"),
         ("block", "bad.com", "/a/"), ("allow", "bad.com", "/a/")]


def fitting_rule(url):
    parts = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].translate({c: c + 32 for c in range(65, 91)}), parts[2]) if parts else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_fitting_rule_decides(spark):
    urls = [None, "", "no address", "http://com", "http://com/", "HTTP://A.Bad.COM/x", "http://ok.bad.com/a/b?c=/es/", "x://net/es/#",
            "http://notbad.com/a/", "http://bad.com", "http://bad.com/a/", "http://net?/es/", "http://net/es", "http://a.b.c.net/es/" + "y" * 50_000,
            "http://É.com/É", "http://..com//", "://com/", "a://b://com/", "http://x/\nhttp://com/"] * 2
    rows = [(i % 30, u, "x", "y", "z") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "id long, url string, rule string, page string, row string")
    rules = rule_table(spark, [*RULES, ("block", None, "/"), ("block", "com", None)])
    found = judge_urls(pages.repartition(3), rules).collect()
    assert Counter((r.id, r.page, r.row, r.host, r.path, r.rule, r.verdict) for r in found) == Counter(
        (i % 30, "y", "z", *fitting_rule(u)) for i, u in enumerate(urls))
    assert {r.verdict for r in judge_urls(pages, rules.where("false"), unlisted="block").collect()} == {"block"}
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_filter_holds_all_listed_and_few_others(spark):
    listed = spark.range(20_000).selectExpr("xxhash64(id) as hash")
    table = url_filter.bloom_filter(listed.repartition(4), "hash", 20_000)

    def passed(hashes):
        block, bits = bit_masks(hashes.toArrow()["hash"].to_numpy(), len(table))
        return ((table[block] & bits) == bits).all(axis=1).mean()

    assert passed(listed) == 1.0
    assert passed(spark.range(50_000, 150_000).selectExpr("xxhash64(id) as hash")) < 0.005


def test_perfect_hash_has_no_gaps_and_knows_strangers():
    digests = np.unique(np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64), axis=0)
    digests[:100, 1] = digests[100, 1]
    table = PerfectHash(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()


def trie_by_brute_force(turns, others):
    conversations = {c: [] for c in others if c is not None}
    for conv, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(inside) - 1) * words
    ends = {p: ",".join(str(c) for c in m if len(conversations[c]) == len(p)) for p, m in members.items()}
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("piece", [prefix_trie.PIECE, 3])  # 3: most conversations are numbered and summed up in pieces
def test_trie_matches_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 100)
    rng = np.random.default_rng(2)
    turns = []
    for conv in range(-5, 120):  # invented turns; many conversations start alike, some are equal
        for turn in range(int(rng.integers(1, 12))):
            turns.append((conv, turn * 2 or None, "user" if turn % 2 == 0 else None, f"w{rng.integers(1 + turn)} a\tb" if turn else "hello"))
    turns += [(500, i, "user", "same") for i in range(40)] + [(501, i, "user", "same") for i in range(41)]
    turns += [(None, 1, "user", "x"), (600, 1, None, None), (601, 1, "", "long " * 20_000)]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, high string, position int")
    others = [700, 701, 3, None]
    ids = spark.createDataFrame([(i, "x") for i in others], "conv_id long, last string")
    found = {tuple(r) for r in shared_beginnings(table.repartition(5), ids).collect()}
    assert found == trie_by_brute_force(turns, others)
    nodes, ends = conversation_trie(table.where("false"))
    assert nodes.count() == 0 and ends.count() == 0


def test_leading_components_match_numpy():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 40, 130):
        data = rng.normal(size=(3 * n, n)) * rng.uniform(0.1, 5, n)
        matrix = data.T @ data
        values, vectors = leading_components(matrix, 16)
        np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-9)
        np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-9 * values[0])
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    values, vectors = leading_components(np.diag([3.0, 1, 3, 0, 3]), 5)  # equal eigenvalues: any orthogonal vectors will do
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(values, [3, 3, 3, 1, 0], atol=1e-12)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_vectors_have_identity_covariance(spark, kind):
    rng = np.random.default_rng(4)
    data = 10_000_000 + np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50)
    cast = int if kind == "long" else float
    rows = [(i, [cast(c) for c in v]) for i, v in enumerate(data)] + [(1000 + i, [cast(c) for c in data[0]]) for i in range(50)]
    odd = [None, [], [None] * 6, [cast(1)] * 5] + ([[float("nan")] * 6, [float("inf")] * 6] if kind == "double" else [])
    table = spark.createDataFrame([(*r, 5, "x") for r in [*rows, *((2000 + i, v) for i, v in enumerate(odd))]],
                                  f"id long, v array<{kind}>, n int, x string")
    found = {r.id: r for r in whitened_vectors(table.repartition(6), "v", components=4).collect()}
    assert set(found) == {i for i, _ in rows}
    distinct = np.unique(data, axis=0)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    white = np.array([found[i].whitened for i in range(300)])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-8)
    np.testing.assert_allclose(found[0].explained, values[:4] / values.sum(), rtol=1e-9)
    assert found[0].n == len(distinct) == 300 and found[0].identity_error < 1e-8 and found[0].x == "x"
    exact = [int(sum((300 * int(c) - int(s))**2 for c, s in zip(v, distinct.sum(axis=0)))) for v in data]
    assert [found[i].deviation for i in range(300)] == (exact if kind == "long" else pytest.approx(exact))
    assert whitened_vectors(table.where("false"), "v").count() == 0
    assert whitened_vectors(table.where("id >= 1000"), "v").first().whitened == []
