"""The trie of conversations' beginnings: which turns are shared, by how many, and what sharing them saves.

Conversations that begin with the same turns share a path of nodes, one for
each distinct sequence of first turns.  A node is known by a 128-bit digest of
its sequence.  What a node holds itself is counted by Spark, per digest.  What
its subtree holds is summed up in shards of whole conversations: each shard
gives the digests on its paths slots of a minimal perfect hash, puts the counts
in flat arrays, and adds them to the parents' slots from the deepest level up.
A node counts only in the shard of its smallest member, so that the shards'
sums add up, however many conversations share a beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.tables import stored

#: Turns per shard, about; turns of one conversation that are numbered, and summed up, in one piece.
SHARD_TURNS = 1 << 18
PIECE = 1 << 16

#: Nodes whose parent has more children than this find it by broadcast; there are at most so many such parents.
HOT_PARENTS = 100_000

#: Ids written into one row when those of a node are joined.
IDS_PER_ROW = 1 << 16

#: Words are separated by ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

DIGEST = ["high", "low"]


class PerfectHash:
    """Slots 0 to n - 1 for n distinct 128-bit digests, without gaps.

    At each level the digests left over are hashed into as many places as there
    are digests; those alone in their place keep it, the others go on to the
    next level.  A digest's slot is the number of kept places before its own.
    Slots store their digest, so that one which isn't in the table is noticed.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        left, first = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), len(left))
            taken = np.bincount(place, minlength=len(left)) == 1
            slot = first + np.cumsum(taken) - 1
            self.levels.append((taken, slot))
            kept = taken[place]
            self.digests[slot[place[kept]]] = left[kept]
            left, first = left[~kept], first + int(taken.sum())

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ (digests[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(places)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table doesn't hold."""
        found = np.full(len(digests), -1)
        left = np.arange(len(digests))
        for level, (taken, slot) in enumerate(self.levels):
            place = self._place(digests[left], level, len(taken))
            here = taken[place]
            found[left[here]] = slot[place[here]]
            left = left[~here]
        held = found >= 0
        held[held] = (self.digests[found[held]] == digests[held]).all(axis=1)
        return np.where(held, found, -1)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` from 1, the digest of the sequence up to them (``high``, ``low``), that up to the
    turn before (``high_before``, ``low_before``), and whether they are the ``last`` of their conversation.

    ``turns`` has conv_id, turn, one and two (hashes of the contents) and words.
    A very long conversation is numbered in pieces, whose lengths and digests are then carried on.
    """
    piece = F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-(2**62)))
    turns = turns.withColumn("piece", piece)

    def carried(pieces: DataFrame, *sums: F.Column) -> DataFrame:
        """For pieces of conversations that have several, what the earlier ones sum up to and whether others follow."""
        by_piece = Window.partitionBy("conv_id").orderBy("piece")
        before = by_piece.rowsBetween(Window.unboundedPreceding, -1)
        return pieces.select("conv_id", "piece", *[s.over(before).alias(f"sum{i}") for i, s in enumerate(sums)],
                             F.lead(F.lit(True)).over(by_piece).alias("followed")).where("sum0 is not null or followed")

    lengths = carried(turns.groupBy("conv_id", "piece").agg(F.count("*").alias("n")), F.sum("n"))
    order = Window.partitionBy("conv_id", "piece").orderBy("turn", "one", "two")
    placed = turns.join(lengths, ["conv_id", "piece"], "left").select(
        "conv_id", "piece", "turn", "one", "two", "words",
        (F.coalesce("sum0", F.lit(0)) + F.row_number().over(order)).alias("position"),
        (F.lead(F.lit(True)).over(order).isNull() & F.col("followed").isNull()).alias("last"))
    # The position is part of each turn's hash, so turns in another order, or repeated ones, don't cancel out.
    placed = placed.withColumn("term0", F.xxhash64("position", "one", "two")).withColumn(
        "term1", F.xxhash64("two", "position", "one"))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(placed.select("*", *[F.bit_xor(f"term{i}").over(so_far).alias(f"run{i}") for i in (0, 1)]), "turns")

    long = placed.join(lengths.select("conv_id").distinct(), "conv_id", "left_semi")
    digests = carried(long.groupBy("conv_id", "piece").agg(*[F.bit_xor(f"term{i}").alias(f"x{i}") for i in (0, 1)]),
                      F.bit_xor("x0"), F.bit_xor("x1"))
    high, low = (F.col(f"run{i}").bitwiseXOR(F.coalesce(f"sum{i}", F.lit(0))) for i in (0, 1))
    return placed.join(digests, ["conv_id", "piece"], "left").select(
        "conv_id", "position", "last", "words", high.alias("high"), low.alias("low"),
        high.bitwiseXOR(F.col("term0")).alias("high_before"), low.bitwiseXOR(F.col("term1")).alias("low_before"))


def subtree_sums(paths: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """Sum ``values``, given by conversation and position, over the subtrees of all nodes on ``paths``."""
    if paths.empty:
        return pd.DataFrame({"high": [], "low": [], "n_leaves": [], "saved": []}, dtype=np.int64)
    own, before = (paths[[f"high{x}", f"low{x}"]].to_numpy(np.int64).view(np.uint64) for x in ("", "_before"))
    distinct = np.unique(own, axis=0)
    table = PerfectHash(distinct)
    slot = table.slots(own)
    depth, parent = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    depth[slot] = paths["position"]
    parent[slot] = np.where(paths["position"] > 0, table.slots(before), -1)  # -1: no parent, or one in an earlier piece

    at = pd.Series(slot, pd.MultiIndex.from_frame(paths[["conv_id", "position"]]))
    held = at.reindex(pd.MultiIndex.from_frame(values[["conv_id", "position"]])).to_numpy()
    sums = np.zeros((len(distinct), 2), np.int64)
    np.add.at(sums, held.astype(np.int64), values[["n_leaves", "saved"]].to_numpy(np.int64))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    digests = table.digests.view(np.int64)
    return pd.DataFrame({"high": digests[:, 0], "low": digests[:, 1], "n_leaves": sums[:, 0], "saved": sums[:, 1]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end where.

    ``turns`` has conv_id, turn (a whole number; NULL comes first), role and
    text; turns with the same number are ordered by their contents' hash.
    ``conversations`` may name further ids (conv_id), of conversations without turns.
    NULL roles and texts count as empty, rows without a conv_id are ignored, and
    repeated rows are turns of their own.  Other columns are ignored, and
    without any conversation there are no nodes.

    Nodes: ``conv_id`` (the smallest of the conversations that begin so) and
    ``depth`` (the number of turns), which together name a node; the root has
    depth 0.  ``parent_conv_id``; ``n_convs``, the conversations that begin so;
    ``n_children``; and over the subtree with the node itself ``n_leaves`` and
    ``saved_tokens``, the words that needn't be processed again for each
    conversation but the first.  Ends: ``conv_id`` and ``depth`` of the node,
    and ``member``, a conversation that has just these turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = stored(turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit(1), text, role).alias("two"), F.regexp_count(text, F.lit(WORD)).alias("words")), "hashed-turns")
    numbered = numbered_turns(hashed)
    nothing = [F.lit(0).cast("long").alias(c) for c in ("high", "low", "high_before", "low_before")]
    starts = numbered.where("position = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        starts = starts.union(ids.join(starts, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    roots = starts.select("conv_id", F.lit(0).cast("long").alias("position"), "last", F.lit(0).alias("words"), *nothing)
    paths = stored(numbered.unionByName(roots), "paths")

    same = [F.min(c).eqNullSafe(F.max(c)) for c in ("position", "words", "high_before", "low_before")]
    counted = paths.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.min("position").alias("depth"), F.count("*").alias("n_convs"),
        F.min("words").alias("words"), F.min("high_before").alias("high_before"), F.min("low_before").alias("low_before"),
        F.every("last").alias("leaf"), (same[0] & same[1] & same[2] & same[3]).alias("unique"))
    nodes = stored(counted.withColumn("depth", F.when(F.col("unique"), F.col("depth")).otherwise(
        F.raise_error(F.lit("two different sequences of turns have one digest")))), "trie-nodes")

    size = nodes.agg(F.sum("n_convs").alias("turns"), F.count("*").alias("nodes")).first()
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(max(1, -(-(size.turns or 0) // SHARD_TURNS))))
    values = nodes.select("conv_id", F.col("depth").alias("position"), F.col("leaf").cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    piece = F.floor(F.col("position") / PIECE).alias("piece")
    sums = paths.groupBy(shard.alias("shard"), piece).cogroup(
        values.union(_from_later_pieces(values)).groupBy(shard.alias("shard"), piece)).applyInPandas(
        subtree_sums, "high long, low long, n_leaves long, saved long")

    children = nodes.where("depth > 0").select(F.col("high_before").alias("high"), F.col("low_before").alias("low"),
                                               F.lit(1).alias("n_children"))
    summed = sums.unionByName(children, allowMissingColumns=True).groupBy(*DIGEST).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved")])
    whole = stored(nodes.join(summed, DIGEST).drop("words", "leaf", "unique"), "trie-sums")

    # A parent of very many children is looked up by broadcast, so that they needn't meet in one task.
    parents = whole.where("n_children > 0").select(
        F.col("high").alias("high_before"), F.col("low").alias("low_before"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = max(1000, size.nodes // HOT_PARENTS)
    key = ["high_before", "low_before"]
    hot = F.broadcast(parents.where(F.col("n_children") > limit).drop("n_children"))
    rest = parents.where(F.col("n_children") <= limit).drop("n_children")
    below = whole.where("depth > 0")
    result = below.join(hot, key).unionByName(below.join(hot, key, "left_anti").join(rest, key)).unionByName(
        whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens")]
    ends = paths.where("last").select(*DIGEST, F.col("conv_id").alias("member"))
    return result.select(*columns, *DIGEST), ends


def _from_later_pieces(values: DataFrame) -> DataFrame:
    """What the later pieces of a very long conversation add to the last turn of each earlier one."""
    piece = F.floor(F.col("position") / PIECE).alias("piece")
    later = values.where(F.col("position") >= PIECE).groupBy("conv_id", piece).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    back = Window.partitionBy("conv_id").orderBy(F.desc("piece"))
    summed = later.select("conv_id", "piece", F.sum("n_leaves").over(back).alias("n_leaves"),
                          F.sum("saved").over(back).alias("saved"), F.lead("piece").over(back).isNull().alias("first"))
    # Nodes before the first piece belong to smaller conversations, but lie on this one's path.
    before = F.when(F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("piece") - 1)).otherwise(F.array(F.col("piece") - 1))
    return summed.select("conv_id", F.explode(before).alias("before"), "n_leaves", "saved").select(
        "conv_id", ((F.col("before") + 1) * PIECE - 1).alias("position"), "n_leaves", "saved")


def ids_digests(groups: DataFrame, key: list[str], member: str) -> DataFrame:
    """Per key the SHA-256 (``sha256``, hex) of its members' whole-number ids in ascending order, joined by commas.

    Ids are joined in rows of bounded length first, then hashed row by row, so a key may have any number of members.
    """
    chunk = F.floor(F.col(member) / IDS_PER_ROW)
    rows = groups.groupBy(*key, chunk.alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list(member)).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if at == current:
                    state.update(b",")
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = at, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*key, "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, state.hexdigest())], [*key, "sha256"])

    types = ", ".join(f"{c} {groups.schema[c].dataType.simpleString()}" for c in key)
    return rows.repartition(*key).sortWithinPartitions(*key, "chunk").select(*key, "ids").mapInArrow(digest, f"{types}, sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`conversation_trie`, each with a digest of the conversations that end there, to compare tries by."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(ids_digests(ends, DIGEST, "member"), DIGEST, "left").select(
        *[c for c in nodes.columns if c not in DIGEST],
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
