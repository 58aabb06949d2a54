"""Language-model scores by prediction by partial matching (PPM).

The model predicts a text byte by byte.  The trie of contexts counts which
byte followed the last ``order`` bytes of the text and fewer, across words;
white space between words is one space, and a text begins as if after spaces.
A byte is looked for in the longest context
first; if it was never seen there, the model escapes to the next shorter one,
leaving out the bytes that the longer one has seen.  Escape method D: a byte
seen c times among n gets (c - 1/2) / n, an escape gets half the number of
distinct bytes over n.

There is one such model of all training texts, and one for each kind of text
(such as a language); a text's probability is the mean of what the common
model gives it and what its own kind's model does, times that kind's share.

Nothing of the model is sent to every task.  Texts are read once, in blocks of
bounded size, each with its own lists of distinct words and of distinct bytes
with their contexts; counts are summed over the corpus, and each block gets
back only what its texts need.  Each table on the way is removed as soon as
those made from it are written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.tables import Steps, corpus_table

#: Bytes of context.
ORDER = 5

#: Possible bytes: all but the six white-space ones, and the end of a word.
SYMBOLS = 251

#: A block ends with the document that brings it to so many words.
BLOCK_WORDS = 4_000_000

#: Bytes with contexts are counted in parts of at least so many, to bound the memory for sorting them.
PART = 2_000_000

#: Contexts are dealt by their last two bytes to so many groups.
GROUPS = 1024

#: Kinds of text are hashed to so many models.
KINDS = 64

#: Added to each count of the smoothed word-frequency baseline.
SMOOTHING = 0.1


def text_grams(words: list[bytes], order: int) -> np.ndarray:
    """Each byte of a text, given as its words, with its context, packed into one number.

    The lowest eight bits hold the byte, the next ones its context, nearest first.
    """
    data = np.frombuffer(b" " * order + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    grams = data[order:].copy()
    for back in range(1, order + 1):
        grams |= data[order - back:len(data) - back] << (8 * back)
    return grams


def sum_counts(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and the sum of each one's counts."""
    distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


def gram_scores(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int) -> np.ndarray:
    """Log10 probability of each distinct gram's byte in its context.

    ``grams`` holds all those that share their last two context bytes with any
    of them, so that longer contexts are counted here; ``pairs`` counts each
    byte (column) after each single byte (row) in the whole model.
    """
    byte, last, n = grams & 0xFF, grams >> 8 & 0xFF, len(grams)
    singles, follows = pairs.sum(0), pairs > 0
    score, searching = np.zeros(n), np.ones(n, bool)
    excluded, distinct_above, longer = np.zeros(n), np.zeros(n), None
    for size in range(order, -1, -1):
        if size > 1:
            _, one, gram = np.unique(grams & ((1 << 8 * (size + 1)) - 1), return_index=True, return_inverse=True)
            _, context = np.unique(grams[one] >> 8 & ((1 << 8 * size) - 1), return_inverse=True)
            of_gram = np.bincount(gram, counts)
            count, total = of_gram[gram], np.bincount(context, of_gram)[context[gram]]
            distinct = np.bincount(context, of_gram > 0)[context[gram]]
        elif size:
            count, total, distinct = pairs[last, byte], pairs.sum(1)[last], follows.sum(1)[last]
        else:
            count, total, distinct = singles[byte], np.full(n, singles.sum()), np.full(n, (singles > 0).sum())
            if order:
                excluded = (follows @ singles)[last]
        if longer and size:
            first, above_context, above_gram, seen = longer
            excluded = np.bincount(above_context, count[first] * seen)[above_context[above_gram]]
        rest, fresh = total - excluded, distinct - distinct_above
        active = searching & (rest > 0)
        found = active & (count > 0)
        missed = active & ~found
        score[found] += np.log10((count[found] - 0.5) / rest[found])
        score[missed] += np.log10(fresh[missed] / (2 * rest[missed]))
        searching &= ~found
        distinct_above = distinct
        if size > 1:
            longer = (one, context, gram, of_gram > 0)
    score[searching] -= np.log10(SYMBOLS - distinct_above[searching])
    return score


class _Block:
    """Documents of one kind, as numbers of their words in the block's list of distinct words."""

    def __init__(self, kind: int):
        self.kind = kind
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.documents = []

    def add(self, key: object, text: str | None, trains: bool) -> int:
        tokens = (text or "").encode().lower().split()
        tokens.append(b"")  # the end of the text
        self.documents.append((key, trains, np.fromiter(map(self.number.__getitem__, tokens), "<i4", len(tokens))))
        return len(tokens)

    def grams(self, words: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct grams of all documents, in order, and how often each occurs in those that train."""
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], {True: [], False: []}

        def count(trains: bool) -> None:
            if waiting[trains]:
                distinct, times = np.unique(np.concatenate(waiting[trains]), return_counts=True)
                found.append((distinct, times * trains))
                waiting[trains].clear()

        size = 0
        for _, trains, numbers in self.documents:
            waiting[trains].append(text_grams([words[i] for i in numbers.tolist()], order))
            size += len(waiting[trains][-1])
            if size >= PART:
                count(True)
                count(False)
                found, size = [sum_counts(*zip(*found))], 0
        count(True)
        count(False)
        return sum_counts(*zip(*found))

    def rows(self, block: int, order: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        words = list(self.number)
        counts = np.zeros(len(words), np.int64)
        for _, trains, numbers in self.documents:
            if trains:
                np.add.at(counts, numbers, 1)
        distinct, times = self.grams(words, order)

        def batch(size: int, **columns) -> pa.RecordBatch:
            columns["block"] = np.full(size, block)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
                schema=schema)

        yield batch(len(words), word=words, number=np.arange(len(words)), count=counts)
        yield batch(len(distinct), model=np.full(len(distinct), self.kind), gram=distinct, count=times)
        for i in range(0, len(self.documents), 1000):
            keys, trains, numbers = zip(*self.documents[i:i + 1000])
            yield batch(len(keys), model=np.full(len(keys), self.kind), id=keys, trains=trains,
                        numbers=[n.tobytes() for n in numbers])


def score_texts(docs: DataFrame, trains: Column, kind: Column, doc_id: str = "doc_id", text: str = "text",
                order: int = ORDER) -> DataFrame:
    """Score whole texts with models learnt from the rows for which ``trains`` is true; ``kind`` may be NULL.

    Returns per document: its id, ``trains``, ``n_tokens`` (words, and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (log10 probability by the PPM model).  A-Z are lower-cased and
    words are separated by ASCII white space.  A NULL or empty text is its end
    alone; very long texts are scored whole; repeated rows are scored and
    counted each; a NULL ``trains`` counts as false.  Without training texts
    all bytes are equally likely.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("word", T.BinaryType()),
        T.StructField("number", T.LongType()), T.StructField("model", T.LongType()), T.StructField("gram", T.LongType()),
        T.StructField("count", T.LongType()), T.StructField("id", id_type),
        T.StructField("trains", T.BooleanType()), T.StructField("numbers", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, blocks, words = TaskContext.get().partitionId() << 32, {}, 0

        def finished() -> Iterator[pa.RecordBatch]:
            for i, block in enumerate(blocks.values(), at):
                yield from block.rows(i, order, arrow)

        for batch in batches:
            for row in zip(*batch.columns):
                key, value, learns, model = (x.as_py() for x in row)
                if model not in blocks:
                    blocks[model] = _Block(model)
                words += blocks[model].add(key, value, learns)
                if words >= BLOCK_WORDS:
                    yield from finished()
                    at, blocks, words = at + len(blocks), {}, 0
        yield from finished()

    learn = F.coalesce(trains, F.lit(False))
    model = F.pmod(F.xxhash64(kind), F.lit(KINDS)).alias("model")
    steps = Steps(docs.sparkSession)
    read_once = steps.store(docs.select(doc_id, text, learn.alias("trains"), model).mapInArrow(read, schema), "read-texts")

    same = Window.partitionBy("word")
    words = steps.store(read_once.where("word is not null").select(
        "block", "word", "number", F.sum("count").over(same).alias("count"),
        (F.col("block") == F.min("block").over(same)).alias("first")), "word-counts")
    totals = words.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"),
                                      F.count_if(F.col("count") > 0).alias("distinct")).first()

    asked = read_once.where("gram is not null").select("block", "model", "gram", "count")
    grams = steps.store(asked.groupBy("model", "gram").agg(F.sum("count").alias("count")), "gram-counts")
    # At most one row for each model and two bytes.
    after = grams.groupBy("model", F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("count").alias("n")).toPandas()
    pairs = {}
    for model, found in after.groupby("model"):
        pairs[model] = np.zeros(1 << 16)
        pairs[model][found["pair"].to_numpy()] = found["n"]
    all_pairs = sum(pairs.values())

    def predict(group: pd.DataFrame) -> pd.DataFrame:
        gram, count, of_model = (group[c].to_numpy() for c in ("gram", "count", "model"))
        distinct, which = np.unique(gram, return_inverse=True)
        common = gram_scores(distinct, np.bincount(which, count), all_pairs.reshape(256, 256), order)[which]
        special = np.zeros(len(gram))
        for model in np.unique(of_model):
            own = of_model == model
            special[own] = gram_scores(gram[own], count[own], pairs[model].reshape(256, 256), order)
        return group[["model", "gram"]].assign(common=common, special=special)

    last_bytes = F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(GROUPS))
    scores = steps.store(grams.groupBy(last_bytes).applyInPandas(
        predict, "model long, gram long, common float, special float"), "gram-scores")
    steps.remove("gram-counts")
    answers = steps.store(asked.join(scores, ["model", "gram"]).select("block", "gram", "common", "special"), "block-scores")
    steps.remove("gram-scores")
    documents = steps.store(read_once.where("numbers is not null").select("block", "model", "id", "trains", "numbers"),
                            "read-documents")
    steps.remove("read-texts")

    nothing = F.lit(None)
    entries = words.select(
        "block", "word", F.col("number").alias("key"), "count", nothing.cast("float").alias("common"),
        nothing.cast("float").alias("special")
    ).union(answers.select("block", nothing, "gram", nothing, "common", "special"))
    per_token = float(np.log10(totals.tokens + SMOOTHING * (totals.distinct + 1)))

    def score(documents: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_word = known["word"].notna()
        listed, grams = known[is_word].sort_values("key"), known[~is_word].sort_values("key")
        word, gram = listed["word"].tolist(), grams["key"].to_numpy()
        common, special = (grams[c].to_numpy(np.float64) for c in ("common", "special"))
        count = listed["count"].to_numpy(np.float64)
        base = np.log10(count + SMOOTHING) - per_token
        rows = []
        for row in documents.itertuples():
            number = np.frombuffer(row.numbers, "<i4")
            at = np.searchsorted(gram, text_grams([word[i] for i in number.tolist()], order))
            rows.append((row.id, row.trains, len(number), int((count[number] > 0).sum()), totals.tokens,
                         base[number].sum(), common[at].sum(), special[at].sum() + row.share))
        return pd.DataFrame(rows, columns=result.names)

    result = T.StructType([
        T.StructField(doc_id, id_type), T.StructField("trains", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
        *(T.StructField(c, T.DoubleType()) for c in ("base_score", "common", "special"))])
    # One row for each kind at most; every kind counts as seen once more than it was.
    shares = documents.groupBy("model").agg((F.count_if("trains") + 1).alias("n"))
    shares = shares.select("model", F.log10(F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    scored = (documents.join(F.broadcast(shares), "model").groupBy("block")
              .cogroup(entries.groupBy("block")).applyInPandas(score, result))
    larger, gap = F.greatest("common", "special"), F.abs(F.col("common") - F.col("special"))
    return scored.withColumn("score", larger + F.log10((1 + F.pow(F.lit(10.0), -gap)) / 2)).drop("common", "special")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, with a model for each language; one document in ten, chosen by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(corpus_table(spark, data_dir, "documents"), ~held_out, F.col("lang"))
    return scores.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
