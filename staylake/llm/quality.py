"""Document quality by co-training two classifiers.

One classifier sees a text's content (how it is written, and hashed words and
letters), the other only its page metadata (language, source, length).  Each is fitted on labelled documents; then, for
some rounds, each labels the unlabelled documents it is surest about and hands
them to the other as training rows.  At the end a third, small regression on
labelled rows that neither has seen weighs the two views against each other
and calibrates the result.

Fitting uses at most ``SAMPLE`` labelled documents.  In each round all
unlabelled ones are judged, and the surest of the whole corpus are handed over;
every document is scored, over its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.tables import corpus_table, stored

#: Most labelled documents used for fitting.
SAMPLE = 20_000

#: Rounds of exchanged pseudo-labels, the share of the unlabelled documents handed over per class and round
#: (of at most ``SAMPLE``, so that the fit stays small), and how sure it must be.
ROUNDS = 3
SHARE = 0.05
SURE = 0.95

#: Documents with a lower probability of being good are rejected.
MIN_QUALITY = 0.5

#: Columns with the figures that each classifier sees.
VIEWS = ("content", "metadata")

#: Metadata values are hashed to so many columns.
HASHED = 512

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
STOPS = b".,;:'\"?-()"
SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in STOPS)


#: Figures of a text that come before its hashed words.
PLAIN = 10

#: Words, and runs of four bytes, are hashed to so many columns each (the shifts in hashed_words follow from these).
WORD_COLUMNS = 256
GRAM_COLUMNS = 128

#: Scale of hashed columns beside the others, which keeps many weak figures from outweighing a few strong ones.
HASHED_SCALE = 0.1


#: A-Z in lower case, and everything in ASCII that is no letter or digit as a space.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How often a text's words, and its runs of four bytes, fall into each column."""
    letters = np.frombuffer(b" " + data.translate(LETTERS) + b"   ", np.uint8).astype(np.uint32)
    grams = letters[:-3] + (letters[1:-2] << 8) + (letters[2:-1] << 16) + (letters[3:] << 24)
    runs = np.bincount((grams * np.uint32(0x9E3779B1)) >> 25, minlength=GRAM_COLUMNS)
    # A word's hash is the sum over its pairs of neighbouring letters.
    spaces = letters == 32
    starts = np.flatnonzero(spaces[:-1] & ~spaces[1:]) + 1
    if not len(starts):
        return np.zeros(WORD_COLUMNS), runs
    pairs = (letters[:-1] << 8 | letters[1:]) * np.uint32(0x85EBCA6B)
    pairs = (pairs ^ (pairs >> 15)) * np.uint32(0xC2B2AE35)
    pairs[spaces[:-1]] = 0
    return np.bincount((np.add.reduceat(pairs, starts, dtype=np.uint32) * np.uint32(0x9E3779B1)) >> 24, minlength=WORD_COLUMNS), runs


def content_features(text: str | None) -> np.ndarray:
    """Figures of a whole text: repetition, capitals, digits, signs, word length and size, then which words and letters it uses."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.array([0.0] * (PLAIN - 1) + [1.0] + [0.0] * (WORD_COLUMNS + GRAM_COLUMNS))
    size, n = len(data), len(words)
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    repeated = sum(map(eq, words, words[1:])) / n
    plain = [repeated, repeated ** 0.5, 1 - len(set(words)) / n, share(CAPITALS), share(DIGITS), share(SIGNS),
             share(SIGNS) ** 0.5, size / n, np.log1p(n), 0.0]
    found, runs = hashed_words(data)
    # Few distinct values, so that the stored figures stay small.
    return np.concatenate([plain, np.round(np.sqrt(found / n) * 64) / 64, np.round(np.sqrt(runs / size) * 64) / 64])


def metadata_features(lang: str | None, source: str | None, length: int | None) -> list[float]:
    """The columns of language and source, the length on record, and whether that is missing; a missing value is a value too."""
    columns = [xxhash.xxh64_intdigest(f"{name}={value}") % HASHED for name, value in (("lang", lang), ("source", source))]
    return [*columns, np.log1p(max(length or 0, 0)), length is None]


def one_hot(metadata: np.ndarray) -> np.ndarray:
    """Metadata figures with a column of 0 and 1 for each hashed value."""
    wide = np.zeros((len(metadata), HASHED + 2), np.float32)
    for hashed in metadata[:, :2].T:
        wide[np.arange(len(wide)), hashed.astype(int)] = 1
    wide[:, HASHED:] = metadata[:, 2:]
    return wide


class Logistic:
    """Ridge logistic regression on standardised columns.

    Each Newton step is solved by conjugate gradients, which only multiply by the rows, so there may be many columns.
    From column ``hashed`` on, columns are scaled down.  ``widen`` makes the columns from the rows given, if they aren't those.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, hashed: int | None = None,
                 widen: Callable[[np.ndarray], np.ndarray] = np.asarray):
        self.widen = widen
        x = widen(x)
        self.mean, spread = x.mean(0, dtype=float), x.std(0, dtype=float)
        self.spread = np.where(spread > 1e-6, spread, 1)
        if hashed is not None:
            self.spread[hashed:] /= HASHED_SCALE
        # Rows are kept in single precision and multiplied some at a time in double, which spares memory.
        blocks = [self._columns(part).astype(np.float32) for part in np.array_split(x, -(-len(x) // 1024))]
        split = lambda v: np.split(v, np.cumsum([len(b) for b in blocks])[:-1])
        penalty = np.full(x.shape[1] + 1, ridge)
        penalty[0] = 1e-6
        self.weights = np.zeros(len(penalty))
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(np.concatenate([b.astype(float) @ self.weights for b in blocks]), -30, 30)))
            slope = sum(b.astype(float).T @ part for b, part in zip(blocks, split(y - p))) - penalty * self.weights
            curve = split(p * (1 - p))

            def times(v: np.ndarray) -> np.ndarray:
                wide = (b.astype(float) for b in blocks)
                return sum(b.T @ (c * (b @ v)) for b, c in zip(wide, curve)) + penalty * v

            step = self._solve(times, slope)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    @staticmethod
    def _solve(times, right: np.ndarray) -> np.ndarray:
        """Solve times(v) = right for a positive definite ``times``."""
        v, rest = np.zeros(len(right)), right.copy()
        towards, size = rest.copy(), rest @ rest
        for _ in range(100):
            if size <= 1e-12 * (right @ right):
                break
            image = times(towards)
            move = size / (towards @ image)
            v += move * towards
            rest -= move * image
            before, size = size, rest @ rest
            towards = rest + size / before * towards
        return v

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), np.clip((x - self.mean) / self.spread, -8, 8)])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(self.widen(x)) @ self.weights, -30, 30)


def as_rows(figures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    if isinstance(figures, pa.ChunkedArray):
        figures = figures.combine_chunks()
    return figures.flatten().to_numpy(zero_copy_only=False).reshape(len(figures), -1)


class Unlabelled:
    """All unlabelled documents' figures, of which each view is handed those that the other is surest about."""

    def __init__(self, figures: DataFrame):
        self.figures = stored(figures.withColumn("row", F.monotonically_increasing_id()), "unlabelled-documents")
        self.share = int(SHARE * min(self.figures.count(), SAMPLE))
        self.taken = [set(), set()]

    def surest(self, model: Logistic, teacher: int, label: int) -> np.ndarray:
        """The other view's figures of the documents most surely of this label that it has not been handed yet."""
        if not self.share:
            return np.zeros(0)
        seen, other = VIEWS[teacher], VIEWS[1 - teacher]
        taken = self.taken[1 - teacher]

        @F.arrow_udf(T.DoubleType())
        def logit(figures: pa.Array) -> pa.Array:
            return pa.array(model.logit(as_rows(figures)) if len(figures) else np.zeros(0))

        sure = logit(seen) if label else -logit(seen)
        found = (self.figures.select("row", "order", other, sure.alias("sure"))
                 .where(F.col("sure") > float(np.log(SURE / (1 - SURE))))
                 .orderBy(F.desc("sure"), "order", "row").limit(self.share + len(taken)).collect())
        fresh = [r for r in found if r.row not in taken][:self.share]
        taken.update(r.row for r in fresh)
        return np.array([r[other] for r in fresh])


class CoTrained:
    """The two classifiers and their combination; ``y`` is 1 for good documents."""

    def __init__(self, content: np.ndarray, metadata: np.ndarray, y: np.ndarray, unlabelled: Unlabelled):
        held = np.arange(len(y)) % 4 == 0
        if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
            held = np.zeros(len(y), bool)  # too few labels to keep some apart
        rows = [[v[~held]] for v in (content, metadata)]
        labels = [[y[~held]], [y[~held]]]
        for _ in range(ROUNDS):
            self.models = self._fit(rows, labels)
            for teacher, pupil in ((0, 1), (1, 0)):
                for label in (1, 0):
                    more = unlabelled.surest(self.models[teacher], teacher, label)
                    if len(more):
                        rows[pupil].append(more)
                        labels[pupil].append(np.full(len(more), label))
        self.models = self._fit(rows, labels)
        judged = held if held.any() else ~held
        self.combined = Logistic(self._logits(content[judged], metadata[judged]), y[judged])

    @staticmethod
    def _fit(rows: list[list[np.ndarray]], labels: list[list[np.ndarray]]) -> list[Logistic]:
        kinds = ({"hashed": PLAIN}, {"widen": one_hot})
        return [Logistic(np.concatenate(r), np.concatenate(t), **kind) for r, t, kind in zip(rows, labels, kinds)]

    def _logits(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return np.stack([self.models[0].logit(content), self.models[1].logit(metadata)], 1)

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of being good by content, by metadata, and by both, calibrated."""
        logits = self._logits(content, metadata)
        return tuple(1 / (1 + np.exp(-z)) for z in (logits[:, 0], logits[:, 1], self.combined.logit(logits)))


def _features(texts: pa.Array, *metadata: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([content_features(t.as_py()) for t in texts]),
            np.array([metadata_features(*(x.as_py() for x in row)) for row in zip(*metadata)]))


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", length: str = "n_chars", label: str = "quality") -> CoTrained | None:
    """Fit on at most ``SAMPLE`` labelled documents, the same ones each time; None without both kinds of labels.

    NULL texts and metadata count as missing, very long texts are read whole.
    Labels without an id, or other than 0 and 1, are ignored; of several for one id the better one counts.
    Rows that share an id share its label.  Other columns of both tables are ignored.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max(label).cast("double").alias("_label"))
    order = F.xxhash64(doc_id)

    def may_come_first(size: int) -> Column:
        """Whether an id's hash is low enough to be among the ``SAMPLE`` lowest of so many, with room to spare."""
        return order <= min(2**63 - 1, 2**64 * 4 * SAMPLE // max(size, 1) - 2**63)

    chosen = known.where(may_come_first(known.count())).orderBy(order, doc_id).limit(SAMPLE)
    schema = T.StructType([docs.schema[doc_id], *(T.StructField(c, T.ArrayType(T.FloatType())) for c in VIEWS)])

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in _features(*batch.columns[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], schema.names)

    # Texts are read once; only their figures are joined and sorted.
    every = stored(docs.select(doc_id, text, lang, source, length).mapInArrow(figures, schema), "document-figures")
    table = every.join(F.broadcast(chosen), doc_id).select(*VIEWS, order.alias("order"), "_label").toArrow()
    at = np.argsort(table["order"].to_numpy(), kind="stable")
    y = table["_label"].to_numpy()[at]
    if len(set(y)) < 2:
        return None
    unlabelled = Unlabelled(every.join(known, doc_id, "left_anti").select(*VIEWS, order.alias("order")))
    return CoTrained(*(as_rows(table[c])[at] for c in VIEWS), y, unlabelled)


def score_quality(docs: DataFrame, model: CoTrained | None, text: str = "text", lang: str = "lang",
                  source: str = "source", length: str = "n_chars", prefix: str = "") -> DataFrame:
    """Add ``content_quality``, ``metadata_quality`` and ``quality`` (probabilities of being good) to all documents.

    ``prefix`` is put before these names.  NULL texts and metadata count as missing; very long texts are read whole;
    repeated rows get equal scores; columns already so named are replaced, and
    others pass through.  Without a model every document scores 1.
    """
    names = ["content_quality", "metadata_quality", "quality"]
    if model is None:
        return docs.withColumns({prefix + name: F.lit(1.0) for name in names})

    # A function of columns, so that only its three figures come back from Python, not the texts.
    @F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in names]))
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array, lengths: pa.Array) -> pa.Array:
        found = model.scores(*_features(texts, langs, sources, lengths)) if len(texts) else [np.zeros(0)] * 3
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names)

    scores = max(docs.columns, key=len) + "_"  # longer than any name there is
    scored = docs.drop(*(prefix + name for name in names)).withColumn(scores, score(text, lang, source, length))
    return scored.withColumns({prefix + name: F.col(scores)[name] for name in names}).drop(scores)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones, and whether each is good enough to keep."""
    docs = corpus_table(spark, data_dir, "documents")
    model = train_quality(docs, corpus_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model).select("doc_id", "content_quality", "metadata_quality", "quality")
    return scored.withColumn("kept", F.col("quality") >= MIN_QUALITY)
