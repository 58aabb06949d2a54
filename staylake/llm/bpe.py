"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A merge always yields a vocabulary token, so two neighbouring bytes that no
token contains can never end up in one token: between them lies a certain
cut.  Texts are split at certain cuts, the fragments are encoded on their own
(and remembered, since they repeat), and their ids are concatenated.  The
result equals encoding the text in one piece.

The vocabulary is a byte-level BPE file in the JSON format of the
``tokenizers`` library, with ids in merge order.  It must be readable at the
same path on every worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.tables import corpus_table

#: Split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Remembered fragments per worker process; the memory is emptied when full.
REMEMBERED = 400_000

VOCABULARY_FILE = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Remembered(dict):
    """Values computed on first use; emptied when full, so that memory stays bounded."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairCodec:
    """Encodes texts to ids and ids to texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_of = {bytes(map(byte_of.__getitem__, token)): i
                      for token, i in spec["model"]["vocab"].items() if token not in special}
        self.merges = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=self.id_of, special_tokens={})
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        certain = np.ones((256, 256), bool)
        for token in self.id_of:
            inner = np.frombuffer(token, np.uint8)
            certain[inner[:-1], inner[1:]] = False
        # Certain cuts that also leave the split pattern's matches as they are: before white space, and
        # between an ASCII letter or digit and a sign (the apostrophe may begin a contraction).
        at_word = np.zeros((256, 256), bool)
        at_word[:, [0x20, *range(0x09, 0x0E)]] = True
        signs = [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]
        at_word[np.ix_([b for b in range(0x80) if chr(b).isalnum()], signs)] = True
        self.word_cut = (certain & at_word).ravel()

        table = [b""] * (max([*self.id_of.values(), *special.values()]) + 1)
        for token, i in self.id_of.items():
            table[i] = token
        for text, i in special.items():
            table[i] = text.encode()
        self.token_length = np.array([len(t) for t in table], np.int64)
        self.token_start = np.concatenate([[0], np.cumsum(self.token_length)[:-1]])
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)

        self.piece_ids = _Remembered(self._merge)

    def _pieces(self, data: bytes) -> list[bytes]:
        """A text cut into words at certain cuts (0xFF never occurs in UTF-8)."""
        raw = np.frombuffer(data, np.uint8)
        at = np.flatnonzero(self.word_cut[(raw[:-1].astype(np.uint16) << 8) | raw[1:]]) + 1
        return np.insert(raw, at, 0xFF).tobytes().split(b"\xff")

    def _merge(self, piece: bytes) -> bytes:
        return np.array(self.merges.encode_ordinary(piece.decode()), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; None counts as empty."""
        if not text:
            return b""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special.get(part) or self.encode(part) for part in self.special_pattern.split(text))
        return b"".join(map(self.piece_ids.__getitem__, self._pieces(text.encode())))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        lengths = self.token_length[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        source = np.repeat(self.token_start[ids] - (ends - lengths), lengths) + np.arange(ends[-1])
        return self.token_bytes[source].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once per worker process."""
    return BytePairCodec(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType, source: str, convert) -> DataFrame:
    """``df`` with a column computed in Arrow batches from ``source``; an existing ``name`` is replaced."""
    df = df.drop(name) if name != source else df
    keep = [c for c in df.columns if c != name]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = convert(batch.column(batch.schema.get_field_index(source)))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in keep), values],
                                             [*keep, name])

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts as an array of integers.

    A NULL or empty text gets an empty array.  Strings of special tokens in a
    text become those tokens, as in the ``tokenizers`` library.  Rows are
    independent: repeated rows repeat their ids, an empty table stays empty,
    other columns pass through, and a column already named ``ids`` is replaced.
    Very long texts are encoded whole.
    """
    def convert(texts: pa.Array) -> pa.Array:
        encode = codec(vocabulary).encode
        packed = [encode(t.as_py()) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<u4").astype(np.int32))

    return _with_column(df, ids, T.ArrayType(T.IntegerType()), text, convert)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of token ids.  A NULL or empty array gives an empty text; special tokens appear as their strings."""
    def convert(arrays: pa.Array) -> pa.Array:
        decode = codec(vocabulary).decode
        none = np.zeros(0, np.int32)
        return pa.array([decode(a.values.to_numpy(zero_copy_only=False) if a.is_valid else none) for a in arrays],
                        pa.string())

    return _with_column(df, text, T.StringType(), ids, convert)


def encoding_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded text let any other tokenizer be compared."""
    vocabulary = vocabulary or default_vocabulary()
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = encode_texts(docs, vocabulary).drop("text")
    return decode_ids(ids, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
