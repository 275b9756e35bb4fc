"""Byte-level BPE encoding and decoding by a tree of joins.

A text is cut by the split pattern, and every match is encoded on its own.  The ids
of a match are reduced like a monoid: each half is encoded by itself, and two
neighbours are joined by encoding a window around their boundary anew.

The window may stop growing once its outermost tokens are the ones that stood there
before.  A sequence of tokens is what the merges produce exactly if that holds for
every two neighbours in it, and then every pair at the edge of the window is a pair
that was there before.  Decoding concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank files expect a text to be split.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Matches up to this many bytes are a leaf of the tree.
LEAF = 16
#: Matches that a worker remembers, and the length up to which it does.
MEMORY, LONG_MATCH = 500_000, 40
#: Matches, or tokens, that are turned into ids, or bytes, together.
AT_ONCE = 1_000_000
#: Texts that are returned together.
ROWS_AT_ONCE = 200


class BytePairs(dict):
    """An encoder for a rank table, and its memory: matches and their ids as bytes of int32."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.spelled = [b""] * (max(ranks.values(), default=-1) + 1)
        self.written = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        for token, rank in ranks.items():
            self.spelled[rank] = token

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def _merged(self, text: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first and then leftmost, until no pair is a token."""
        if len(text) > 4 * LEAF:
            return self._merged_by_queue(text)
        rank, none = self.ranks.get, len(self.spelled)
        parts = [text[i:i + 1] for i in range(len(text))]
        ranked = [rank(text[i:i + 2], none) for i in range(len(text) - 1)]
        while ranked and (best := min(ranked)) < none:
            i = ranked.index(best)
            parts[i:i + 2] = [self.spelled[best]]
            del ranked[i]
            if i:
                ranked[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(ranked):
                ranked[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def _merged_by_queue(self, text: bytes) -> list[bytes]:
        """The same for a long text, in time that grows little faster than its length."""
        ranks, parts, after = self.ranks, [text[i:i + 1] for i in range(len(text))], list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue = [(ranks[pair], i, pair) for i in range(len(text) - 1) if (pair := text[i:i + 2]) in ranks]
        heapify(queue)
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if not parts[i] or j == len(text) or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = pair, b"", after[j]
            if after[j] < len(text):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(text) and (pair := parts[left] + parts[after[left]]) in ranks:
                    heappush(queue, (ranks[pair], left, pair))
        return [part for part in parts if part]

    def _joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbours' text, given the tokens of each."""
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            window = self._merged(b"".join(a + b))
            if (size >= len(left) or window[0] == a[0]) and (size >= len(right) or window[-1] == b[-1]):
                return left[:-size] + window + right[size:]
            size *= 2

    def tokens(self, text: bytes) -> list[bytes]:
        """The tokens of one match."""
        if text in self.ranks:
            return [text]
        if len(text) <= LEAF:
            return self._merged(text)
        half = 1 << (len(text) - 1).bit_length() - 1  # keeps long runs of one character aligned
        return self._joined(self.tokens(text[:half]), self.tokens(text[half:]))

    def __missing__(self, match: str) -> bytes:
        ids = b"".join(map(self.written.__getitem__, self.tokens(match.encode())))
        if len(match) <= LONG_MATCH:
            if len(self) >= MEMORY:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for a null or empty one."""
        text = text or ""
        matches: Iterable[str] = iter(self.split.findall(text)) if len(text) <= AT_ONCE else (
            match[0] for match in self.split.finditer(text))
        ids = []
        while some := b"".join(map(self.__getitem__, islice(matches, AT_ONCE))):
            ids.append(some)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray | None) -> bytes:
        """The bytes that ids spell; none for null."""
        level = [] if ids is None else [
            b"".join(map(self.spelled.__getitem__, ids[k:k + AT_ONCE].tolist())) for k in range(0, len(ids), AT_ONCE)]
        while len(level) > 1:
            level = [b"".join(level[k:k + 2]) for k in range(0, len(level), 2)]
        return level[0] if level else b""


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_path: str | None = None,
             pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: ``id_col``, ``tokens`` (ids, without special tokens) and ``decoded``,
    the bytes that the ids spell.

    The rank file is by default the one in the folder that TOKENIZER_DIR names; its table goes
    to every worker.  Null and empty texts have no tokens and decode to no bytes.  Repeated rows
    and null ids stay; other input columns are not returned, so their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        BytePairs.load(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), pattern))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                tokens = [pairs.encode(text.as_py()) for text in some.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(tokens, pa.list_(pa.int32())), pa.array(map(pairs.decode, tokens), pa.binary())],
                    names=["id", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("tokens", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text decoded from them."""
    return tokenize(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
