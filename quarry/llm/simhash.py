"""SimHash near-duplicates, found around the anchors of a covering code.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes.  To find all fingerprints within two bits of each other without
comparing everything, the space is covered by the words of a code (two binary
Golay codes and a Hamming code side by side).  Two fingerprints that differ in
two bits or fewer have a point halfway between them, at most one bit from either, and that
point lies within the covering radius of some anchor.  So each fingerprint is
replicated to the anchors of all points within half the limit (about 16), and
only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, save

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Anchors with more fingerprints than this are split instead of compared pair by pair.
CROWDED = 64
#: Shingles whose bits are counted at a time, to bound memory on long texts.
BLOCK = 1 << 16
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 where there is no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[k:k + BLOCK], ends[k:k + BLOCK], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


class CoveringCode:
    """Maps any 64-bit point to an anchor within the covering radius.

    Bits 0-22 and 23-45 are decoded by the Golay code (radius 3) and bits 46-60 by
    the Hamming code (radius 1); the top three bits do not choose the anchor.
    """

    def __init__(self) -> None:
        remainders = [1]
        for _ in range(22):
            value = remainders[-1] << 1
            remainders.append(value ^ GOLAY_POLYNOMIAL if value >> 11 else value)
        self.low, self.high = self._xor_table(remainders[:12]), self._xor_table(remainders[12:])
        self.golay_error = np.zeros(1 << 11, np.uint64)
        for weight in range(4):
            for bits in combinations(range(23), weight):
                syndrome = 0
                for bit in bits:
                    syndrome ^= remainders[bit]
                self.golay_error[syndrome] = sum(1 << bit for bit in bits)
        hamming = self._xor_table(range(1, 16))
        self.hamming_error = np.where(hamming > 0, 1 << np.maximum(hamming.astype(np.int64) - 1, 0), 0).astype(np.uint64)

    @staticmethod
    def _xor_table(values) -> np.ndarray:
        """For every subset of ``values``, as a bit mask, the XOR of its members."""
        table = np.zeros(1, np.uint64)
        for value in values:
            table = np.concatenate((table, table ^ np.uint64(value)))
        return table

    def _golay(self, word: np.ndarray) -> np.ndarray:
        return word ^ self.golay_error[self.low[word & np.uint64(0xFFF)] ^ self.high[word >> np.uint64(12)]]

    def anchor(self, point: np.ndarray) -> np.ndarray:
        first, second = (self._golay(point >> np.uint64(k) & np.uint64(0x7FFFFF)) for k in (0, 23))
        third = point >> np.uint64(46) & np.uint64(0x7FFF)
        return first | second << np.uint64(23) | (third ^ self.hamming_error[third]) << np.uint64(46)


def points_within(values: np.ndarray, bits: int) -> np.ndarray:
    """All points at most ``bits`` bits from each value, one row per value."""
    flips = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return values[:, None] ^ np.array(flips, np.uint64)[None, :]


def _placed(values: DataFrame, half: int, use_code: bool) -> DataFrame:
    """(``spot``, ``value``): each fingerprint at every anchor it may meet another at,
    or, without a code, at every point within ``half`` bits."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = CoveringCode()
        for batch in batches:
            for start in range(0, len(batch), 4096):
                value = batch["value"].to_numpy(np.int64)[start:start + 4096].view(np.uint64)
                spots = points_within(value, half)
                if use_code:
                    spots = code.anchor(spots)
                spots = np.sort(spots, axis=1)
                new = np.ones(spots.shape, bool)
                new[:, 1:] = spots[:, 1:] != spots[:, :-1]
                yield pd.DataFrame({"spot": spots[new].view(np.int64),
                                    "value": np.repeat(value.view(np.int64), new.sum(axis=1))})

    return values.mapInPandas(place, "spot bigint, value bigint")


def near_links(values: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``value`` within ``max_bits`` bits (an even number).

    Fingerprints at a crowded anchor are placed once more, at every point within
    half the limit.  All that meet at one point are within the limit of each
    other, so linking them to the smallest loses nothing and makes no pairs.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: links are found at the point halfway")
    placed = save(_placed(values, max_bits // 2, use_code=True), "anchors")
    sizes = placed.groupBy("spot").count().where("count > 1")
    shared = placed.join(sizes, "spot")
    few = shared.where(F.col("count") <= crowded)
    pairs = few.select("spot", F.col("value").alias("a")).join(few.select("spot", F.col("value").alias("b")), "spot").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    many = _placed(shared.where(F.col("count") > crowded).select("value").distinct(), max_bits // 2, use_code=False)
    centres = many.groupBy("spot").agg(F.min("value").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.unionByName(many.join(centres, "spot").select(F.col("value").alias("a"), "b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``value`` (its fingerprint), ``component_id``, the
    smallest id that it reaches over links of at most ``max_bits`` bits, ``component`` (the same
    group, named by a fingerprint) and ``text_hash``.

    Null, empty and blank texts have fingerprint 0 and are linked like any other;
    repeated rows stay; null ids never name a component that has another id.
    """
    marked = save(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("value"),
                            F.xxhash64(text_col).alias("text_hash")),
                  "fingerprints")
    values = save(marked.groupBy("value").agg(F.min("id").alias("first")), "values")
    groups = connected_components(near_links(values.select("value"), max_bits))
    named = values.join(groups.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = named.join(names, "component").select("value", "component_id", "component")
    return marked.join(lookup, "value").select(F.col("id").alias(id_col), "value", "component_id", "component", "text_hash")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest id stays, null ids last."""
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).withColumnRenamed(id_col, "id")
    kept = groups.groupBy("component").agg(F.min(place).alias("p")).select(
        F.col("p.id").alias("kept"), F.col("p.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
    return rows.groupBy("id", "text_hash").agg(F.first("row").alias("row")).select("row.*")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
