"""Find lines that say nearly the same anywhere in a collection.

1. Each distinct line gets a MinHash signature over its shingles, cut into bands.
   Lines with equal bands meet in a bucket.
2. In each bucket a line is compared with the first and with the previous one,
   by the exact Jaccard similarity of their shingles, which joins a group of
   copies with two comparisons a line instead of all pairs.
3. Where a bucket still holds several components of these links, its lines are
   put into more buckets, where similar ones hardly fail to meet.  Lines of different
   components are compared there if their outlines allow it: bit patterns that differ
   in no more places than the sets of shingles do.  In very large buckets lines meet
   by their rarest shingles instead, of which two similar lines must have one in common.
4. One occurrence of each component, the first, is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, save
from quarry.llm.expressions import bind

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Texts that are cut into lines and characters that are hashed at a time, to bound memory.
TEXTS_AT_ONCE = 1000
BLOCK_CHARS = 1 << 17
#: Counters that tell common shingles from rare ones.
SLOTS = 1 << 20
#: A line's outline, 64 bits a column.
OUTLINE = [f"bits{k}" for k in range(16)]
#: Bands of the lines that are looked at again.
MORE_BANDS = 16
#: Lines of a bucket up to which all their outlines are compared.
MANY = 5000


@dataclass(frozen=True)
class Shingles:
    """How lines are compared: ``size`` characters or words at a time, and which lines at all."""

    size: int
    words: bool
    bands: int
    rows: int
    similarity: float = 0.8
    min_words: int = 1

    def tokens(self, line: str) -> str | list[str]:
        return line.lower().split() if self.words else " ".join(line.lower().split())

    def of(self, line: str) -> set:
        """The set of shingles; a line shorter than one is a shingle itself."""
        tokens = self.tokens(line)
        found = (tokens[i:i + self.size] for i in range(max(1, len(tokens) - self.size + 1)))
        return {tuple(s) for s in found} if self.words else set(found)

    def numbers(self, line: str) -> np.ndarray:
        tokens = self.tokens(line)
        if self.words:
            return np.array([xxhash.xxh64_intdigest(word) for word in tokens], np.uint64)
        return np.frombuffer(tokens.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MULTIPLIER
    return values ^ values >> np.uint64(29)


def shingle_hashes(lines: list[str], shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every shingle of the lines, repeats included, and the number of the line that it is from."""
    parts = [shingles.numbers(line) for line in lines]
    lengths = np.array([len(p) for p in parts])
    gap = np.zeros(shingles.size, np.uint64)
    stream = np.concatenate([x for p in parts for x in (p, gap)]) + np.uint64(1)
    count = np.maximum(lengths - shingles.size + 1, 1)
    owner = np.repeat(np.arange(len(lines)), count)
    first = np.cumsum(lengths + shingles.size) - lengths - shingles.size
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    return _mixed(_mixed(_rolled(stream, shingles.size)[start])), owner


def _rolled(stream: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every ``size`` numbers in a row, put together from those of half the size."""
    if size == 1:
        return stream
    half = size // 2
    part = _rolled(stream, half)
    both = part[:len(part) - half] * np.uint64(pow(int(MULTIPLIER), half, 1 << 64)) + part[half:]
    return both if size % 2 == 0 else both[:-1] * MULTIPLIER + stream[size - 1:]


def band_keys(lines: list[str], shingles: Shingles) -> np.ndarray:
    """One row of band keys for each line.

    A single hash per shingle fills all bins of the signature (one-permutation
    MinHash); an empty bin takes the value of the next full one, marked by the
    distance between them.
    """
    bins = shingles.bands * shingles.rows
    hashes, owner = shingle_hashes(lines, shingles)
    slots = owner * bins + ((hashes >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64)
    signature = np.full(len(lines) * bins, EMPTY)
    np.minimum.at(signature, slots, hashes & np.uint64(0xFFFFFFFFFF))
    signature = signature.reshape(-1, bins)
    place = np.where(signature == EMPTY, 2 * bins, np.arange(bins))
    ahead = np.minimum.accumulate(np.concatenate((place, place + bins), axis=1)[:, ::-1], axis=1)[:, ::-1][:, :bins]
    signature = np.take_along_axis(signature, ahead % bins, axis=1) + _mixed((ahead - np.arange(bins)).astype(np.uint64))
    keys = np.zeros((len(lines), shingles.bands), np.uint64) + np.arange(shingles.bands, dtype=np.uint64)
    for k in range(shingles.rows):
        keys = _mixed(keys + signature[:, k::shingles.rows])
    return keys.view(np.int64)


def blocks(lines: list[str]) -> Iterator[list[str]]:
    """The lines in lists of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for line in lines:
        block.append(line)
        size += len(line)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _buckets(docs: DataFrame, shingles: Shingles) -> DataFrame:
    """(``bucket``, ``line``) for every band of every line; copies within a batch count once."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch["text"].iloc[k:k + TEXTS_AT_ONCE]
                lines = {line for text in texts if text is not None for line in text.split("\n")}
                yield from map(keyed, blocks([line for line in lines if len(line.split()) >= shingles.min_words]))

    def keyed(block: list[str]) -> pd.DataFrame:
        marks = np.array([xxhash.xxh64_intdigest(line, 42) for line in block], np.uint64).view(np.int64)
        keys = band_keys(block, shingles)
        return pd.DataFrame({"bucket": keys.ravel(), "line": np.repeat(marks, keys.shape[1])})

    return docs.select("text").mapInPandas(place, "bucket bigint, line bigint")


def _may_be_similar(shingles: Shingles, x: str, y: str) -> Column:
    """False only for lines (prefixes ``x`` and ``y`` of their columns) whose sizes or outlines differ too much for the similarity."""
    sizes = [F.col(f"{x}.size"), F.col(f"{y}.size")]
    different = sum((F.bit_count(F.col(f"{x}.{bits}").bitwiseXOR(F.col(f"{y}.{bits}"))) for bits in OUTLINE), F.lit(0))
    most = (1 - shingles.similarity) / (1 + shingles.similarity)
    return (F.least(*sizes) >= shingles.similarity * F.greatest(*sizes) - 1e-6) & (different <= most * (sizes[0] + sizes[1]) + 1e-6)


def _similar(pairs: DataFrame, texts: DataFrame, shingles: Shingles) -> DataFrame:
    """The pairs ``a``-``b`` whose lines have the wanted Jaccard similarity."""
    @F.pandas_udf("boolean")
    def verify(left: pd.Series, right: pd.Series) -> pd.Series:
        of = lru_cache(maxsize=64)(shingles.of)  # many pairs in a row share a line

        def close(a: set, b: set) -> bool:
            common = len(a & b)
            return common >= shingles.similarity * (len(a) + len(b) - common)

        return pd.Series([close(of(a), of(b)) for a, b in zip(left, right, strict=True)], dtype=bool)

    texts = texts.select("line", "text", "size", *OUTLINE)
    joined = pairs.join(texts.alias("x"), F.col("a") == F.col("x.line")).join(
        texts.alias("y"), (F.col("b") == F.col("y.line")) & _may_be_similar(shingles, "x", "y"))
    return joined.where(verify("x.text", "y.text")).select("a", "b")


def _distinct_shingles(lines: list[str], shingles: Shingles, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hashes of the different shingles, the numbers of their lines, their counters and what those hold.

    The shingles of a line stand in the order of these counts.
    """
    hashes, owner = shingle_hashes(lines, shingles)
    slots = (hashes % np.uint64(SLOTS)).astype(np.int64)
    known = np.zeros(len(slots), np.int64) if counts is None else counts[slots]
    order = np.lexsort((hashes, known, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    return hashes[new], owner[new], slots[order][new], known[order][new]


def _shingle_counts(lines: DataFrame, shingles: Shingles) -> np.ndarray:
    """How many lines have a shingle, added up in ``SLOTS`` counters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in blocks(batch["text"].tolist()):
                np.add.at(total, _distinct_shingles(block, shingles)[2], 1)
        yield pd.DataFrame({"part": range(SLOTS // 4096), "counts": [part.tobytes() for part in total.reshape(-1, 4096)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in parts["counts"])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = lines.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    total = np.zeros((SLOTS // 4096, 4096), np.int64)
    for part in parts:
        total[part.part] = np.frombuffer(part.counts, np.int64)
    return total.ravel()


def _outlined(lines: DataFrame, shingles: Shingles, counts: np.ndarray) -> DataFrame:
    """``line`` and ``text`` with the ``company`` (how many lines have a shingle of it, on average), the ``size``
    (number of different shingles) and the outline: each of these shingles turns one bit over."""
    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for block in blocks(batch["text"].tolist()):
                part = batch.iloc[done:done + len(block)]
                done += len(block)
                hashes, owner, _, known = _distinct_shingles(block, shingles, counts)
                size, bits = np.bincount(owner), np.zeros(len(block) * len(OUTLINE), np.uint64)
                place = (hashes >> np.uint64(32)) % np.uint64(len(OUTLINE))
                np.bitwise_xor.at(bits, owner * len(OUTLINE) + place.astype(np.int64), np.uint64(1) << (hashes >> np.uint64(58)))
                yield pd.DataFrame({"line": part["line"], "text": part["text"], "company": np.bincount(owner, known) / size,
                                    "size": size} | dict(zip(OUTLINE, bits.view(np.int64).reshape(-1, len(OUTLINE)).T)))

    columns = ", ".join(f"{bits} bigint" for bits in OUTLINE)
    return lines.select("line", "text").mapInPandas(outline, f"line bigint, text string, company double, size int, {columns}")


def _rare_shingles(lines: DataFrame, shingles: Shingles, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of every line: (``shingle``, ``line``, ``own``, ``size``, ``at``).

    ``size`` is the line's number of different shingles and ``at`` the rank of this
    one from the rarest on.  Similar lines differ in so few shingles that they
    have one of these in common.  The counts only set the order, which is the
    same for all lines; those that one line alone has are left out.
    """
    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for block in blocks(batch["text"].tolist()):
                part = batch.iloc[done:done + len(block)]
                done += len(block)
                hashes, owner, _, known = _distinct_shingles(block, shingles, counts)
                size = np.bincount(owner)
                at = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                wanted = (known > 1) & (size[owner] - at >= shingles.similarity * size[owner] - 1e-6)
                owner = owner[wanted]
                yield pd.DataFrame({"shingle": hashes[wanted].view(np.int64), "line": part["line"].to_numpy()[owner],
                                    "own": part["own"].to_numpy()[owner], "size": size[owner], "at": at[wanted]})

    return lines.select("line", "own", "text").mapInPandas(rarest, "shingle bigint, line bigint, own bigint, size int, at int")


def _candidates(lines: DataFrame, shingles: Shingles, counts: np.ndarray) -> DataFrame:
    """Pairs ``a``-``b`` of different ``own`` among which are all those of the wanted similarity."""
    rare = save(_rare_shingles(lines, shingles, counts), "shingles")
    # Most lines with a shingle are of one component; only the others look for partners among all.
    sizes = rare.groupBy("shingle", "own").agg(F.count("*").alias("n"))
    shared = sizes.groupBy("shingle").agg(F.max_by("own", "n").alias("main"), F.count("*").alias("k")).where("k > 1").drop("k")
    rare = rare.join(shared, "shingle")
    # Of two similar lines, those shingles that are not rarer than the first common one must be enough for the similarity.
    share = shingles.similarity / (1 + shingles.similarity)
    left, right = rare.where("own <> main").alias("x"), rare.alias("y")
    enough = F.least(F.expr("x.size - x.at"), F.expr("y.size - y.at")) >= share * F.expr("x.size + y.size") - 1e-6
    met = left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.own") != F.col("y.own")) & enough)
    return met.select(F.greatest("x.line", "y.line").alias("a"), F.least("x.line", "y.line").alias("b")).distinct()


def _neighbours(lines: DataFrame, shingles: Shingles, counts: np.ndarray) -> DataFrame:
    """Pairs ``a``-``b`` of different ``own`` that share a bucket and may have the wanted similarity."""
    wide = replace(shingles, bands=max(shingles.bands, MORE_BANDS))
    placed = save(_buckets(lines, wide).join(lines.select("line", "own"), "line"), "buckets")
    mixed = placed.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("n")).where("low <> high")
    placed = placed.join(mixed.select("bucket", "n"), "bucket")
    few = placed.where(F.col("n") <= MANY).drop("n").join(lines.select("line", "size", *OUTLINE), "line")
    met = few.alias("x").join(few.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.line") > F.col("y.line"))
                              & (F.col("x.own") != F.col("y.own")) & _may_be_similar(shingles, "x", "y"))
    pairs = met.select(F.col("x.line").alias("a"), F.col("y.line").alias("b"))
    crowd = placed.where(F.col("n") > MANY).select("line").distinct()
    if not crowd.isEmpty():
        pairs = pairs.unionByName(_candidates(lines.join(crowd, "line", "left_semi"), shingles, counts))
    return pairs.distinct()


def near_groups(docs: DataFrame, lines: DataFrame, shingles: Shingles) -> DataFrame:
    """Components (``node``, ``component``) of the distinct lines that are alike but not equal."""
    bands = _buckets(docs, shingles).repartition("bucket")
    crowded = bands.groupBy("bucket").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high")
    members = save(bands.join(crowded.select("bucket").hint("shuffle_hash"), "bucket").distinct(), "buckets")
    texts = save(lines.select("line", "text").join(members.select("line").distinct(), "line", "left_semi").groupBy("line").agg(
        F.first("text").alias("text")), "lines")
    counts = _shingle_counts(texts, shingles)
    texts = save(_outlined(texts, shingles, counts), "outlines")
    placed = members.join(texts.select("line", "company"), "line")
    anchors = placed.groupBy("bucket").agg(F.max_by("line", F.struct("company", "line")).alias("anchor"))
    before = F.lag("line").over(Window.partitionBy("bucket").orderBy("line"))
    tried = members.select("bucket", "line", before.alias("before")).join(anchors, "bucket").select(
        "line", F.explode(F.array("anchor", "before")).alias("other")).where("line <> other").select(
        F.greatest("line", "other").alias("a"), F.least("line", "other").alias("b")).distinct()
    links = save(_similar(tried, texts, shingles), "links")
    groups = save(connected_components(links), "groups")

    placed = members.join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "bucket", "line", F.coalesce("component", "line").alias("own"))
    mixed = placed.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("n")).where(
        "low <> high and n > 2")
    apart = save(placed.join(mixed, "bucket", "left_semi").select("line", "own").distinct().join(texts, "line"), "apart")
    more = save(_similar(_neighbours(apart, shingles, counts), texts, shingles), "links")
    if more.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return save(connected_components(known.unionByName(more)), "groups")


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose numbers (from 0) are in ``removed``."""
    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    return F.when(F.size(removed) == 0, text).otherwise(bind(split_lines(text), kept))


def remove_repeated(docs: DataFrame, shingles: Shingles, id_col: str, text_col: str) -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``text`` (repeated lines removed), ``n_lines`` and ``removed``
    (numbers of the removed lines, from 0).

    The first occurrence, by id and line number, stays.  Blank lines and lines
    below the least number of words always stay.  Repeated rows (same id and
    text) count as one document and are treated alike.  Null texts stay null.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("mark"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    lines = texts.where("text is not null").select("id", "mark", F.posexplode(split_lines(F.col("text"))).alias("n", "text"))
    lines = lines.where(F.col("text").rlike(rf"^\s*+(?:\S++\s++){{{max(shingles.min_words, 1) - 1}}}\S"))
    lines = lines.select("id", "mark", "n", "text", F.xxhash64("text").alias("line"))
    groups = near_groups(texts, lines, shingles)
    places = lines.select("line", F.struct("id", "mark", "n").alias("place"))
    named = save(places.join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        F.coalesce("component", "line").alias("component"), "place"), "places")
    firsts = named.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = named.join(firsts.drop("n"), "component").where(~F.col("place").eqNullSafe(F.col("first")))
    removed = repeated.select("place.*").distinct().groupBy("id", "mark").agg(F.collect_list("n").alias("removed"))

    joined = rows.alias("d").join(removed.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.mark") == F.col("r.mark")), "left")
    text = F.col("row").getField(text_col)
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return joined.select("row", without_lines(text, removed).alias("text"),
                         F.coalesce(F.size(split_lines(text)), F.lit(0)).alias("n_lines"), removed.alias("removed"))
