"""How text filters interact: what every filter removes in every order they could run in.

Each document is reduced to the set of filters that it fails, a bit mask, and the
documents are counted by mask.  A recursive query then extends a prefix of filters
by each unused one; at every level it joins the masks and says what that step does
to a document with the mask.  The enumeration never sees more than the masks, so its
size depends on the number of filters and not on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import save
from quarry.llm.expressions import split_words

#: What a step does to the documents of each mask.  ``applied`` holds the filters of the
#: prefix, ``bit`` its last one; ``filter_order`` begins with a given prefix in ``orders`` cases.
STEPS_SQL = """
WITH RECURSIVE steps(prefix, step, applied, bit, letter, mask, kept, removed, redundant) AS (
  SELECT '', 0, 0, 0, '', mask, true, false, false FROM {masks}
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.step + 1, s.applied | f.bit, f.bit, f.letter, m.mask,
         m.mask & (s.applied | f.bit) = 0,
         m.mask & f.bit <> 0 AND m.mask & s.applied = 0,
         m.mask & f.bit <> 0 AND m.mask & s.applied <> 0
  FROM steps s JOIN {masks} m ON m.mask = s.mask
       LATERAL VIEW inline(filter(m.filters, unused -> unused.bit & s.applied = 0)) f AS letter, bit
)
SELECT *, factorial({n} - step) AS orders FROM steps WHERE step > 0
"""

REPORT_SQL = """
WITH counted AS (
  SELECT part, prefix, step, letter, orders,
         sum(if(kept, docs, 0)) AS kept,
         sum(if(removed, docs, 0)) AS removed,
         sum(if(redundant, docs, 0)) AS redundant,
         sum(if(mask = bit, docs, 0)) AS unique_fails,
         sum(if(removed, good, 0)) AS good_lost,
         sum(if(removed, toxic, 0)) AS toxic_lost
  FROM {cells} JOIN {steps} USING (mask)
  GROUP BY part, prefix, step, letter, orders
), shared AS (
  SELECT *, sum(removed * orders) OVER (PARTITION BY part, letter) AS shapley FROM counted
), complete AS (
  SELECT prefix AS filter_order, explode(sequence(1, {n})) AS step FROM {steps} WHERE step = {n} GROUP BY prefix
)
SELECT part, filter_order, shared.step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
FROM shared JOIN complete ON shared.prefix = left(filter_order, complete.step)
"""


def audit(cells: DataFrame, letters: str) -> DataFrame:
    """Report on the filters named by ``letters`` (at most 7), in all orders.

    ``cells`` counts documents: ``part``, ``mask`` (bit k is set if they fail filter k),
    ``docs``, and of these ``good`` and ``toxic``; a mask may have several rows.  One row
    comes back per part, ``filter_order`` and ``step``.  No cells give no rows.
    """
    spark, n = cells.sparkSession, len(letters)
    if not 1 <= n <= 7 or len(set(letters)) < n:
        raise ValueError("1 to 7 different letters name the filters")
    filters = F.array(*(F.struct(F.lit(letter).alias("letter"), F.lit(1 << k).alias("bit")) for k, letter in enumerate(letters)))
    masks = spark.range(1 << n).select(F.col("id").cast("int").alias("mask"), filters.alias("filters"))
    steps = spark.sql(STEPS_SQL, masks=masks, n=n)
    return spark.sql(REPORT_SQL, cells=cells, steps=save(steps, "filter-steps"), n=n)


def failures(text: Column) -> list[Column]:
    """The rules that need one text alone, true where it fails: too short, repetitive,
    shouting, with symbols of markup or code."""
    words = split_words(text)
    return [F.size(words) < 100,
            F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) * 100 > F.length(text) * 10,
            F.length(F.translate(text, "#$%&*|", "")) < F.length(text)]


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Documents counted by part and by the rules they fail: those of ``failures``, then being a
    copy of a document with a smaller id.

    Null texts and parts are empty.  Rows with equal ids are not copies of each other,
    and a null id comes after all others.  ``labels`` may repeat an id; a document is good
    or toxic if any of its labels says so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures(text))]
    copy_bit = 1 << len(bits)
    checked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                          F.unhex(F.md5(text)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    rows = save(checked.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    # The first document of each text passes the copy rule; every other one fails it.
    first = rows.groupBy("digest", F.struct(F.col("id").isNull().alias("last"), "id").alias("place")).agg(
        F.collect_list(F.struct(*cell)).alias("cells")).groupBy("digest").agg(F.min_by("cells", "place").alias("cells"))
    first = first.select(F.inline("cells")).groupBy(*cell).agg(F.count("*").alias("n"))
    passed = first.select(*cell, "n")
    copied = rows.groupBy(*cell).agg(F.count("*").alias("n")).unionByName(
        first.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask") + copy_bit)
    return passed.unionByName(copied).groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five filters over all documents, by language and order."""
    return audit(failure_cells(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))), "ABCDE")
