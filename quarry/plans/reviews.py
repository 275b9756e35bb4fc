"""Product-review sentiment study: corpus ingestion, statistics, cleaning,
TF-IDF, word vectors, sequences and classifier reports.

Reviews are rated 1-5 stars; a rating above 3 is positive.  Every job works
per review (one row per document), so the corpus is never concatenated or
gathered on the driver; corpus-wide tables (word counts, vocabularies) are
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import text as X
from quarry.operators import word_vectors as V
from quarry.session import cut_lineage, new_work_path
from quarry.sources.tables import load

CORPUS_TABLE = "review_corpus"
SENTENCE_SPLIT = r"\."
#: Parts in which the reviews of a rating are ranked before the best of all parts are.
SAMPLE_BUCKETS = 64


def _is_train(c: str = "review_id") -> Column:
    return (F.col(c) % 4) < 3


# ---------------------------------------------------------------- ingest


def ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review records with only rating and text decoded, one row per
    review_id, records without text dropped (blank texts stay)."""
    raw = load(spark, base_dir, "reviews").select("review_id", "overall", "review_text")
    return raw.dropDuplicates(["review_id"]).where(F.col("review_text").isNotNull())


def ingest_job(spark: SparkSession, base_dir: str, table: str = CORPUS_TABLE) -> DataFrame:
    """Store the corpus table for the later text jobs and return it."""
    ingest(spark, base_dir).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def with_label(corpus: DataFrame, cut: int = 3) -> DataFrame:
    """1 when the rating is above ``cut``, 0 otherwise, NULL without rating."""
    o = F.col("overall")
    return corpus.withColumn("sentiment_label", F.when(o > cut, 1).when(o <= cut, 0).cast("int"))


def label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_label(ingest(spark, base_dir))


def balanced_sample(corpus: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """``min(n, class size)`` reviews of each rating, without replacement.

    Reviews are ordered within their class by a seeded hash of the id, so the
    draw is repeatable and independent of partitioning.  Each class is first
    cut to ``n`` rows within hashed buckets, so no task sorts a whole class."""
    order = [F.xxhash64(F.lit(seed), "review_id"), F.col("review_id")]
    kept = corpus.withColumn("_b", F.pmod(F.hash("review_id"), F.lit(SAMPLE_BUCKETS)))
    for keys in (["overall", "_b"], ["overall"]):
        w = Window.partitionBy(*keys).orderBy(*order)
        kept = kept.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    return kept.drop("_b")


def balanced_sample_job(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    return balanced_sample(ingest(spark, base_dir), n, seed)


def rating_counts(labelled: DataFrame) -> DataFrame:
    """Reviews and share per star rating and per sentiment label."""
    parts = []
    for kind in ("overall", "sentiment_label"):
        g = labelled.where(F.col(kind).isNotNull()).groupBy(F.col(kind).cast("int").alias("value")).agg(
            F.count(F.lit(1)).alias("reviews"))
        w = Window.partitionBy()
        parts.append(g.select(F.lit(kind).alias("kind"), "value", "reviews",
                              (F.col("reviews") / F.sum("reviews").over(w)).alias("share")))
    return parts[0].unionByName(parts[1])


def rating_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_counts(label_job(spark, base_dir))


# ------------------------------------------------------------ statistics


def sentences(corpus: DataFrame) -> DataFrame:
    """Pieces of each review cut at every full stop, with positions."""
    return corpus.select("review_id", F.posexplode(F.split("review_text", SENTENCE_SPLIT, -1)).alias(
        "position", "sentence"))


def sentences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentences(ingest(spark, base_dir))


def corpus_stats(corpus: DataFrame) -> DataFrame:
    """Characters, distinct trimmed sentences and distinct words per review."""
    pieces = F.transform(F.split("review_text", SENTENCE_SPLIT, -1),
                         lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return corpus.select(
        "review_id",
        F.char_length("review_text").cast("long").alias("n_chars"),
        F.size(F.array_distinct(F.filter(pieces, lambda s: s != ""))).cast("long").alias("n_sentences"),
        F.size(F.array_distinct(X.whitespace_words(F.col("review_text")))).cast("long").alias("n_words"))


def corpus_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_stats(ingest(spark, base_dir))


def _ranked_top(counts: DataFrame, key: str, k: int, partition: Sequence[str] = ()) -> DataFrame:
    order = [F.col("count").desc(), F.col(key)]
    if not partition:
        counts = counts.orderBy(*order).limit(k)  # only these reach the single task that numbers them
    w = Window.partitionBy(*partition).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_words(corpus: DataFrame, k: int = 50) -> DataFrame:
    """Most frequent lower-cased whitespace words, with weights relative to
    the most frequent.  The per-rank filter lets Spark keep only the top rows
    of each partition before the final single-partition ranking."""
    counts = corpus.select(F.explode(X.whitespace_words(F.col("review_text"))).alias("word")).groupBy(
        "word").agg(F.count(F.lit(1)).alias("count"))
    top = _ranked_top(counts, "word", k)
    return top.select("rank", "word", "count",
                      (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight"))


def top_words_job(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return top_words(ingest(spark, base_dir), k)


def top_ngrams(corpus: DataFrame, k: int = 20, sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Most frequent word bigrams and trigrams; n-grams never cross reviews."""
    words = X.whitespace_words(F.col("review_text"))
    parts = []
    for n in sizes:
        g = corpus.select(F.explode(X.ngrams(words, n)).alias("ngram")).groupBy("ngram").agg(
            F.count(F.lit(1)).alias("count"))
        parts.append(_ranked_top(g, "ngram", k).select(F.lit(n).alias("n"), "rank", "ngram", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_ngrams_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return top_ngrams(ingest(spark, base_dir), k)


# -------------------------------------------------------------- cleaning


def stop_set(spark: SparkSession, base_dir: str) -> list[str]:
    """The stop words of the cleaning jobs."""
    return X.stop_set(load(spark, base_dir, "stop_words"))


def stop_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir).select(
        "review_id", X.drop_words(X.word_tokens(F.col("review_text")), stop_set(spark, base_dir)).alias("tokens"))


def spell_numbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir).select(
        "review_id", X.spell_numbers(X.word_tokens(F.col("review_text"))).alias("tokens"))


def clean_basic(corpus: DataFrame, stop: Sequence[str]) -> DataFrame:
    """Lower, cut at full stops, split on white space, strip ASCII
    punctuation, drop empty and stop words, spell numbers, rejoin."""
    pieces = F.split(F.lower(F.col("review_text")), SENTENCE_SPLIT, -1)
    words = F.flatten(F.transform(pieces, lambda p: F.split(p, X.WHITESPACE)))
    stripped = F.transform(words, lambda w: F.regexp_replace(w, X.ASCII_PUNCTUATION, ""))
    kept = X.drop_words(F.filter(stripped, lambda w: w != ""), stop)
    return corpus.select("review_id", "overall", F.array_join(X.spell_numbers(kept), " ").alias("clean_text"))


def clean_basic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_basic(ingest(spark, base_dir), stop_set(spark, base_dir))


def clean_lemma(labelled: DataFrame, stop: Sequence[str], lemmas: dict[str, str]) -> DataFrame:
    """Word tokens, stop words dropped, forms replaced by their lemmas, numbers
    spelled, joined with spaces; reviews left empty are dropped."""
    tokens = X.lemmatize(X.drop_words(X.word_tokens(F.col("review_text")), stop), lemmas)
    return labelled.select("review_id", "sentiment_label", F.array_join(X.spell_numbers(tokens), " ").alias("clean_text")).where(
        F.col("clean_text") != "")


def cleaned(spark: SparkSession, base_dir: str, labelled: DataFrame) -> DataFrame:
    """``clean_lemma`` with the stop list and the lexicon of a table folder."""
    return clean_lemma(labelled, stop_set(spark, base_dir), X.lemma_map(load(spark, base_dir, "lemmas")))


CLEAN_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("sentiment_label", T.IntegerType()),
    T.StructField("clean_text", T.StringType())])
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_round_trip(df: DataFrame, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Write a stage as a headed CSV folder in the shared work area and read
    it back with its schema, as the hand-over to the next stage."""
    path = new_work_path(spark, name)
    df.write.options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def clean_lemma_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_round_trip(cleaned(spark, base_dir, label_job(spark, base_dir)), spark, "review_clean", CLEAN_SCHEMA)


# ---------------------------------------------------------------- TF-IDF


def fit_vocabulary(clean: DataFrame, min_df: int = 3, max_df: float = 0.95, size: int = 7000) -> DataFrame:
    """Unigram and bigram vocabulary of the training reviews with smoothed
    idf = ln((1 + n) / (1 + df)) + 1, the ``size`` most frequent kept.

    Document frequencies are two aggregations; the kept table is bounded by
    ``size``, so numbering it needs no global sort of the data."""
    train = clean.where(_is_train())
    n_docs = train.agg(F.count(F.lit(1)).alias("_n"))
    per_doc = train.select("review_id", F.explode(X.vocabulary_terms(F.col("clean_text"))).alias("term")).groupBy(
        "review_id", "term").agg(F.count(F.lit(1)).alias("c"))
    stats = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("c").alias("total_count"))
    stats = stats.join(n_docs, how="inner", on=F.lit(True)).where(
        (F.col("df") >= min_df) & (F.col("df") <= max_df * F.col("_n")))
    kept = _ranked_top(stats.withColumnRenamed("total_count", "count"), "term", size).withColumnRenamed(
        "count", "total_count")
    kept = kept.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    return kept.select("term", "index", "df", "total_count",
                       (F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1).alias("idf"))


def vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_vocabulary(clean_lemma_job(spark, base_dir))


def tfidf(clean: DataFrame, vocab: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights of every review over the vocabulary."""
    counts = clean.select("review_id", F.explode(X.vocabulary_terms(F.col("clean_text"))).alias("term")).groupBy(
        "review_id", "term").agg(F.count(F.lit(1)).alias("c"))
    v = vocab.select("term", "idf")
    raw = counts.join(v, ["term"]).select("review_id", "term", (F.col("c") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") ** 2).over(Window.partitionBy("review_id")))
    return raw.select("review_id", "term", (F.col("raw") / norm).alias("weight"))


def tfidf_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_lemma_job(spark, base_dir)
    return tfidf(clean, fit_vocabulary(clean))


def top_terms(weights: DataFrame, k: int = 10) -> DataFrame:
    """Highest and lowest weighted terms of every review."""
    parts = []
    for direction, order in (("high", F.col("weight").desc()), ("low", F.col("weight").asc())):
        w = Window.partitionBy("review_id").orderBy(order, F.col("term"))
        parts.append(weights.withColumn("rank", F.row_number().over(w).cast("int")).where(
            F.col("rank") <= k).select("review_id", F.lit(direction).alias("direction"), "rank", "term", "weight"))
    return parts[0].unionByName(parts[1])


def top_terms_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_terms(tfidf_job(spark, base_dir), k)


def chi2_terms(weights: DataFrame, clean: DataFrame, k: int = 20) -> DataFrame:
    """Terms most associated with the label: chi-square of per-class weight
    sums against the class shares of the training reviews."""
    train = clean.where(_is_train() & F.col("sentiment_label").isNotNull()).select("review_id", "sentiment_label")
    shares = train.agg(
        (F.count_if(F.col("sentiment_label") == 0) / F.count(F.lit(1))).alias("s0"),
        (F.count_if(F.col("sentiment_label") == 1) / F.count(F.lit(1))).alias("s1"))
    o = weights.join(train, ["review_id"]).groupBy("term").agg(
        F.sum(F.when(F.col("sentiment_label") == 0, F.col("weight")).otherwise(0.0)).alias("o0"),
        F.sum(F.when(F.col("sentiment_label") == 1, F.col("weight")).otherwise(0.0)).alias("o1"))
    o = o.join(shares, how="inner", on=F.lit(True))
    t = F.col("o0") + F.col("o1")
    e0, e1 = t * F.col("s0"), t * F.col("s1")
    chi = (F.when(e0 > 0, (F.col("o0") - e0) ** 2 / e0).otherwise(0.0)
           + F.when(e1 > 0, (F.col("o1") - e1) ** 2 / e1).otherwise(0.0))
    scored = o.select("term", chi.alias("count"))
    return _ranked_top(scored, "term", k).select("rank", "term", F.col("count").alias("chi2"))


def chi2_terms_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    clean = clean_lemma_job(spark, base_dir)
    return chi2_terms(tfidf(clean, fit_vocabulary(clean)), clean, k)


# ---------------------------------------------------------- word vectors


def fit_word_vectors(clean: DataFrame, size: int = 300, window: int = 2, min_count: int = 20,
                     epochs: int = 30, seed: int = 7) -> DataFrame:
    """Skip-gram word vectors over cleaned tokens; one row per word with at
    least ``min_count`` occurrences: word, count, vector."""
    return V.fit_word_vectors(clean.select(F.col("clean_text").alias("text")), size, window, min_count, epochs, seed)


def word_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the vectors and save them for the similarity and sequence jobs."""
    vecs = fit_word_vectors(cut_lineage(clean_lemma_job(spark, base_dir)))
    path = new_work_path(spark, "review_word_vectors")
    vecs.write.parquet(path)
    return spark.read.parquet(path)


def cosine_neighbours(items: DataFrame, key: str, vec: str, seeds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to each seed by cosine, the seed itself
    excluded, ties by key.  Seeds are a caller-given list, so the broadcast
    side is bounded by that list; the per-seed top-k filter is applied in
    every partition before the shuffle."""
    norm = F.sqrt(F.aggregate(F.col(vec), F.lit(0.0), lambda acc, x: acc + x * x))
    it = items.select(F.col(key).alias("_key"), F.col(vec).alias("_v"), norm.alias("_n"))
    sd = seeds.select(F.col(key).alias("seed"), F.col(vec).alias("_sv"), norm.alias("_sn"))
    pairs = it.join(F.broadcast(sd), F.col("_key") != F.col("seed"))
    dot = F.aggregate(F.zip_with("_v", "_sv", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    sim = F.when((F.col("_n") > 0) & (F.col("_sn") > 0), dot / (F.col("_n") * F.col("_sn")))
    scored = pairs.select("seed", "_key", sim.alias("similarity")).where(F.col("similarity").isNotNull())
    w = Window.partitionBy("seed").orderBy(F.col("similarity").desc(), F.col("_key"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def similar_words(vectors: DataFrame, seeds: Sequence[str], k: int = 10) -> DataFrame:
    s = vectors.where(F.col("word").isin(list(seeds)))
    out = cosine_neighbours(vectors, "word", "vector", s, k)
    return out.select("seed", "rank", F.col("_key").alias("neighbour"), "similarity")


def similar_words_job(spark: SparkSession, base_dir: str, seeds: Sequence[str] | None = None,
                      k: int = 10) -> DataFrame:
    vecs = fit_word_vectors(cut_lineage(clean_lemma_job(spark, base_dir)))
    if seeds is None:
        seeds = ["good", "bad", "great", "quality"]
    return similar_words(vecs, seeds, k)


def similar_embeddings(emb: DataFrame, seeds: Sequence[int] | None = None, k: int = 10) -> DataFrame:
    """Cosine neighbours of seed vectors in an embedding table."""
    e = emb.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    if seeds is None:
        s = e.orderBy("vec_id").limit(3)
    else:
        s = e.where(F.col("vec_id").isin(list(seeds)))
    out = cosine_neighbours(e, "vec_id", "embedding", s, k)
    return out.select("seed", "rank", F.col("_key").alias("vec_id"), "similarity")


def similar_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_embeddings(load(spark, base_dir, "embeddings"))


# ------------------------------------------------------------- sequences


def word_ids(clean: DataFrame, size: int = 5000) -> DataFrame:
    """Words ranked by training count (ties by word) numbered from 1; only
    ids below ``size`` are kept, so the table is bounded by ``size``."""
    counts = clean.where(_is_train()).select(F.explode(F.split("clean_text", " ")).alias("word")).groupBy(
        "word").agg(F.count(F.lit(1)).alias("count"))
    top = _ranked_top(counts, "word", size - 1)
    return top.select("word", F.col("rank").alias("id"))


def encode_sequences(clean: DataFrame, ids: DataFrame, length: int = 500) -> DataFrame:
    """Each review as word ids, unknown words dropped, the last ``length``
    ids kept, zeros prepended to ``length``."""
    ex = clean.select("review_id", F.posexplode(F.split("clean_text", " ")).alias("pos", "word"))
    known = ex.join(F.broadcast(ids), ["word"])
    seqs = known.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_s"))
    seqs = seqs.select("review_id", F.transform("_s", lambda s: s["id"]).alias("_ids"))
    all_reviews = clean.select("review_id").join(seqs, ["review_id"], "left").select(
        "review_id", F.coalesce("_ids", F.array().cast("array<int>")).alias("_ids"))
    n = F.size("_ids")
    tail = F.when(n > length, F.slice("_ids", n - length + 1, length)).otherwise(F.col("_ids"))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - n, F.lit(0)))
    return all_reviews.select("review_id", F.concat(pad, tail).cast("array<int>").alias("sequence"))


def sequences_job(spark: SparkSession, base_dir: str, size: int = 5000, length: int = 500) -> DataFrame:
    clean = clean_lemma_job(spark, base_dir)
    return encode_sequences(clean, word_ids(clean, size), length)


def embedding_matrix(spark: SparkSession, ids: DataFrame, vectors: DataFrame, size: int = 5000,
                     dim: int = 300) -> DataFrame:
    """One row per id 0..size-1 with its word's vector, zeros where none."""
    grid = spark.range(size).select(F.col("id").cast("int").alias("id"))
    rows = grid.join(ids, ["id"], "left").join(vectors.select("word", "vector"), ["word"], "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return rows.select("id", "word", F.coalesce("vector", zeros).alias("vector"))


def embedding_matrix_job(spark: SparkSession, base_dir: str, size: int = 5000) -> DataFrame:
    clean = cut_lineage(clean_lemma_job(spark, base_dir))
    return embedding_matrix(spark, word_ids(clean, size), fit_word_vectors(clean), size)


# ---------------------------------------------------------------- reports


def classification_report(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class tp, fp, fn, support, precision, recall and F1, plus
    accuracy and macro and weighted averages, from one confusion count."""
    cm = scored.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    rows = []
    for cls in (0, 1):
        rows.append(cm.agg(
            F.lit(str(cls)).alias("row"),
            F.sum(F.when((F.col("a") == cls) & (F.col("p") == cls), F.col("c")).otherwise(0)).alias("tp"),
            F.sum(F.when((F.col("a") != cls) & (F.col("p") == cls), F.col("c")).otherwise(0)).alias("fp"),
            F.sum(F.when((F.col("a") == cls) & (F.col("p") != cls), F.col("c")).otherwise(0)).alias("fn"),
            F.sum(F.when(F.col("a") == cls, F.col("c")).otherwise(0)).alias("support")))
    per = rows[0].unionByName(rows[1])

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = per.select("row", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "support")])
    per = per.withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", ratio(F.col("tp"), F.col("support")))
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    tot = per.agg(F.sum("support").alias("s"), F.sum("tp").alias("hits"))
    acc = tot.select(F.lit("accuracy").alias("row"), *[F.lit(None).cast("long").alias(c) for c in ("tp", "fp", "fn")],
                     F.col("s").cast("long").alias("support"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), ratio(F.col("hits"), F.col("s")).alias("f1"))
    macro = per.agg(F.lit("macro avg").alias("row"), *[F.lit(None).cast("long").alias(c) for c in ("tp", "fp", "fn")],
                    F.sum("support").cast("long").alias("support"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))
    s = F.sum("support")
    weighted = per.agg(F.lit("weighted avg").alias("row"), *[F.lit(None).cast("long").alias(c) for c in ("tp", "fp", "fn")],
                       s.cast("long").alias("support"),
                       ratio(F.sum(F.col("precision") * F.col("support")), s).alias("precision"),
                       ratio(F.sum(F.col("recall") * F.col("support")), s).alias("recall"),
                       ratio(F.sum(F.col("f1") * F.col("support")), s).alias("f1"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted)


def stand_in_report_job(spark: SparkSession, base_dir: str, cut: float = 0.5) -> DataFrame:
    """Report of stand-in scores ((review_id mod 100) / 100) against labels."""
    lab = label_job(spark, base_dir).where(F.col("sentiment_label").isNotNull())
    scored = lab.select(F.col("sentiment_label").alias("actual"),
                        F.when((F.col("review_id") % 100) / 100 >= cut, 1).otherwise(0).alias("predicted"))
    return classification_report(scored)


# ------------------------------------------------- reference SQL (DuckDB)

_INGEST = "(SELECT DISTINCT review_id, overall, review_text FROM reviews WHERE review_text IS NOT NULL)"

INGEST_SQL = f"SELECT * FROM {_INGEST}"

LABEL_SQL = f"""
SELECT review_id, overall, review_text,
  CAST(CASE WHEN overall > 3 THEN 1 WHEN overall <= 3 THEN 0 END AS INTEGER) AS sentiment_label
FROM {_INGEST}"""

RATING_COUNTS_SQL = f"""
WITH l AS ({LABEL_SQL})
SELECT 'overall' AS kind, overall AS value, count(*) AS reviews,
  count(*) / sum(count(*)) OVER () AS share FROM l WHERE overall IS NOT NULL GROUP BY overall
UNION ALL
SELECT 'sentiment_label', sentiment_label, count(*), count(*) / sum(count(*)) OVER ()
FROM l WHERE sentiment_label IS NOT NULL GROUP BY sentiment_label"""

SENTENCES_SQL = f"""
SELECT review_id, CAST(generate_subscripts(string_split(review_text, '.'), 1) - 1 AS INTEGER) AS position,
  unnest(string_split(review_text, '.')) AS sentence
FROM {_INGEST}"""

TOP_WORDS_SQL = f"""
WITH w AS (SELECT unnest(regexp_split_to_array(lower(review_text), '\\s+')) AS word FROM {_INGEST}),
c AS (SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word COLLATE "C") AS INTEGER) AS rank,
        word, count FROM c)
SELECT rank, word, count, count / (SELECT max(count) FROM c) AS weight FROM r WHERE rank <= 50"""

CLASSIFICATION_REPORT_SQL = f"""
WITH l AS ({LABEL_SQL}),
s AS (SELECT sentiment_label AS a, CASE WHEN (review_id % 100) / 100 >= 0.5 THEN 1 ELSE 0 END AS p
      FROM l WHERE sentiment_label IS NOT NULL),
per AS (
  SELECT CAST(c AS VARCHAR) AS row,
    count(*) FILTER (WHERE a = c AND p = c) AS tp, count(*) FILTER (WHERE a <> c AND p = c) AS fp,
    count(*) FILTER (WHERE a = c AND p <> c) AS fn, count(*) FILTER (WHERE a = c) AS support
  FROM s, (SELECT 0 AS c UNION ALL SELECT 1) k GROUP BY c),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                ELSE 0 END AS f1 FROM m)
SELECT row, tp, fp, fn, support, precision, recall, f1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, NULL, sum(support), NULL, NULL,
  CASE WHEN sum(support) > 0 THEN sum(tp) / sum(support) ELSE 0 END FROM f
UNION ALL SELECT 'macro avg', NULL, NULL, NULL, sum(support), avg(precision), avg(recall), avg(f1) FROM f
UNION ALL SELECT 'weighted avg', NULL, NULL, NULL, sum(support),
  sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support) FROM f"""


def embedding_low_rank_job(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Truncated SVD summary of the embedding matrix (rows as given, not
    centred)."""
    from quarry.operators.vectors import low_rank_summary
    return low_rank_summary(load(spark, base_dir, "embeddings"), "embedding", k)
