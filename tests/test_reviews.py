"""Review text jobs: reference SQL and hand-made cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import text as X
from quarry.plans import reviews as R
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.ingest_job, R.INGEST_SQL),
    (R.label_job, R.LABEL_SQL),
    (R.rating_counts_job, R.RATING_COUNTS_SQL),
    (R.sentences_job, R.SENTENCES_SQL),
    (R.top_words_job, R.TOP_WORDS_SQL),
    (R.stand_in_report_job, R.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, job, sql):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


def _one(spark, expr, value, ddl="t string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first().out


@pytest.mark.parametrize("token,words", [
    ("0", "zero"), ("007", "seven"), ("15", "fifteen"), ("21", "twenty-one"), ("40", "forty"),
    ("105", "one hundred and five"), ("1234", "one thousand, two hundred and thirty-four"),
    ("1000005", "one million, five"), ("2000000000", "two billion"),
    ("1000000000000", "1000000000000"), ("12a", "12a"),
])
def test_spell_number(spark, token, words):
    assert _one(spark, X.spell_number(F.col("t")), token) == words


def test_stop_words_lower_case_first(spark):
    got = _one(spark, X.drop_words(X.word_tokens(F.col("t")), ["the"]), "The not good good")
    assert got == ["not", "good", "good"]


def test_ngrams_of_short_text(spark):
    assert _one(spark, X.ngrams(X.whitespace_words(F.col("t")), 2), "single") == []
    assert _one(spark, X.ngrams(X.whitespace_words(F.col("t")), 3), "a b c d") == ["a b c", "b c d"]


def test_sequence_padding(spark):
    clean = spark.createDataFrame([(1, "x y z"), (2, "y")], "review_id long, clean_text string")
    ids = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "word string, id int")
    got = {r.review_id: r.sequence for r in R.encode_sequences(clean, ids, 5).collect()}
    assert got == {1: [0, 0, 1, 2, 3], 2: [0, 0, 0, 0, 2]}
    short = {r.review_id: r.sequence for r in R.encode_sequences(clean, ids, 2).collect()}
    assert short[1] == [2, 3]


def test_tfidf_rows_have_unit_length(spark, sf_dir):
    w = R.tfidf_job(spark, sf_dir)
    norms = w.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_vocabulary_idf_of_term_in_every_document(spark):
    # Made-up cleaned reviews: 'common' is in all four training reviews.
    rows = [(i, 1, "common word%d shared" % i) for i in (0, 1, 2, 4)]
    clean = spark.createDataFrame(rows, "review_id long, sentiment_label int, clean_text string")
    v = {r.term: r.idf for r in R.fit_vocabulary(clean, min_df=1, max_df=1.0).collect()}
    assert v["common"] == pytest.approx(1.0)


def test_balanced_sample_is_repeatable(spark, sf_dir):
    a = R.balanced_sample_job(spark, sf_dir, n=50)
    b = R.balanced_sample_job(spark, sf_dir, n=50)
    assert sorted(r.review_id for r in a.collect()) == sorted(r.review_id for r in b.collect())
    sizes = {r.overall: r["count"] for r in a.groupBy("overall").count().collect()}
    assert all(v == 50 for v in sizes.values())


def test_ranking_is_cut_before_one_task_numbers_it(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    counts = spark.range(5000).selectExpr("string(id) term", "id % 100 count")
    top = R._ranked_top(counts, "term", 2000)
    assert "TakeOrderedAndProject" in plan(top) and top.agg(F.count("*"), F.max("rank")).first() == (2000, 2000)
    corpus = spark.range(9000).selectExpr("id review_id", "int(id % 2) overall")
    sample = R.balanced_sample(corpus, 2000)
    assert "hashpartitioning(overall" in plan(sample) and ", _b" in plan(sample)
    ranked = corpus.orderBy(F.xxhash64(F.lit(42), "review_id"), "review_id")
    expected = {r.review_id for k in (0, 1) for r in ranked.where(F.col("overall") == k).limit(2000).collect()}
    assert {r.review_id for r in sample.collect()} == expected


def _words(spark):
    stop = X.stop_set(spark.createDataFrame([("the",), ("not",), ("a",)], "word string"))
    return stop, X.lemma_map(spark.createDataFrame([("batteries", "battery"), ("leaves", "leaf"), ("as", "the")], "form string, lemma string"))


def test_stop_words_come_from_the_list(spark):
    stop, _ = _words(spark)
    assert "games" in stop and "the" in stop and "not" not in stop and "very" not in stop


def test_cleaning_uses_the_lexicon_once(spark):
    stop, lemmas = _words(spark)
    rows = [(1, 1, "Good batteries"), (2, 0, "good battery!"), (3, 1, "The leaves, 21 leaves as a gift"), (4, None, "the THE"), (5, 1, "")]
    clean = R.clean_lemma(spark.createDataFrame(rows, "review_id long, sentiment_label int, review_text string"), stop, lemmas)
    assert {r.review_id: r.clean_text for r in clean.collect()} == {
        1: "good battery", 2: "good battery", 3: "leaf twenty-one leaf the gift"}


def test_basic_cleaning_of_a_made_up_review(spark):
    corpus = spark.createDataFrame([(1, 5, "Don't stop.It's 100 %\nGREAT,the best..."), (2, 1, "The. a")], "review_id long, overall int, review_text string")
    found = {r.review_id: r.clean_text for r in R.clean_basic(corpus, _words(spark)[0]).collect()}
    assert found == {1: "dont stop its one hundred great" + "the best", 2: ""}


def test_accents_of_every_script_are_dropped(spark):
    row = spark.createDataFrame([("Ça va\u0300 \u1ec7 \u0439 \u03ac \u1e69 ß ñ",)], "t string").select(
        X.vocabulary_terms(F.col("t")).alias("terms"), X.strip_accents(F.col("t")).alias("t")).first()
    assert row.t == "Ca va e \u0438 \u03b1 s ß n" and row.terms[:2] == ["ca", "va"]


def test_word_vectors_follow_contexts_and_not_the_number_of_copies(spark):
    # Made-up texts: warm and hot stand beside the same words, cold and chilly beside others.
    pick = random.Random(3)
    texts = [" ".join(pick.choice(words) for words in (around, middle, around)) for _ in range(400) for around, middle in (
        (("sun", "sand", "beach", "sea"), ("warm", "hot")), (("snow", "ice", "wind", "frost"), ("cold", "chilly")))]
    clean = spark.createDataFrame([(text,) for text in [*texts, "", "rare words", None]], "clean_text string")
    once, thrice = ({r.word: r for r in R.fit_word_vectors(some, size=50, epochs=10).collect()}
                    for some in (clean.repartition(5), clean.unionByName(clean).unionByName(clean)))
    assert set(once) == set(thrice) == {"warm", "hot", "cold", "chilly", "sun", "sand", "beach", "sea", "snow", "ice", "wind", "frost"}
    assert all(thrice[w]["count"] == 3 * once[w]["count"] == 3 * sum(w in t.split() for t in texts) for w in ("warm", "cold"))
    assert all(np.allclose(once[w].vector, thrice[w].vector, atol=1e-3) for w in once)

    def cosine(a, b):
        a, b = np.array(once[a].vector), np.array(once[b].vector)
        return a @ b / np.sqrt(a @ a * (b @ b))

    for one, other in (("warm", "hot"), ("cold", "chilly")):
        assert cosine(one, other) > 0.5 + max(cosine(one, w) for w in ("cold", "chilly", "warm", "hot") if w not in (one, other))
