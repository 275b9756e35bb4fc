"""Operators that judge or rewrite one row at a time."""

from __future__ import annotations

import datetime
import os
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import decontamination, pseudonyms, quality, toxicity, web_text
from quarry.llm.sentencepiece_transducer import MODEL_FILE, NORMAL, UNKNOWN, Transducer, Vocabulary, tokenize

WORDS = "the quick brown fox jumps over a lazy dog while seven wise owls watch from their old oak tree at night".split()


def frame(spark, texts):
    """Documents with repeated rows, a null id and columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", 1, "x")], "doc_id long, text string, words int, hits string")


def sentence(n, start=0):
    return " ".join(WORDS[(start + k) % len(WORDS)] + ("" if k % 3 else str(start + k)) for k in range(n)) + "."


def test_quality_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t", sentence(80), "a b c " * 40, f"{sentence(60)}\n{sentence(60)}\n# * $ é", "x y z"]
    found = {r.doc_id: r for r in quality.judge(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
    assert found[3].kept and not found[0].kept and not found[4].kept


def test_quality_removes_failing_lines(spark):
    text = f"{sentence(70)}\nHome | News | Sport | Contact\nWe use cookies.\nBUY IT NOW!! CHEAP!!"
    row = quality.judge(frame(spark, [text])).where("doc_id = 0").first()
    assert row.clean_text == sentence(70) and row.kept


def test_benchmark_hits_match_a_plain_search(spark):
    items = [(1, sentence(14, 3)), (2, "Short ITEM here"), (3, None), (4, "..."), (5, sentence(14, 3))]
    texts = [f"before {sentence(14, 3).upper()} after", "a short, item -- HERE short item", sentence(30, 40), None, "", sentence(9, 3)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    for bound in (0, 1000):
        found = {r.doc_id: r for r in decontamination.decontaminate(frame(spark, texts), tests, max_broadcast=bound).collect()}
        for i, text in enumerate(texts):
            words, hit, ids = cut(text), set(), set()
            for item, words_of in ((n, cut(t)) for n, t in items):
                size = min(10, len(words_of))
                for a in range(len(words_of) - size + 1) if size else ():
                    for b in range(len(words) - size + 1):
                        if words[b:b + size] == words_of[a:a + size]:
                            hit.update(range(b, b + size))
                            ids.add(str(item))
            assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(ids))
    cleaned = {r.row.doc_id: r.text for r in decontamination.remove_passages(frame(spark, texts), tests).collect()}
    assert cleaned[0] == "before after" and cleaned[1] == "a short item" and cleaned[3] is None and cleaned[2] == texts[2]
    assert decontamination.decontaminate(frame(spark, texts), tests.limit(0)).where("contaminated").count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented card, phone and address values, made up for this test.
    texts = ["4111 1111 1111 1111", "card 4111111111111111", "4111111111111112", "10.0.0.1", "10.0.0.2", "300.1.1.1", "2021-03-04",
             "04.03.2021", "2021-02-30", "+1 (017) 555-7713", "ann.b@mail.com", None, "", "42 is plain"]
    new = {r.doc_id: r for r in pseudonyms.pseudonymize(frame(spark, texts), "key").collect()}
    text = [new[i].text for i in range(len(texts))]
    digits = [int(c) for c in reversed(text[0].replace(" ", ""))]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", text[0]) and text[1] == "card " + text[0].replace(" ", "")
    assert text[3] != text[4] and all(int(x) < 256 for x in text[3].split("."))
    assert datetime.date.fromisoformat(text[6]).strftime("%d.%m.%Y") == text[7]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", text[9]) and re.fullmatch(r"[a-p]+@[a-p]+\.com", text[10])
    assert all(text[i] != texts[i] for i in (0, 3, 6, 9, 10)) and all(text[i] == texts[i] for i in (2, 5, 8, 11, 12, 13))


def test_pseudonyms_of_dates_keep_their_order_and_stay_different(spark):
    # Invented dates, made up for this test.
    days = [datetime.date(1990, 1, 1) + datetime.timedelta(k) for k in range(365)]
    forms = [f"{d.month:02}/{d.day:02}/{d.year}" for d in days if d.day > 12] + [f"{d.day:02}/{d.month:02}/{d.year}" for d in days]
    texts = [*forms, "12/25/1990", "25/12/1990", "1990-12-25", "5/4/1990", "05/04/1990", "13/13/1990", "12.25.1990"]
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymize(frame(spark, texts), "key").collect()}
    text = [new[k] for k in range(len(texts))]
    assert all(a != b for a, b in zip(texts[:-2], text, strict=False)) and text[-2:] == texts[-2:]
    assert len(set(text[:len(forms)])) == len(forms)
    american, european, iso, short, padded = text[len(forms):-2]
    assert datetime.datetime.strptime(american, "%m/%d/%Y") == datetime.datetime.strptime(european, "%d/%m/%Y") == datetime.datetime.fromisoformat(iso)
    assert short == "/".join(part.lstrip("0") for part in padded.split("/"))


def test_digit_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert numbers.select(pseudonyms.permute_digits(F.col("d"), "k").alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_web_text_follows_the_host(spark):
    page = ('<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body><header>Site</header><nav><li>Home</nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>one\n  two<br>three<p>caf&eacute;</p>'
            '<div class="comments"><p>First!</p></div></article><!-- c --><footer>f</footer></body>')
    pages = [(1, "http://a.b/1", page), (2, "HTTP://a.b/2", page), (3, None, None), (4, "x", ""), (5, "http://c.d", "plain  text"), (1, "http://a.b/1", page)]
    found = web_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 6 and text[1] == text[2] == "A & B\none two three\ncafé"
    assert text[3] == text[4] == "" and text[5] == "plain text"


def test_web_text_keeps_all_parts_of_an_article(spark):
    intro, body = sentence(45), sentence(55, 7)
    parts = f'<div class="intro"><p>{intro}</div><div class="body"><p>{body}</div>'
    items = f"<p>{sentence(20)}<ul>" + f"<li>{sentence(10, 3)}" * 8 + "</ul>"
    wrapped = f'<div class="content has-sidebar"><div class="text"><p>{intro}</div><div class="sidebar"><p>Buy</div></div>'
    bodies = [f"<article>{parts}</article>", f"<article>{items}</article>", wrapped]
    pages = [(10 * k + n, f"http://h{k}.org/{n}", f"<html><body><nav>Home</nav>{body}</body></html>") for k, body in enumerate(bodies) for n in range(3)]
    text = {r.page_id: r.text for r in web_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n in range(3):
        assert text[n] == f"{intro}\n{body}" and text[20 + n] == intro
        assert text[10 + n] == "\n".join([sentence(20), *[sentence(10, 3)] * 8])


def test_tokens_equal_the_library_and_decode_back(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    texts = [None, "", " ", "Hello  world\n\ttabs", "中文 🙂 é", "<s> </s>", "aaaa" * 300, "  lead and trail  ", sentence(50)]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in tokenize(frame(spark, texts), model_path=path).collect()}
    for i, text in enumerate(texts):
        assert found[i].tokens == library.encode(text or "") and found[i].decoded == (text or "")


def test_unigram_path_has_the_least_weight():
    pieces = [("<unk>", 0.0, UNKNOWN), ("▁", -3.0, NORMAL), ("a", -2.0, NORMAL), ("b", -2.0, NORMAL), ("ab", -3.5, NORMAL), ("▁ab", -7.0, NORMAL),
              ("aba", -3.0, NORMAL)]
    coder = Transducer(Vocabulary(pieces, merges=False, dummy_prefix=True, squeeze=False))
    assert coder.encode(["ab", "abab", "aba"])[1].tolist() == [1, 6, 3]
    assert coder.encode(["ab"])[0].tolist() == [1, 4]


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up insults in made-up sentences.
    texts = [sentence(40, k) + (" you glorpface, utter snarkwit glorpface" if k % 4 == 0 else " kind regards to all") for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    score = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    rows = score(docs.where(toxicity.held_out()), "text").collect()
    assert {r.doc_id for r in rows} == {k for k in range(400) if zlib.crc32(str(k).encode()) % 3 == 1}
    right = sum((r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in rows)
    assert right >= 0.95 * len(rows)


def test_toxicity_counts_all_of_a_run_without_spaces(spark):
    # Made-up insults, first within reach of a space and then far from any.
    insults, filler = "glorpfacesnarkwit" * 3, "一二三四五六七八九十" * 20
    measure = toxicity.savings(b" kind regards ", b" glorpface  snarkwit ")
    rows = spark.createDataFrame([(0, filler), (1, insults + filler), (2, filler + insults)], "id long, text string")
    best = [r.best for r in rows.select("id", measure("text")[10].alias("best")).orderBy("id").collect()]
    assert best[0] <= 0 < min(best[1:])


def test_toxicity_without_labels_or_text(spark, labelled):
    docs, labels = labelled
    assert toxicity.fit(docs, labels.limit(0))(docs, "text").where("toxicity <> 0").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    scores = [r.toxicity for r in toxicity.fit(docs, labels)(odd, "text").collect()]
    assert len(scores) == 2 and all(0 <= s < toxicity.THRESHOLD for s in scores)
