"""Operators that compare documents with each other."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import line_dedup, near_lines, simhash, sparse_suffixes
from quarry.llm.components import connected_components

SYLLABLES = [a + b for a in "bdfgklmnprstv" for b in "aeiou"]


def words(n, seed):
    source = random.Random(seed)
    return ["".join(source.choices(SYLLABLES, k=source.randint(1, 4))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_anchors_meet_within_the_limit():
    import numpy as np

    values = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    code, near = simhash.CoveringCode(), simhash.points_within(values, 2)
    mine = code.anchor(simhash.points_within(values, 1))
    for k in range(0, 500, 25):
        theirs = code.anchor(simhash.points_within(near[k], 1))
        assert np.isin(theirs, mine[k]).any(axis=1).all()


def test_all_links_are_found_also_around_crowded_anchors(spark):
    source = random.Random(3)
    values = {source.getrandbits(64) for _ in range(60)}
    for value in list(values)[:20]:
        values |= {value ^ 1 << source.randrange(64) ^ 1 << source.randrange(64) for _ in range(15)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    expected = {v: v for v in signed}
    for _ in range(12):
        for a in signed:
            expected[a] = min(expected[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    for crowded in (1, 64):
        links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "value long"), 2, crowded)
        assert links.where("bit_count(a ^ b) > 2").isEmpty()
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in signed} == expected


def test_near_copies_share_a_group(spark):
    base = words(400, 1)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:399], "end"]), " ".join(words(400, 2)), None, "", "one two"]
    docs = frame(spark, texts).unionByName(frame(spark, texts[:1]))
    rows = simhash.near_duplicates(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 8 and groups[1] == 0 and groups[3] == 3 and groups[5] == groups[4] == 4 and groups[6] == 6
    assert {r.doc_id for r in simhash.keep_one(docs).collect()} >= {0, 3, 4, 6} and simhash.keep_one(docs).where("doc_id = 0").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def test_lines_stay_once(spark):
    line = " ".join(words(40, 5))
    near = line.replace(line.split()[20], "changed", 1)
    texts = [f"{line}\nfirst own line here", f"second own text\n{line}\n\n", near, None, "", "first own line"]
    docs = frame(spark, texts).unionByName(frame(spark, texts[:1]))
    rows = {r.row.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [rows[k].text for k in range(6)] == [texts[0], "second own text\n\n", "", None, "", texts[5]]
    assert rows[1].removed == [1] and line_dedup.remove_repeated_lines(docs.limit(0)).isEmpty()


def test_a_large_group_of_near_copies_becomes_one(spark):
    base = words(60, 6)
    texts = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(60)]
    assert line_dedup.remove_repeated_lines(frame(spark, texts)).where("text <> ''").count() == 1


def test_groups_equal_those_of_all_pairs(spark):
    source, base = random.Random(12), words(70, 13)
    texts = []
    for _ in range(70):
        copy = list(base)
        for k in source.sample(range(70), source.randint(1, 4)):
            copy[k] = "other"
        texts.append(" ".join(copy))
    shingles = near_lines.Shingles(size=5, words=True, bands=60, rows=1)  # so loose that all copies meet
    sets = [shingles.of(text) for text in texts]
    expected = list(range(70))
    for _ in range(70):
        expected = [min(expected[b] for b in range(70) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])) for a in range(70)]
    lines = frame(spark, texts).select("text", F.xxhash64("text").alias("line"))
    number = {r.line: texts.index(r.text) for r in lines.collect()}
    found = {}
    for r in near_lines.near_groups(frame(spark, texts), lines.distinct(), shingles).collect():
        found.setdefault(r.component, set()).add(texts[number[r.node]])
    groups = {frozenset(texts[a] for a in range(70) if expected[a] == e) for e in set(expected)}
    assert {frozenset(g) for g in found.values()} == {g for g in groups if len(g) > 1}


def test_lines_of_one_template_are_not_all_compared(spark, monkeypatch):
    source, base, compared = random.Random(14), words(80, 15), []
    texts = [" ".join("".join(source.choices("qxyz", k=6)) if k in changed else word for k, word in enumerate(base))
             for changed in (set(source.sample(range(80), 8)) for _ in range(200))]
    plain = near_lines._similar
    monkeypatch.setattr(near_lines, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    assert line_dedup.remove_repeated_lines(frame(spark, texts)).where("text <> ''").count() == 200
    assert 100 < sum(compared) < 10 * len(texts)


def test_copies_just_below_the_limit_are_not_all_compared(spark, monkeypatch):
    source, base, compared = random.Random(16), words(100, 17), []
    texts = [" ".join("".join(source.choices("qxyz", k=6)) if k in changed else word for k, word in enumerate(base))
             for changed in (set(source.sample(range(100), 5)) for _ in range(150))]
    plain = near_lines._similar
    monkeypatch.setattr(near_lines, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or plain(pairs, *rest))
    kept = line_dedup.remove_repeated_lines(frame(spark, texts)).where("text <> ''").count()
    assert sum(compared) < 10 * len(texts)
    monkeypatch.setattr(near_lines, "MANY", 1)  # all lines meet by their rarest shingles
    assert line_dedup.remove_repeated_lines(frame(spark, texts)).where("text <> ''").count() == kept


def test_a_link_into_a_component_that_outgrows_the_largest_is_found(spark):
    # Twelve lines of one bucket, in the order of their hashes; only 3-5 joins 1 to 4 with 5 to 10.
    links = [(1, 2), (2, 3), (3, 4), (5, 6), (6, 7), (8, 9), (9, 10), (6, 9), (3, 5), (11, 11), (12, 12)]
    shingles = near_lines.Shingles(size=1, words=True, bands=1, rows=1, similarity=0.2)
    parts = {k: [f"w{a}x{b}x{n}" for a, b in links if k in (a, b) for n in range(4)] for k in range(1, 13)}
    every = " ".join(word for part in parts.values() for word in part)
    shared = next(w for w in (f"s{k}" for k in range(10000))
                  if near_lines.band_keys([w], shingles)[0, 0] == near_lines.band_keys([f"{w} {every}"], shingles)[0, 0])
    slot = lambda text: ((xxhash.xxh64_intdigest(text, 42) + 2**63) % 2**64) * 12 // 2**64 + 1
    texts = [next(t for t in (" ".join([shared, *parts[k]]) + " " * n for n in range(1000)) if slot(t) == k) for k in parts]
    lines = frame(spark, texts).select("text", F.xxhash64("text").alias("line"))
    groups = near_lines.near_groups(frame(spark, texts), lines, shingles).collect()
    assert len(groups) == 10 and len({r.component for r in groups}) == 1


def test_blank_lines_with_carriage_returns_stay(spark):
    text = "First line of a letter.\r\n\r\nSecond line of it.\r\n\t\r\nThird and last line."
    docs = spark.createDataFrame([(1, text), (2, "\r\n\r\nAnother text altogether, not a letter.")], "doc_id long, text string")
    assert {r.row.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_a_passage_is_found_behind_common_boilerplate(spark):
    # In each set of six documents all have the same 45 words; two of them also share the five around those.
    bodies = []
    for n in range(8):
        common, around = words(45, 1000 + n), words(5, 2000 + n)
        for k in range(6):
            inner = around[:2] + common + around[2:] if k in (2, 4) else common
            bodies.append(words(60, 3000 + 10 * n + k) + inner + words(60, 4000 + 10 * n + k))
    rows = sparse_suffixes.repeated_passages(frame(spark, [" ".join(b) for b in bodies])).collect()
    assert {r.doc_id: r.n_repeated for r in rows} == {k: 50 if k % 6 == 4 else 0 for k in range(48)}


def test_repeated_passages_match_a_plain_search(spark):
    passage, source = words(70, 8), random.Random(9)
    bodies = [words(120, 20 + k) for k in range(12)]
    for k, body in enumerate(bodies[:8]):
        at = source.randrange(len(body))
        body[at:at] = passage[: 49 if k == 3 else 70]
    docs = frame(spark, [" ".join(b) for b in bodies] + [None, "", " ".join(bodies[11])])
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in sparse_suffixes.repeated_passages(docs).collect()}
    windows = {}
    for k, body in enumerate([*bodies, [], [], bodies[11]]):
        hit = set()
        for i in range(len(body) - 49):
            if windows.setdefault(tuple(body[i:i + 50]), k) != k:
                hit.update(range(i, i + 50))
        covered = {i for a, b in found[k] for i in range(a, b)}
        assert covered == hit


def test_passages_are_shuffled_once_to_find_their_first_place(spark, monkeypatch, capsys):
    plain = sparse_suffixes.save

    def explained(df, name):
        if name == "seeds":
            df.collect()
            df.explain()
        return plain(df, name)

    monkeypatch.setattr(sparse_suffixes, "save", explained)
    passage = words(60, 90)
    docs = frame(spark, [" ".join(passage + words(20, 91 + k)) for k in range(3)])
    assert [r.n_repeated for r in sparse_suffixes.repeated_passages(docs).orderBy("doc_id").collect()] == [0, 60, 60]
    assert "ReusedExchange" in capsys.readouterr().out


def test_a_word_repeated_many_times_is_one_passage(spark):
    own = [words(60, 40 + k) for k in range(3)]
    texts = [own[0] + ["so"] * 3000, ["so"] * 20000 + own[1], own[2] + ["so"] * 49]
    rows = {r.doc_id: r for r in sparse_suffixes.repeated_passages(frame(spark, [" ".join(t) for t in texts])).collect()}
    assert [[tuple(s) for s in rows[k].spans] for k in range(3)] == [[], [(0, 20000)], []]


def test_extension_equals_a_plain_comparison():
    source = random.Random(4)
    for _ in range(200):
        a, b = (source.choices("xy", k=source.randint(1, 90)) for _ in range(2))
        i, j = source.randrange(len(a)), source.randrange(len(b))
        start, end = i, i
        while start and start - i + j and a[start - 1] == b[start - 1 - i + j]:
            start -= 1
        while end < len(a) and end - i + j < len(b) and a[end] == b[end - i + j]:
            end += 1
        assert sparse_suffixes.extend(a, b, [(i, j)], 3) == ([[start, end]] if end - start >= 3 else [])


def test_pipeline_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    for _, stage in corpus_pipeline.STAGES[1:]:
        columns, before = docs.columns, docs.count()
        docs = stage(spark, docs, odd_dir).cache()
        assert 0 < docs.count() <= before
        assert stage is corpus_pipeline.encode or docs.columns == columns
