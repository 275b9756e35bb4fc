"""The filter audit against a plain simulation of every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from quarry.llm.filter_audit import audit, failure_cells

COLUMNS = "doc_id long, text string, lang string, mask int"


def simulated(rows, labels):
    """Run every order of the filters over the documents, one document at a time."""
    first, failed = {}, []
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, lang, _ in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        capitals = len(re.findall("[A-Z]", text))
        rules = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first and (i is None or first[text] < i)}
        failed.append((lang or "", {k for k, bad in rules.items() if bad},
                       any(q == 1 for n, q, _ in labels if n == i), any(t == 1 for n, _, t in labels if n == i)))
    report = {}
    for part in {row[0] for row in failed}:
        left, removed_by = [row for row in failed if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            for k, letter in enumerate(order):
                gone = [r for r in left if letter in r[1] and not r[1] & set(order[:k])]
                removed_by[letter] += len(gone)
                report[part, order, k + 1] = [
                    sum(not r[1] & set(order[:k + 1]) for r in left), len(gone), sum(letter in r[1] for r in left) - len(gone),
                    sum(r[1] == {letter} for r in left), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (found, order, step), counts in report.items():
            if found == part:
                counts.append(removed_by[order[step - 1]])
    return report


@pytest.fixture(scope="module")
def rows():
    varied = " ".join(f"word{k}" for k in range(120))
    return [(1, varied, "en", 0), (2, varied, "de", 0), (3, varied, None, 0), (3, varied, "en", 0), (None, varied, "en", 0),
            (4, "the same " * 80, "en", 0), (5, "SHOUT # " * 70, "de", 0), (6, None, "en", 0), (7, "", "de", 0),
            (8, varied + " $5", "en", 0), (9, " \t\n", "en", 0), (10, "É" * 9 + "A", "en", 0), (None, "alone", "fr", 0)]


def test_counts_equal_a_simulation(spark, rows):
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, None, 1), (5, 0, 1), (None, 1, 1)]
    cells = failure_cells(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(r[:3]): list(r[3:]) for r in audit(cells, "ABCDE").collect()}
    assert found == simulated(rows, [x for x in labels if x[0] is not None])


def test_any_number_of_filters_and_no_documents(spark):
    cells = spark.createDataFrame([("x", 0, 5, 1, 0), ("x", 3, 2, 0, 2), ("x", 1, 1, 0, 0)], "part string, mask int, docs long, good long, toxic long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in audit(cells, "PQ").collect()}
    assert found == {("PQ", 1): (5, 3, 0, 1, 4), ("PQ", 2): (5, 0, 2, 0, 2), ("QP", 1): (6, 2, 0, 0, 2), ("QP", 2): (5, 1, 2, 1, 4)}
    assert audit(cells.limit(0), "PQ").count() == 0
    with pytest.raises(ValueError):
        audit(cells, "PP")
