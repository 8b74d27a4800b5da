"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def ranking_by_scoring_all(documents, items, results=10):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in documents if _terms(text)]
    n_documents, n_terms = len(counted), sum(sum(terms.values()) for _, terms in counted)
    holding = Counter(term for _, terms in counted for term in terms)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in counted:
            factor = 100 - 90 + 90 * sum(counts.values()) * n_documents // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * factor)) for term in terms)
            scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scores)[:results], 1) if score < 0]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(4000)] + ["Über", "ÄRGER", "x y", "it's", "a-b"]
    found = [" ".join(rng.choices(words, k=int(rng.paretovariate(0.8)) + 1)) for _ in range(700)]
    return list(enumerate(found + found[:30] + [None, "", " .,! ", "w1 " * 20_000, "W1", "w1"]))


def _ranked(spark, documents, items):
    table = spark.createDataFrame([(doc_id, text, "x", 1) for doc_id, text in documents],
                                  "doc_id long, text string, item_id string, score int").repartition(5)
    queries = spark.createDataFrame([(item_id, text, 1) for item_id, text in items],
                                    "item_id long, text string, doc_id int")
    return sorted((tuple(row) for row in search(table, queries).collect()), key=str)


def test_search_equals_scoring_all(spark, documents, monkeypatch):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(documents[rng.randrange(700)][1].split(), k=rng.randint(1, 40))))
             for i in range(40)]
    items += [items[0], (3, "w1 w2 Über"), (None, "w1"), (90, None), (91, ""), (92, "nowhere"), (93, "über ÄRGER")]
    expected = ranking_by_scoring_all(documents, items)
    assert _ranked(spark, documents, items) == expected
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 100)
    assert _ranked(spark, documents, items) == expected


def test_search_without_rows(spark, documents):
    assert _ranked(spark, [], [(1, "w1")]) == []
    assert _ranked(spark, documents, []) == []
    assert _ranked(spark, [(1, None), (None, "w1")], [(1, "w1")]) == []
