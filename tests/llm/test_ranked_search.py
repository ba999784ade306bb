"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

from botsieve.llm import ranked_search

LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def scored(docs, queries, top):
    """(item_id, rank, doc_id, score) by scoring every document for every query."""
    own = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    all_, length = sum(n > 0 for *_, n in own), sum(n for *_, n in own)
    df = Counter(t for _, c, _ in own for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c, n in own:
            m = 50 + 50 * n * all_ // length
            score = sum(math.floor(1000 * math.log((2 * all_ + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, -2**63 if i is None else i, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:top], 1)]
    return out


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Ünder", "ünder", "don't", "A_b", "日本", "x1"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 20, 200])))) for i in range(500)]
    docs += [(i, docs[7][1]) for i in range(900, 980)]  # copies, whose scores tie
    docs += [(None, docs[7][1]), (1000, None), (1001, "?! "), (1002, "w1 " * 40_000), (3, docs[7][1])]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=25))) for i in range(12)] + [(12, docs[0][1]), (13, None), (14, "nowhere"), (15, "w1 W1"), (15, "w2")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item_id string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, doc_id int")
    # Small bounds, so that queries come in several blocks and documents in several shards.
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 800)
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 80)
    monkeypatch.setattr(ranked_search, "STEP", 4)
    key = lambda r: tuple((x is not None, x) for x in r)
    for top in (5, 50):
        got = ranked_search.ranked_search(table, asked, top).collect()
        assert sorted(map(tuple, got), key=key) == sorted(scored(docs, queries, top), key=key)
    assert ranked_search.ranked_search(table.limit(0), asked).count() == 0
    assert ranked_search.ranked_search(table, asked.limit(0)).count() == 0
