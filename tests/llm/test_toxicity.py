"""Toxicity scores on texts that taught nothing."""

import random

import pytest

from botsieve.llm import toxicity

# Made-up words stand for insults.
INSULTS = ["glimborf", "snarkwad", "fribblehead", "zonkity"]


def texts(rng, n, toxic):
    """Made-up texts of 20 to 400 words, the toxic ones with an insult for each 25 words or so."""
    out = []
    for _ in range(n):
        words = [f"{rng.choice(['ba', 'lo', 'mi', 'ter', 'un'])}{rng.choice(['ran', 'sel', 'tod', 'vik'])}{int(rng.paretovariate(0.8)) % 500}" for _ in range(rng.randrange(20, 400))]
        if toxic:
            for _ in range(1 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ".", "!", "s"]))
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    rows = [(i, text, i % 5 == 0) for i, text in enumerate(t for _ in range(60) for t in texts(rng, 1, True) + texts(rng, 4, False))]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text, _ in rows], "doc_id long, text string, score string, predicted int")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(5, 0), (5, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    return docs, labels


def test_texts_that_taught_nothing(spark, tables):
    model = toxicity.learn_toxicity(*tables)
    rng = random.Random(7)
    for toxic in (True, False):
        found = [model.score(t) >= 0.5 for t in texts(rng, 100, toxic)]
        assert found.count(toxic) >= 95
    # One insult far behind the start of a long text still counts in its window.
    long = " ".join(texts(rng, 60, False))
    assert model.evidence(f"{long} {' '.join(INSULTS)} {long}")[2] > model.evidence(long)[2]


def test_windows_hold_the_whole_text(monkeypatch):
    text = "Some  words\nof a long téxt " * 500
    whole = b"".join(toxicity.windows(text))
    assert len(whole) == len(" ".join(text.split()).encode()) + 1
    monkeypatch.setattr(toxicity, "SLICE", 700)
    assert b"".join(toxicity.windows(text)) == whole
    assert list(toxicity.windows(None)) == list(toxicity.windows(" \n")) == []
    assert max(map(len, toxicity.windows("x" * 5000 + " y"))) == 5001


def test_odd_rows_and_missing_labels(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (None, "glimborf " * 50_000, "x", 1), (2, "", "x", 1)], docs.schema)
    model = toxicity.learn_toxicity(docs, labels)
    got = {(r["doc_id"], r["score"], r["predicted"]) for r in toxicity.score_toxicity(odd, model).collect()}
    assert len(got) == 3 and {i for i, _, p in got if p} == {None}
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.learn_toxicity(docs.limit(0), labels) is None
    assert {r["score"] for r in toxicity.score_toxicity(odd, None).collect()} == {0.0}
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0
