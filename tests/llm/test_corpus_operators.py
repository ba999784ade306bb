"""The corpus operators on small built tables, odd rows included."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botsieve.llm import decontamination, fingerprints, language, language_model, line_dedup, near_duplicates, packing, page_text, personal_data, token_counts
from botsieve.llm.byte_bpe import vocabulary_path
from botsieve.llm.families import HELD, _links, confirmed_classes

SCHEMA = "doc_id long, text string, lang string, leaks string, score string, n_lines string, ids string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "x", "x", "x") for i, t, lang in rows], SCHEMA)


def words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa la mu nu xi pi rho".split()) + str(rng.randrange(99)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents():
    """Made-up documents: near copies in several steps, repeats, null and empty texts, a null id."""
    rng, rows = random.Random(1), []
    for family in range(6):
        base = words(rng, 60)
        for copy in range(8):
            own = list(base)
            for _ in range(copy // 2):
                own[rng.randrange(60)] = "changed"
            rows.append((100 * family + copy, " ".join(own), "en"))
    return rows + [(900, None, None), (901, "", "en"), (902, "one two", "en"), (903, "One  two", "en"), (904, "😀 " * 3000, None), (None, "no id", "en")]


OPERATORS = {
    "leaks": lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id item_id", "text")),
    "languages": lambda d: language.identify_languages(d, language.learn_languages(d)),
    "scores": language_model.backoff_scores,
    "lines": line_dedup.deduplicate_lines,
    "fingerprints": fingerprints.fingerprint_edits,
    "personal data": personal_data.personal_data,
    "packing": lambda d: packing.pack(d, vocabulary_path()),
    "tokens": lambda d: token_counts.token_counts(d, vocabulary_path()),
    "near duplicates": near_duplicates.near_duplicates,
    "pages": lambda d: page_text.extract_main_text(d.withColumnRenamed("text", "html").withColumn("text", F.lit(1))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(spark, documents, name):
    operator = OPERATORS[name]
    assert operator(table(spark, documents).limit(0)).count() == 0
    odd = [r for r in documents if r[0] is None or r[0] >= 900]
    result = operator(table(spark, odd + odd[:3])).collect()
    assert {r["doc_id"] for r in result} == {r[0] for r in odd}


def test_near_duplicates_equal_all_pairs(spark, documents):
    sets = {}
    for i, text, _ in documents:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(i for i in sets if i is not None)
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark, documents)).collect()}
    assert {i: got[i]["component_id"] for i in ids} == root
    assert all(got[i]["n_shingles"] == len(sets[i]) for i in ids) and got[None]["kept"]


def test_every_word_counts_in_backoff_scores(spark, monkeypatch):
    # So few words are frequent, and so many tasks share the rest, that a small corpus has all cases.
    monkeypatch.setattr(language_model, "WORD_SHARE", 0.02)
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0.05)
    monkeypatch.setattr(language_model, "PAIRS_PER_PART", 500)
    rng = random.Random(4)
    docs = {i: [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(40))] for i in range(80)}
    count = lambda lists: Counter(x for own in lists for x in own)
    pairs = {i: list(zip(["", *own], own)) for i, own in docs.items()}
    words, all_pairs = count(docs.values()), count(pairs.values())
    total, words[""] = sum(words.values()), sum(map(bool, docs.values()))

    def score(i):
        own = Counter(pairs[i])
        return sum(math.log((all_pairs[a, b] - own[a, b]) / words[a] if all_pairs[a, b] > own[a, b] else 0.4 * words[b] / total) for a, b in pairs[i])

    got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in language_model.backoff_scores(table(spark, [(i, " ".join(w), "en") for i, w in docs.items()])).collect()}
    assert got == {i: (len(w), pytest.approx(score(i))) for i, w in docs.items()}


def test_texts_are_counted_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 100)
    texts = [None, "", *("word " * n for n in (3, 19, 1, 0, 90, 2)), None, *["four letter"] * 50]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    slices = list(language_model.text_slices([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    # Texts are not divided, so the first one of a slice comes on top of its size.
    assert all(sum(len(t or "") for t in s.column("text").to_pylist()[1:]) <= 100 for s in slices)


def test_lines_that_stand_earlier_go(spark):
    line = "this line is long enough to count as a line of its own, number 1"
    docs = [(2, f"a\n{line}\nb", "en"), (1, f"{line}!\nend", "en"), (3, f"{line[:-1]}23\n{line} and a lot more text", "en"), (4, "a", "en")]
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_dedup.deduplicate_lines(table(spark, docs)).collect()}
    assert got == {1: (f"{line}!\nend", []), 2: ("a\nb", [1]), 3: (f"{line} and a lot more text", [0]), 4: ("a", [])}


def test_short_boilerplate_goes(spark):
    docs = [(1, "All rights reserved.\nSome licence, version 4.0.\n}\nPage 1 of 20", "en"),
            (2, "All rights reserved.\nSome licence, version 3.0.\n}\nPage 2 of 20", "en")]
    got = {r["doc_id"]: r["dropped_lines"] for r in line_dedup.deduplicate_lines(table(spark, docs)).collect()}
    assert got == {1: [], 2: [0, 1]}


def test_long_lines_with_a_replaced_word_in_16_go(spark):
    rng = random.Random(2)
    base = words(rng, 50)
    near, far = list(base), list(base)
    for at in (12, 25, 37):
        near[at] = far[at] = "replacement"
    far[49] = "replacement"
    docs = [(1, " ".join(base), "en"), (2, " ".join(near), "en"), (3, " ".join(words(rng, 50)), "en")]
    dropped = lambda docs: {r["doc_id"]: r["dropped_lines"] for r in line_dedup.deduplicate_lines(table(spark, docs)).collect()}
    assert dropped(docs) == {1: [], 2: [0], 3: []}
    assert dropped([docs[0], (2, " ".join(far), "en")]) == {1: [], 2: []}


def test_fingerprints_add_up_and_follow_edits(spark, documents):
    docs = [d for d in documents if d[0] is not None] + [(1000, "p one.\np two.\nlast", "en"), (1001, "last\np two.\np one.", "en")]
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(spark, docs)).collect()}
    assert got[1000]["fingerprint"] == got[1001]["fingerprint"] != got[902]["fingerprint"]
    order = sorted(docs, reverse=True, key=lambda d: d[0])
    for (i, own, _), (_, after, _) in zip(order, order[1:] + order[:1]):
        own, after = own or "", after or ""
        half = len(own) // 2
        assert got[i]["edited_sha256"] == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()


def test_personal_data(spark):
    # Made-up addresses and numbers; the cards and the account are published test values.
    docs = [(1, "mail a.b@c.example.com_d@e.f or 1.2.3.4.5.6.7.256", "en"), (2, "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "en"),
            (3, "IBAN GB82 WEST 1234 5698 7654 32", "en"), (4, "ssn 078-05-1120", "en"), (5, "id 078-05-1120", "en"), (6, "é +1 (717) 555-0202.", "en")]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for spans in r["found"] for s in spans]
           for r in personal_data.personal_data(table(spark, docs)).collect()}
    assert got == {1: [("email", 5, 22), ("email", 22, 28), ("ip", 32, 39)], 2: [("card", 5, 24)], 3: [("iban", 5, 32)], 4: [("ssn", 4, 15)], 5: [],
                   6: [("phone", 2, 19)]}


def test_a_long_chain_of_unlike_items_is_compared_within_its_buckets(spark):
    class AloneInBucket:
        """Matches equal last digits; refuses to hold more items than a bucket of two has."""

        def __init__(self, held):
            assert len(held) <= 2
            self._held = held

        def near(self, item):
            return range(len(self._held))

        def confirm(self, place, item):
            return self._held[place][-1:] == item[-1:]

    n = HELD + 50
    stars = spark.range(n).selectExpr("id leader", "id + 1 id", "id key").union(spark.createDataFrame([(0, 10, n), (10, 20, n)], "leader long, id long, key long"))
    items = lambda ids: ids.selectExpr("id", "cast(cast(id as string) as binary) item")
    got = {r["id"]: r["component"] for r in confirmed_classes(stars, items, AloneInBucket).collect()}
    assert {i for i in got if got[i] == 0} == {0, 10, 20}


def test_a_group_has_fewer_links_than_classes(spark):
    class Alike:
        """Matches everything."""

        def __init__(self, held):
            self._held = held

        def near(self, item):
            return range(len(self._held))

        def confirm(self, place, item):
            return True

    items = spark.range(100).selectExpr("id", "cast(cast(id as string) as binary) item")
    asked = spark.range(100).selectExpr("id", "0L group", "0L part", "0L slice", "id >= 30 passing", "id class")
    assert _links(items, asked, Alike).count() == 99
