"""Divergence of sources against a plain restatement of its rules."""

import random
import re
from collections import Counter, defaultdict

from botsieve.llm import source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def restated(rows, least, top):
    """(lang, source, part, item, value, rank) for rows of (text, lang, source), term by term."""
    docs, n, sources, found = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for row in rows:
        text, lang, source = (x or "" for x in row)
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(terms))
        n[lang, None].update(terms)
        n[lang, source].update(terms)
        sources[lang].add(source)
    differ = lambda p, q: (p - q)**2 // (p + q)
    for lang, own in sources.items():
        kept = [t for t, c in docs[lang].items() if c >= least]
        share = {}
        for s in [*own, None]:
            all_ = sum(n[lang, s][t] for t in kept) + 2 * len(kept)
            share[s] = {t: 1 + 10**9 * (n[lang, s][t] + 2) // all_ for t in kept}
        for s in own:
            pairs = [(sum(differ(share[s][t], share[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(differ(share[s][t], share[None][t]), t) for t in kept if n[lang, s][t] and share[s][t] > share[None][t]]
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:last]
                found += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return found


def test_equals_the_rules_term_by_term(spark, monkeypatch):
    # Small bounds, so that counts and tables of shares are passed on in many pieces.
    monkeypatch.setattr(source_divergence, "COUNTED_TERMS", 40)
    monkeypatch.setattr(source_divergence, "COMPARED_SHARES", 20)
    rng = random.Random(3)
    words = ["Ä", "ä", "İx", "A-b", "C3po", "don't", "日本", " ", "The", "THE", *"abcdefghij"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None])) for _ in range(60)]
    rows += [(None, "en", "s1"), ("", "en", "silent"), ("alone", "rare", "s1"), ("alone", "rare", "s2"), (None, None, None), ("a " * 50_000, "en", "long")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:5]], "text string, lang string, source string, value int, item string")
    for least, top in ((1, 3), (4, 2)):
        got = source_divergence.source_divergence(table, least, top).collect()
        assert sorted(map(tuple, got)) == sorted(restated(rows + rows[:5], least, top))
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_a_share_is_exact_beyond_64_bits(spark):
    n, all_ = 3 * 10**14 + 7, 10**15 + 9
    got = spark.sql(f"select {n}L n, {all_}L all").select(source_divergence.share("n", "all")).first()[0]
    assert got == 1 + 10**9 * (n + 2) // all_
