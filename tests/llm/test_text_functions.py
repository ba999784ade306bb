"""The operators' functions on single texts, against plain restatements of what they compute."""

import os
import random

import numpy as np
import pytest

from botsieve.llm import byte_bpe, line_dedup
from botsieve.llm.decontamination import ItemSearch
from botsieve.llm.edit_distance import best_match, distance_within, letter_masks
from botsieve.llm.language import LanguageModel, profile
from botsieve.llm.page_text import blocks, evidence, main_text, source_side
from botsieve.llm.packing import Packer
from botsieve.llm.shingles import shingle_set
from botsieve.llm.token_counts import TokenCounter


def distance(a: str, b: str, anywhere: bool = False) -> int:
    """Edit distance by the whole matrix; to the nearest part of ``b`` if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row) if anywhere else row[-1]


def edited(text: str, edits: int, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars) + 1)
        chars[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
    return "".join(chars)


def test_edit_distances():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b = edited(a, rng.randint(0, 4), rng)
        for most in range(4):
            assert distance_within(a, b, most) == min(distance(a, b), most + 1)
            if a:
                assert best_match(letter_masks(a), len(a), b + a[:3], most) == min(distance(a, b + a[:3], True), most + 1)


def test_lines_within_the_threshold_share_a_segment_key():
    rng = random.Random(2)
    for _ in range(2000):
        a = "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(40, 60)))
        b = a[:rng.randint(21, 39)]
        keys, places = line_dedup.segment_keys([a, "é", edited(a, line_dedup.EDITS, rng), b, edited(b, 1, rng)])
        own = [set(keys[places == i]) for i in range(5)]
        assert own[0] & own[2] and own[3] & own[4] and not own[1]


def test_lines_within_the_threshold_for_words_share_a_key():
    rng = random.Random(5)
    for _ in range(1000):
        a = [str(rng.randrange(10**6)) for _ in range(rng.randint(16, 150))]
        b = list(a)
        for _ in range(len(a) // line_dedup.WORDS_PER_EDIT):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        keys, places = line_dedup.word_keys([" ".join(a), "short", " ".join(b)])
        if min(len(a), len(b)) // line_dedup.WORDS_PER_EDIT == len(a) // line_dedup.WORDS_PER_EDIT:
            assert line_dedup.same_line(" ".join(a), " ".join(b)) and set(keys[places == 0]) & set(keys[places == 2])


def test_lines_of_any_length_within_the_edits_share_a_key():
    rng = random.Random(6)
    for _ in range(2000):
        a = " ".join(str(rng.randrange(10**rng.randint(1, 6))) for _ in range(rng.randint(40, 70)))
        b = list(a)
        for _ in range(line_dedup.EDITS):
            at = rng.randrange(len(b))
            b[at:at + rng.randint(0, 1)] = rng.choice(["", "a", " ", "\u6f22"])
        keys, places = line_dedup.line_keys([a, "short", "".join(b).strip()])
        assert set(keys[places == 0]) & set(keys[places == 2])


def test_items_are_found_within_their_budget():
    rng = random.Random(3)
    item = "the quick brown fox jumps over the lazy dog and then it runs far away from here"
    search = ItemSearch([("a", item), ("a", item), ("short", "fox"), ("none", None)])
    assert search.find("x " * 50 + item.upper().replace(" ", "\n\n") + " y") == [("a", 0), ("a", 0)]
    for _ in range(200):
        assert {i for i, _ in search.find("before " + edited(item, 4, rng) + " after")} == {"a"}
    assert search.find(item[:50]) == search.find(None) == search.find("") == ItemSearch([]).find(item) == []


def test_shingles():
    assert len(shingle_set(None)) == len(shingle_set(" \n\t")) == 0
    assert len(shingle_set("a b")) == len(shingle_set("a b c d e")) == 1
    assert (shingle_set("A b\x0bc d e f") == shingle_set("a B c D e\nF")).all()
    assert len(np.intersect1d(shingle_set("a b c d e f"), shingle_set("x a b c d e"))) == 1
    assert len(shingle_set("É a b c d")) == 1 and shingle_set("É a b c d") != shingle_set("é a b c d")
    assert len(shingle_set("x" * 100_000 + " b c d e f g")) == 3


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load(byte_bpe.vocabulary_path())


def test_tokens_are_those_of_the_vocabulary_file(bpe):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    counter, rng = TokenCounter(bpe), random.Random(4)
    texts = ["", "  a  b\n\n c", "a\n\n b", " ", "a ", "<|endoftext|>hi <|endoftext|>", "it's we'LL", "é ½ ²", "日本語　x", "\x85 a\x1c b", "a" * 3000]
    texts += ["".join(rng.choice([" ", "\n", "a", "The", "'s", "é", "7", "!", "\t", " ", "ing"]) for _ in range(30)) for _ in range(500)]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.ids(text).tolist() == ids and counter.count(text) == len(ids), repr(text)
    assert counter.count(None) == 0


def test_packer_fills_all_but_one_sequence():
    rng, packer = random.Random(5), Packer(64, 10, 4)
    docs = {i: np.arange(rng.randint(1, 200), dtype=np.uint32) for i in range(300)}
    for i, ids in docs.items():
        packer.add(i, 0, ids, len(ids))
    packer.close(with_ids=True)
    rows, used, done = packer.rows, {}, {}
    for doc, start, length, _, total, sequence, offset, _ in rows:
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + length
        done.setdefault(doc, []).append((start, length))
    assert sorted(used.values())[1:] == [64] * (len(used) - 1)
    for doc, ids in docs.items():
        at = 0
        for start, length in sorted(done[doc]):
            assert start == at
            at += length
        assert at == len(ids)


def test_profiles_without_letters_are_unknown():
    assert profile(None) is profile("") is profile("12 + 3!") is None
    model = LanguageModel(["x"], np.stack([profile("hello there")]), np.zeros(512, np.float32))
    assert model.predict("12") == ("und", 0.0) and model.predict("Hello, THERE")[0] == "x"
    assert model.predict("hello there")[1] == pytest.approx(1, abs=1e-5)


def test_minimum_cut_against_all_labellings():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.randint(-5, 5) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 3)) for _ in range(2 * n)]
        edges = [e for e in edges if e[0] != e[1]]
        cost = lambda labels: (sum(abs(s) for s, on in zip(scores, labels) if (s > 0) != on and s)
                               + sum(c for a, b, c in edges if labels[a] != labels[b]))
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert cost(source_side(scores, edges)) == best


# A made-up page with the parts that readers don't come for.
PAGE = """<html><head><title>t</title><script>"</p>"</script></head><body><header class="site-header"><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><main><article><h1>T &amp; t</h1><div class="ad">Buy a very long advert that reads like real content.</div>
<p>Short.<p>Longer &lt;text&gt; here<br>more&nbsp;x</p><aside>side</aside></article><section id="comments"><p>First! I like this.</p></section></main>
<form><label>Mail</label></form><footer><p>(c)</p>"""


def test_main_text():
    assert main_text(PAGE) == "T & t\nShort.\nLonger <text> here more x"
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("<div><p>Only text.</p>And more") == "Only text.\nAnd more"


def test_the_cut_mends_misleading_and_missing_names():
    """A made-up page: no section tags, one paragraph named like a widget, boilerplate without names."""
    prose = ["Sales rose in every region of the country " * 6 + str(i) for i in range(3)]
    imprint = "All offers on this site are subject to change and come without any promise " * 2 + "as ever"
    page = (f'<div><h1>Sales</h1><p>{prose[0]}</p><p class="share">{prose[1]}</p><p><a href="t">See the full</a> table</p><p>{prose[2]}</p></div>'
            f'<div><div><a href="h">Home</a></div><div>{imprint}</div><div><a href="a">About</a></div></div>')
    want = ["Sales", prose[0], prose[1], "See the full table", prose[2]]
    alone = [b.text for b in blocks(page) if evidence(b, False) > 0]
    assert prose[1] not in alone and "See the full table" not in alone and imprint in alone
    assert main_text(page).split("\n") == want
