"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from realtyflow.llm import spelling


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plainly(texts, ratio=5):
    words = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(words).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v for w, v in best.items() if v and n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_texts(seed):
    """Words of few letters, so that many are one edit apart, at frequencies that form chains."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abéÉ", k=draw.randrange(5, 9))) for _ in range(300)]
    texts = [" ".join([w.upper() if draw.random() < .1 else w] * draw.choice([1, 4, 5, 6, 30, 200])) for w in words]
    chain = ["abcdefgh " * 900, "abcdefg " * 150, "abcdef " * 25, "abcdeX " * 5]
    return [None, "", "123 --", *texts, *texts[:20], *chain, "a" * 100_000]


@pytest.mark.parametrize("index_words", [1 << 16, 3])
def test_groups_equal_brute_force(spark, monkeypatch, index_words):
    """With indexes of three words nearly every block has several."""
    monkeypatch.setattr(spelling.near_words, "__defaults__", (index_words,))
    texts = made_up_texts(index_words)
    docs = spark.createDataFrame([(t, "clash", i) for i, t in enumerate(texts)], "text string, word string, n int")
    got = {tuple(r) for r in spelling.group_spellings(docs).collect()}
    want = plainly(texts)
    assert got == want
    assert any(r[1] and r[1] != r[2] for r in want)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
