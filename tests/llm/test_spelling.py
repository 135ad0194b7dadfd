"""Spelling variants equal a comparison of all words with all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderpulse.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(texts: list[str | None], least_length: int, ratio: int) -> set[tuple]:
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= least_length)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    forms = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    return rows


def test_equals_comparing_all_words(spark):
    chance = random.Random(7)
    words = ["".join(chance.choices("abÀ×", k=chance.randrange(3, 9))) for _ in range(300)]
    texts = [" ".join(chance.choices(words, weights=[1 / (i + 1) for i in range(300)], k=80)) for _ in range(60)]
    # chains of forms: each word is ten times as frequent as the one before
    texts += ["Pqrstuw " * 2, "pqrstuv " * 20, "pqrstxv-" * 200, "pqrstxvy." * 2000]
    texts += [None, "", "zz" * 2000 + " " + "zz" * 2000, "zz" * 2000 + "z " + "zz" * 2000 + "z", "ÀÉabc ÀÉabc àÉabc àÉabc"]
    docs = spark.createDataFrame([(1, t, "x", 2) for t in texts], "doc_id long, text string, word string, n int")
    found = spelling_variants(docs, least_length=5, ratio=10)
    assert {tuple(r) for r in found.collect()} == plain_variants(texts, 5, 10)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
