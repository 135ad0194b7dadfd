"""Collocations equal counts of all phrases taken one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from orderpulse.llm import collocations as module
from orderpulse.llm.collocations import collocations


def plain_collocations(rows: list[tuple], keep: int) -> list[tuple]:
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            size[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if len(p) > 1 and a >= 10}
        scored = []
        for phrase, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(phrase) and phrase in (q[:2], q[1:])]
            if any(2 * b >= a for b in longer):
                continue
            score, k = min((1_000_000 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, size[lang], -score))
    return sorted(found)


def sample_rows() -> list[tuple]:
    chance = random.Random(8)
    words = ["The", "the", "of", "é", "É", " ", "new", "york", "city", "a-b", "🎉", *"bcdefghijk"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]
    weights = [3 / (i + 1) for i in range(len(words))]
    rows = [(None, None), ("en", ""), ("en", " . , "), ("xx", "one word"), ("en", "the of " * 3000)]
    for _ in range(250):
        text = "".join(w + chance.choice(ends) for w in chance.choices(words, weights, k=40))
        rows.append((chance.choice(["en", "en", "fr", None, "und"]), text + " new york city"))
    return rows


def test_equals_counting_one_by_one(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(t, g, 1, "x") for g, t in rows], "text string, lang string, n int, phrase string")
    want = plain_collocations(rows, 30)
    assert sorted(tuple(r) for r in collocations(docs, keep=30).collect()) == want
    assert len({lang for lang, *_ in want}) == 3


def test_batches_of_any_size_give_the_same_totals(monkeypatch):
    texts = [(t or "").encode() for _, t in sample_rows()]
    batches = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([t])], ["lang", "text"]) for t in texts]

    def totals() -> Counter:
        found = Counter()
        for batch in module._word_totals(iter(batches)):
            for phrase, n in zip(batch["phrase"].to_pylist(), batch["n"].to_pylist()):
                found[phrase] += n
        return found

    at_once = totals()
    monkeypatch.setattr(module, "HELD_WORDS", 50)
    assert totals() == at_once


def test_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
