"""Word BPE gives the ids and the decoded text of the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderpulse.llm.word_bpe import PairTable, default_tokenizer_path, encode_words, merge_words


def plain_merge(word: list[int], ranks: dict[tuple[int, int], int], joined: list[int]) -> list[int]:
    """Join the leftmost pair of lowest rank until none is left."""
    while True:
        best = min(((ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(word, word[1:]))), default=(1 << 60, 0))
        if best[0] == 1 << 60:
            return word
        word = [*word[: best[1]], joined[best[0]], *word[best[1] + 2 :]]


def test_merges_follow_rank_then_position():
    chance = random.Random(5)
    names = {s: i for i, s in enumerate(["a", "b", "c", "ab", "aa", "bc", "aab", "abc", "aaa", "aaaa", "cab"])}
    merges = [["a", "a"], ["b", "c"], ["a", "b"], ["aa", "b"], ["a", "bc"], ["aa", "a"], ["aa", "aa"], ["c", "ab"]]
    ranks = {(names[a], names[b]): i for i, (a, b) in enumerate(merges)}
    joined = [names[a + b] for a, b in merges]
    words = [[chance.randrange(3) for _ in range(chance.choice([1, 2, 3, 7, 8, 9, 40, 300]))] for _ in range(400)]
    ids, counts = merge_words(np.concatenate(words), np.array([len(w) for w in words]), PairTable(names, merges))
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [plain_merge(w, ranks, joined) for w in words]


def test_equals_the_library(spark):
    chance = random.Random(6)
    bits = [*"abcthein gS'tdmlrev12½éΣİ̧́ \t\n\x1c\x85中🎉-.", "<|endoftext|>", "'ll", "the", "ing"]
    texts = [None, "", "  \n", "a" * 3000, "word " * 5000, "<|startoftext|>x<|endoftext|>", "same", "same"]
    texts += ["".join(chance.choices(bits, k=chance.randrange(60))) for _ in range(500)]
    # "ids" and "key" are also names that the operator uses itself
    docs = spark.createDataFrame([(i // 2, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, key string")
    library = Tokenizer.from_file(default_tokenizer_path())
    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i // 2, ids, library.decode(ids, skip_special_tokens=False)))
    found = encode_words(docs, default_tokenizer_path()).collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == sorted(want)
    assert encode_words(docs.limit(0), default_tokenizer_path()).count() == 0


def test_other_kinds_of_tokenizer_are_refused(spark, tmp_path):
    with open(default_tokenizer_path()) as file:
        spec = json.load(file)
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(Exception, match="isn't supported"):
        encode_words(docs, str(tmp_path / "other.json")).collect()
