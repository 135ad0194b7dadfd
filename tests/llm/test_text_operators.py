"""Text operators on small made-up rows, checked by brute force or known answers."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import bpe, license_scan, mixing, near_duplicates, repeats, token_files, toxicity, url_filter
from orderpulse.llm.components import components
from orderpulse.session import run_dir

DOC = "doc_id long, text string, source string, size string, key string, print int"


def documents(spark, rows):
    """Rows of (id, text, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y", 1) for i, t, s in rows], DOC)


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_urls(spark):
    rows = [
        (1, "https://Shop.Example.NET/en/a?x#y"), (2, "http://a.net/en/"), (3, "x://example.com/de/1"),
        (4, "http://notexample.com/de/1"), (5, None), (6, "no scheme"), (7, "http://a.org/fr/z"), (7, "http://a.org/fr/z"),
        (None, "http://net"), (9, "a://b?c://d/e"), (10, ""),
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string")
    got = Counter(tuple(r)[:5] for r in url_filter.judge_urls(pages).collect())
    assert got == Counter([
        (1, "shop.example.net", "/en/a", "example.net/en/", "allow"), (2, "a.net", "/en/", "net/", "block"),
        (3, "example.com", "/de/1", "example.com/de/", "block"), (4, "notexample.com", "/de/1", None, "allow"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "a.org", "/fr/z", "org/fr/", "allow"),
        (7, "a.org", "/fr/z", "org/fr/", "allow"), (None, "net", "", None, "allow"), (9, "b", "", None, "allow"),
        (10, "", "", None, "allow"),
    ])
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_template_of_blocked_pages_is_rejected(spark):
    rules = (url_filter.UrlRule("h.com", "/a/x", "block"),)
    urls = [f"http://h.com/a/x{i}" for i in range(60)] + ["http://h.com/a/y1"] + [f"http://h.com/b/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {urls[r.page_id]: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert verdicts["http://h.com/a/y1"] == "block"
    assert verdicts["http://h.com/b/7"] == "allow"


def test_licenses(spark):
    docs = documents(spark, [
        (1, "Licensed under the Apache License, Version 2.0.", "s"), (2, "MIT license MIT LICENSE cc-by", "s"),
        (3, None, "s"), (4, "", None), (5, "mit", "s"), (6, "gnu general gnu general public license", "s"),
        (6, "gnu general gnu general public license", "s"), (None, "Licensed, kindly, under the Apache license version 2.0", "s"),
    ])
    got = Counter(tuple(r)[:7] for r in license_scan.scan_licenses(docs).collect())
    assert got == Counter([
        (1, 8, 1, 3, 3, "apache", "apache,apache-2.0"), (2, 6, 3, 0, 4, "cc-by,mit", "cc-by,mit"),
        (3, 0, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 1, 0, None, None, "", ""),
        (6, 6, 1, 2, 2, "gpl", "gpl"), (6, 6, 1, 2, 2, "gpl", "gpl"), (None, 9, 1, 4, 4, "apache", "apache,apache-2.0"),
    ])
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, words(i, 1 + i % 50), "abc"[i % 3 if i % 10 else 0]) for i in range(3000)] + [(9000, None, "a"), (9001, "", None)]
    docs = documents(spark, rows)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    # The landing may miss by less than one document of average length.
    assert all(abs(taken[s] - target[s]) < 25 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sized = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert got == {"a": pytest.approx(78), "b": 3, "c": 30, None: 0}


@pytest.fixture
def ranks(tmp_path):
    """A made-up vocabulary: all bytes and a few merges."""
    tokens = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"in", b"ing", b"  ", b"aa", b"aaaa"]
    path = tmp_path / "own.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return str(path)


def test_encoding_matches_the_library(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(ranks, "rb") as file:
        known = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=known, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choice("theing's're  \n\t1é中!\x1c\x85") for _ in range(rng.randrange(120))) for _ in range(300)]
    texts += ["a" * 3001, "", None, " ", "'s", texts[0]]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = bpe.encode_documents(docs, ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert (r.ends[-1] if r.ends else 0) == len(text.encode())
    assert bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_id_files(spark, tmp_path):
    rng = np.random.default_rng(1)
    path, lengths = f"{tmp_path}/one.ids", rng.integers(0, 9000, 60)
    ids = rng.integers(0, 50_000, lengths.sum())
    writer = token_files.IdWriter(path)
    for a, b in ((0, 20), (20, 60)):
        writer.add(list(range(a, b)), ids[lengths[:a].sum() : lengths[:b].sum()], lengths[a:b])
    writer.close()
    reader = token_files.IdReader(path)
    for i in (0, 59, 7, 31):
        assert (reader.ids(i) == ids[lengths[:i].sum() : lengths[: i + 1].sum()]).all()


def test_documents_from_id_files(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    from tokenizers import decoders, models, pre_tokenizers

    library = tokenizers.Tokenizer(models.BPE({c: i + 1 for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    library.pre_tokenizer, library.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    library.save(str(tmp_path / "own.json"))
    rows = [(5, "five"), (1, None), (3, "ärger  und\n"), (2, ""), (5, "five")]
    docs = documents(spark, [(i, t, "s") for i, t in rows])
    manifest = token_files.write_ids(docs, str(tmp_path / "own.json"), run_dir(spark, "ids"))
    got = sorted(tuple(r) for r in token_files.read_documents(manifest).collect())
    want, start = [], 0
    for key, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "").ids, 0]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert token_files.write_ids(docs.limit(0), str(tmp_path / "own.json"), run_dir(spark, "ids")).count() == 0


def similar_by_hand(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])


def test_near_duplicates(spark):
    base = words(1, 120).split()
    chain = [" ".join(base[i * 6 :] + [f"n{i}x{j}" for j in range(i * 6)]) for i in range(8)]
    texts = [*chain, *[chain[0]] * 3, words(2, 90), words(3, 90), None, "", "one two", "One, two!", "two one", "x" * 5000]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(None, words(4, 50), "s")])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    linked = similar_by_hand(texts)
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min(classes[j] for j in range(len(texts)) if linked(i, j)) for i in range(len(texts))]
    for i in range(len(texts)):
        assert got[i].n_links == sum(linked(i, j) for j in range(len(texts)) if j != i)
        assert got[i].class_id == classes[i]
    assert got[None].n_links == 0
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_group_of_similar_texts_is_compared_in_blocks(spark):
    base = words(5, 200).split()
    texts = [" ".join([*base[:100], f"own{i}", *base[101:]]) for i in range(200)]
    got = near_duplicates.near_duplicates(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 199)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(edges, run_dir(spark, "chain")).collect()} == {0}


def cut_by_hand(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        yield bytes(np.frombuffer(b, np.uint8)[~gone]), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeats(spark, monkeypatch):
    shared, other = words(6, 80), "é" * 150
    texts = [
        f"{words(7, 60)} {shared} {words(8, 70)}", f"{words(9, 10)} {shared}", f"{shared[5:]} {words(10, 100)} {other}",
        other + "a", "b" * 500, None, "", shared[:150], words(11, 200), words(11, 200),
        *[f"{words(100 + i, 40)} {shared[20:230]} {words(200 + i, 40)}" for i in range(12)],
    ]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    want = dict(enumerate(cut_by_hand(texts)))
    for bucket in (256, 4):  # buckets sorted in one task, and counted by aggregation
        monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket)
        got = repeats.remove_repeats(docs).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == want
        assert {r.doc_id for r in got if r.text is None} == {5}
        assert got[0].asDict()["key"] == "y"
    twice = repeats.remove_repeats(documents(spark, [(1, texts[8], "s")] * 2)).collect()
    assert [r.n_removed for r in twice] == [len(texts[8])] * 2
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def count_spans(spark, texts):
    rows = spark.createDataFrame([(k, t.encode()) for k, t in texts], "key long, bytes binary")
    rows = rows.select("key", F.xxhash64("bytes").alias("print"), "bytes")
    return repeats.repeated_spans(rows, run_dir(spark, "spans")).count()


def test_spans_grow_with_the_copies_of_a_row(spark, monkeypatch):
    shared = words(6, 80)
    one, other = f"{words(7, 60)} {shared} {words(8, 70)}", f"{words(9, 60)} {shared} {words(10, 70)}"
    for bucket in (256, 4):
        monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket)
        few, many = (count_spans(spark, [(None, one)] * n + [(1, other)]) for n in (10, 40))
        assert many <= 4 * few


def test_windows_of_a_common_passage_are_counted_together(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", 4)
    shared = words(6, 80)
    texts = [(i, f"{words(100 + i, 60)} {shared} {words(200 + i, 60)}") for i in range(40)]
    assert count_spans(spark, texts) <= 40 * len(shared) / 8


def test_a_common_sample_without_a_common_window(spark):
    shared = "".join(str(i) for i in range(60))
    texts = [f"{words(i, 80)} {shared} {words(i + 50, 80)}" for i in range(6)]
    got = repeats.remove_repeats(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.n_removed for r in got} == {0}


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand in for insults.
    rows = [(i, words(i, 60) + (" Vorgon!" if i % 7 == 0 else "") + " " + words(i + 5000, 30), "s") for i in range(1500)]
    docs = documents(spark, [*rows, (2000, None, "s"), (2001, "", "s"), (None, "a vorgon", "s")])
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(1500)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    assert len(got) == 1503
    held = [r for r in got if r.held_out and r.doc_id < 1500]
    assert {r.doc_id for r in held} == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r.predicted == int(r.doc_id % 7 == 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.predicted for r in got if r.doc_id in (2000, 2001)} == {0}


def test_digests_of_encoded_documents(spark, ranks):
    encoded = bpe.encode_documents(documents(spark, [(1, "the thing", "s")]), ranks)
    row = bpe.token_digests(encoded).head()
    ids = ",".join(map(str, encoded.head().ids))
    assert row.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(b"the thing").hexdigest()
