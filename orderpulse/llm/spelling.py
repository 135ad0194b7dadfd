"""Spelling variants: words one edit apart, grouped under their most frequent form.

The vocabulary is scanned as a sorted list.  Neighbours in it share a prefix, so
the rows of the edit matrix for that prefix are computed once and hold for the
whole range of words that share it; a range is left as soon as its prefix is
more than one edit away.  Only the three cells around the diagonal can hold such
small distances, so rows are bands of three.

Two words one edit apart agree in their first or in their last part: the edit
can't lie in both.  Each word is therefore listed by its first part and, spelt
backwards, by its last, and only words that share one are compared.  Parts are
just under half a word long, which keeps the lists short and spreads them over
the cluster.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.bpe import spread, strings
from orderpulse.session import run_dir

#: Latin letters up to U+00FF, with the two signs that lie between them.
LETTERS = "a-zÀ-ÿ"

#: Distinct words that a worker counts before it hands them on; bounds its memory.
COUNTED_WORDS = 250_000
#: Texts that it turns into strings at once.
READ_TEXTS = 500
#: Words of the sorted list, and words looked up in it, taken at once.
LISTED_WORDS = 50_000
ASKED_WORDS = 20_000


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z lower-cased, with their occurrences in all texts."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())
            found.clear()
            return pa.RecordBatch.from_arrays(list(words), names=["word", "n"])

        texts = (b.column(0).slice(a, READ_TEXTS) for b in batches for a in range(0, len(b), READ_TEXTS))
        for value in itertools.chain.from_iterable(map(strings, texts)):
            found.update(run.findall(value.encode().lower().decode()))
            if len(found) > COUNTED_WORDS:
                yield handed_on()
        yield handed_on()

    partial = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def part_length(length: int | Column) -> int | Column:
    """Characters that a word of some length, or one longer, shares with any word one edit away, at one end."""
    return F.floor((length - 1) / 2).cast("int") if isinstance(length, Column) else (length - 1) // 2


def listed(words: DataFrame, least_length: int) -> DataFrame:
    """Every word in the lists where it can meet words one edit away.

    ``length`` is that of the shorter word of a pair, so a word stands in the
    lists for its own length and for one less.  ``spelt`` runs backwards in
    lists by the last part.
    """
    own = F.length("word")
    places = F.array(*[
        F.struct(length.cast("int").alias("length"), F.lit(back).alias("back"), spelt.alias("spelt"))
        for length in (own, own - 1)
        for back, spelt in ((False, F.col("word")), (True, F.reverse("word")))
    ])
    rows = words.select(F.explode(places).alias("at"), "n").select("at.*", "n")
    rows = rows.where(F.col("length") >= least_length)
    part = F.substring(F.col("spelt"), F.lit(1), part_length(F.col("length")))
    return rows.repartition("length", "back", part).sortWithinPartitions("length", "back", "spelt")


def near_words(words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(asked, found)`` of positions in a sorted list whose words are one edit apart.

    The list holds distinct words of ``length`` or one more characters.  Pairs that
    differ within the first part, or where both words are the longer ones, are left
    out: they meet in another list.
    """
    size = len(words)
    codes = words.view(np.uint32).reshape(size, length + 1)
    lengths = length + (codes[:, length] != 0)
    codes = np.hstack([codes, np.zeros((size, 2), np.uint32)])
    differs = codes[1:] != codes[:-1]
    shared = np.append(-1, np.argmax(differs, axis=1))
    for a in range(0, size, ASKED_WORDS):
        asked = np.arange(a, min(a + ASKED_WORDS, size))
        depth = part_length(length)
        firsts = np.flatnonzero(shared < depth)
        at = np.searchsorted(firsts, asked, "right") - 1
        band = np.tile(np.array([[1], [0], [1]], np.int8), len(asked))
        while len(asked) and depth <= length:
            # From here on `firsts` are the ranges of words that share one more character.
            ends = np.append(firsts[1:], size)
            deeper = np.flatnonzero(shared <= depth)
            begin, stop = np.searchsorted(deeper, firsts[at]), np.searchsorted(deeper, ends[at])
            parts = stop - begin
            child = spread(begin, parts, np.append(0, np.cumsum(parts)))
            asked, band = np.repeat(asked, parts), np.repeat(band, parts, axis=1)
            letter = codes[deeper[child], depth]
            low = np.minimum(band[0] + (letter != codes[asked, depth - 1]), band[1] + 1)
            middle = np.minimum(np.minimum(band[1] + (letter != codes[asked, depth]), band[2] + 1), low + 1)
            high = np.minimum(band[2] + (letter != codes[asked, depth + 1]), middle + 1)
            band, firsts, at, depth = np.stack([low, middle, high]), deeper, child, depth + 1
            first = firsts[at]
            if depth >= length:
                over = lengths[asked] - depth
                whole = (lengths[first] == depth) & (np.minimum(lengths[asked], lengths[first]) == length)
                distance = np.choose(over + 1, [low, middle, high])
                hit = np.flatnonzero(whole & (distance == 1))
                yield asked[hit], first[hit]
            alone = np.append(firsts[1:], size)[at] == first + 1
            open_ = (np.minimum(np.minimum(low, middle), high) <= 1) & (letter != 0) & ~(alone & (first == asked))
            asked, band, at = asked[open_], band[:, open_], at[open_]


def _best(words: np.ndarray, counts: np.ndarray, length: int, back: bool) -> pa.RecordBatch:
    """For each word of a sorted list: how many near words it meets here, and the most frequent one."""
    pairs = list(near_words(words, length))
    asked, found = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.int64)]) for i in (0, 1))
    plain = np.array([w[::-1] for w in words.tolist()], words.dtype) if back else words
    if back:
        # Words that share their first part as well have met in that list.
        first = plain.view(np.uint32).reshape(len(words), -1)[:, : part_length(length)]
        apart = (first[asked] != first[found]).any(axis=1)
        asked, found = asked[apart], found[apart]
    order = np.lexsort((plain[found], -counts[found], asked))
    asked, found = asked[order], found[order]
    word, at, near = np.unique(asked, return_index=True, return_counts=True)
    best = found[at]
    return pa.RecordBatch.from_arrays(
        [pa.array(plain[word]), pa.array(near), pa.array(plain[best]), pa.array(counts[best])],
        names=["word", "n_near", "form", "form_n"],
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted lists as they arrive, some whole lists of one length and direction at a time."""
    held: list[pa.RecordBatch] = []

    def scanned(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        length, back = rows["length"].to_numpy(), rows["back"].to_numpy()
        cuts = np.flatnonzero((np.diff(length) != 0) | (np.diff(back) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            if b - a > 1:
                words = np.array(rows["spelt"].slice(a, b - a).to_pylist(), f"U{length[a] + 1}")
                yield _best(words, rows["n"].slice(a, b - a).to_numpy(), int(length[a]), bool(back[a]))

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < LISTED_WORDS:
            continue
        rows = pa.Table.from_batches(held)
        length, back, spelt = (rows[c].to_pylist() for c in ("length", "back", "spelt"))

        def part(i: int) -> tuple:
            return length[i], back[i], spelt[i][: part_length(length[i])]

        end = len(rows) - 1
        while end and part(end - 1) == part(end):
            end -= 1
        if end:
            yield from scanned(rows.slice(0, end))
            held = rows.slice(end).to_batches()
    if held:
        yield from scanned(pa.Table.from_batches(held))


def near_forms(words: DataFrame, least_length: int = 7) -> DataFrame:
    """For each of the distinct ``word`` with count ``n`` that has words one edit away:
    ``n_near``, how many, and ``form`` and ``form_n``, the most frequent (ties: the smallest)."""
    kinds = "word string, n_near long, form string, form_n long"
    met = listed(words, least_length).mapInArrow(_scan, kinds)
    return met.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    ).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Every word of a corpus with the form that it is probably a variant of.

    Words are runs of Latin letters (A-Z lower-cased) of at least ``least_length``
    characters and ``least_count`` occurrences ``n`` in all texts together.  ``n_near``
    counts the words one inserted, deleted or replaced character away.  ``form`` is the
    most frequent of them (ties: the smallest), if it occurs at least ``ratio`` times as
    often, with ``form_n`` its count; else both are null.  ``root`` follows forms to the
    last one and is the word itself if it has none.

    Null and empty texts hold no words; repeated rows count again; other columns of
    ``docs`` are left out.  An empty table gives an empty result.
    """
    if least_length < 3 or ratio < 2:
        raise ValueError("words need three characters or more, and forms at least twice the count")
    spark = docs.sparkSession
    root = run_dir(spark, "spelling")
    word_counts(docs, text, least_length, least_count).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    near = words.join(near_forms(words, least_length), "word", "left")
    frequent = F.col("form_n") >= F.col("n") * ratio
    near.select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
    ).write.parquet(f"{root}/forms")
    forms = spark.read.parquet(f"{root}/forms")

    # Counts grow by the ratio from form to form, so the largest count bounds the number of steps.
    most, steps = (forms.agg(F.max("form_n")).first()[0] or 0) // least_count, 0
    while most >= ratio:
        most, steps = most // ratio, steps + 1
    linked = forms.where("form IS NOT NULL").select("word", "form")
    roots = linked.withColumnRenamed("form", "root")
    for _ in range(steps - 1):
        onwards = linked.select(F.col("word").alias("root"), F.col("form").alias("next"))
        roots = roots.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
