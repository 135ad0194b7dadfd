"""Phrase collocations: word sequences that occur together more than their parts suggest.

All suffixes of the texts, cut off after the longest phrase, form a tree whose
nodes are phrases.  It is built in parts, after the vertical partitioning of ERA
(Mansour et al., 2011): suffixes are grouped by their first word so that one group
fits into memory, and each group becomes a subtree of its own.  Suffixes that occur
many times leave a worker as one leaf with a total, and the totals of the leaves
below a node add up to the count of its phrase.  A word too frequent for one group
is extended: its suffixes are grouped by all their words, and shorter phrases that
start with it are leaves of their own.

Two sets of words are sent to all workers as bit tables of a fixed size: the extended
words, and those frequent enough for a phrase, at which suffixes end otherwise.  A
word that is taken for a member by mistake costs some work and changes no count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.bpe import strings
from orderpulse.session import run_dir

#: Words, and the characters that end a piece of text.
TOKEN = re.compile("[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
BREAKS = ".,;:!?\n\x0b\x0c\r"

#: Suffixes that a group may hold before its prefix is extended.
GROUP_SUFFIXES = 500_000
#: A small corpus has so many groups all the same, for the workers to share.
LEAST_GROUPS = 64
#: Bits of the table that stands for a set of words.
TABLE_BITS = 1 << 26
#: Words that a worker reads before it hands on what it counted, and distinct words it numbers.
HELD_WORDS = 1_500_000
NUMBERED_WORDS = 500_000

#: Leaves that leave a worker for one group.
BLOCK = pa.schema(
    [("group", pa.int32()), ("least", pa.int32()), ("lang", pa.string()), ("words", pa.string()), ("leaves", pa.binary())]
)


class _Numbers(dict):
    """Numbers words as they are first asked for."""

    def __init__(self) -> None:
        super().__init__(dict.fromkeys(BREAKS, 0))
        self.words = [""]

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number


class _Numbered:
    """Texts of each language as arrays of word numbers; 0 stands between pieces."""

    def __init__(self) -> None:
        self.numbers = _Numbers()
        self.words = self.numbers.words
        self.texts: dict[str, list[np.ndarray]] = {}
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        found = TOKEN.findall(text.encode().lower().decode())
        codes = np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found))
        self.texts.setdefault(lang, []).extend([codes, np.zeros(1, np.int32)])
        self.size += len(found) + 1

    def full(self) -> bool:
        return self.size > HELD_WORDS or len(self.words) > NUMBERED_WORDS


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[_Numbered]:
    """The texts that a task reads, as many at a time as fit into its memory."""
    held = _Numbered()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
            held.add(lang, text)
            if held.full():
                yield held
                held = _Numbered()
    yield held


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in _numbered(batches):
        words = pa.array(held.words, pa.string())
        for lang, texts in held.texts.items():
            totals = np.bincount(np.concatenate(texts))
            seen = np.flatnonzero(totals[1:]) + 1
            langs = pa.repeat(pa.scalar(lang, pa.string()), len(seen))
            yield pa.RecordBatch.from_arrays([langs, words.take(pa.array(seen)), pa.array(totals[seen])], ["lang", "phrase", "n"])


def totals_by_node(columns: list[np.ndarray], totals: np.ndarray, base: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of columns of numbers below ``base``, and the sum of the totals of each."""
    node, size = columns[0].astype(np.int64), base
    for column in columns[1:]:
        if size * base >= 1 << 62:
            _, node = np.unique(node, return_inverse=True)
            size = len(node)
        node, size = node * base + column, size * base
    order = np.argsort(node)
    first = np.flatnonzero(np.diff(node[order], prepend=-1))
    sums = np.add.reduceat(totals[order], first) if len(first) else totals[:0]
    return [c[order[first]] for c in columns], sums


def _checksums(lang: str, words: list[str]) -> np.ndarray:
    start = zlib.crc32(f"{lang}\0".encode())
    return np.fromiter((zlib.crc32(w.encode(), start) for w in words), np.uint64, len(words))


def word_set(words: DataFrame) -> np.ndarray:
    """A bit for the checksum of each ``lang`` and ``phrase``, in a table of fixed size."""
    bit = F.crc32(F.concat("lang", F.lit("\0"), "phrase").cast("binary")) % TABLE_BITS
    cells = words.select(F.shiftright(bit, 6).alias("cell"), (bit % 64).cast("int").alias("bit"))
    filled = cells.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[filled["cell"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _in_set(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    bit = checksums % np.uint64(TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def suffix_leaves(texts: DataFrame, frequent: np.ndarray, extended: np.ndarray, groups: int, longest: int) -> DataFrame:
    """Distinct suffixes of two to ``longest`` words with their totals, each in the group of its prefix.

    Leaves that leave a worker for the same group travel as one block: its distinct
    ``words``, joined by spaces, and ``leaves``, a table of 32-bit integers with a line
    for each word of the suffixes (a place among ``words``, or -1) and one for the
    totals.  They count for phrases of ``least`` words and more.
    """
    sets = texts.sparkSession.sparkContext.broadcast((frequent, extended))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usable, far = sets.value
        for held in _numbered(batches):
            for lang, parts in held.texts.items():
                codes = np.concatenate([*parts, np.zeros(longest, np.int32)])
                checksums = np.zeros(len(held.words), np.uint64)
                seen = np.flatnonzero(np.bincount(codes))
                checksums[seen] = _checksums(lang, [held.words[i] for i in seen.tolist()])
                codes[~_in_set(usable, checksums)[codes]] = 0
                starts = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
                suffix = [codes[starts], codes[starts + 1]]
                for depth in range(2, longest):
                    suffix.append(np.where(suffix[-1] > 0, codes[starts + depth], 0))
                suffix, totals = totals_by_node(suffix, np.ones(len(starts), np.int64), len(held.words))
                split = _in_set(far, checksums)[suffix[0]]
                found = [(2, 1, [c[~split] for c in suffix], totals[~split])]
                for depth in range(2, longest + 1):
                    whole = split & (suffix[depth - 1] > 0)
                    cut, sums = totals_by_node([c[whole] for c in suffix[:depth]], totals[whole], len(held.words))
                    found.append((depth, depth, cut + [np.zeros(len(sums), np.int32)] * (longest - depth), sums))
                for least, prefix, columns, sums in found:
                    group = np.zeros(len(sums), np.uint64)
                    for column in columns[:prefix]:
                        group = group * np.uint64(0x9E3779B1) + checksums[column]
                    group = ((group >> np.uint64(7)) % np.uint64(groups)).astype(np.int32)
                    yield from _blocks(lang, held.words, least, group, np.vstack([*columns, sums]))

    return texts.mapInArrow(leaves, "group int, least int, lang string, words string, leaves binary")


def _blocks(lang: str, words: list[str], least: int, group: np.ndarray, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(group)
    group, table = group[order], table[:, order]
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)] if len(group) else [0]
    for at in range(0, len(cuts) - 1, 100):
        rows = []
        for a, b in zip(cuts[at : at + 100], cuts[at + 1 : at + 101]):
            used, place = np.unique(table[:-1, a:b], return_inverse=True)
            leaves = np.vstack([place.reshape(-1, b - a) - (used[0] == 0), table[-1:, a:b]])
            texts = " ".join([words[i] for i in used[used > 0].tolist()])
            rows.append((int(group[a]), least, lang, texts, leaves.astype("<i4").tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), BLOCK.types)], schema=BLOCK)


def subtree(blocks: pa.Table, longest: int, least_count: int) -> pa.Table:
    """Phrases of two words and more that occur ``least_count`` times, from the leaves of one group."""
    numbers = _Numbers()
    tables = []
    for least, lang, words, leaves in zip(*(blocks[c].to_pylist() for c in BLOCK.names[1:])):
        table = np.frombuffer(leaves, "<i4").reshape(longest + 1, -1)
        # the place -1, for no word, is the last one
        place = np.array([*map(numbers.__getitem__, words.split(" ")), 0], np.int32)
        heads = np.tile(np.array([[least], [numbers["\n" + lang]]], np.int32), table.shape[1])
        tables.append(np.vstack([heads, place[table[:-1]], table[-1:]]))
    least, *columns, totals = np.hstack(tables)
    found = []
    for depth in range(2, longest + 1):
        here = (columns[depth] > 0) & (least <= depth)
        nodes, sums = totals_by_node(
            [c[here] for c in columns[: depth + 1]], totals[here].astype(np.int64), len(numbers.words)
        )
        often = sums >= least_count
        for lang, *phrase, n in zip(*(c[often].tolist() for c in nodes), sums[often].tolist()):
            found.append((numbers.words[lang][1:], " ".join([numbers.words[w] for w in phrase]), depth, n))
    names = ["lang", "phrase", "words", "n"]
    return pa.Table.from_pylist([dict(zip(names, f)) for f in found], pa.schema(
        [("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())]
    ))


def phrase_counts(texts: DataFrame, longest: int, least_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of one to ``longest`` words that are frequent enough.

    ``texts`` has the columns ``lang`` and ``text``.  Words are counted first: they
    decide on the groups.  A row with the phrase '' holds the words of its language.
    """
    spark = texts.sparkSession
    root = run_dir(spark, "collocations")
    totals = texts.mapInArrow(_word_totals, "lang string, phrase string, n long")
    words = totals.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    every = words.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit("").alias("phrase"), "n")
    words.where(F.col("n") >= least_count).unionByName(every).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    size = words.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
    groups = max(size // GROUP_SUFFIXES, LEAST_GROUPS)
    frequent = words.where("phrase <> ''")
    leaves = suffix_leaves(
        texts, word_set(frequent), word_set(frequent.where(F.col("n") > size // groups)), groups, longest
    )
    phrases = leaves.groupBy("group").applyInArrow(
        lambda table: subtree(table, longest, least_count), "lang string, phrase string, words int, n long"
    )
    single = words.select("lang", "phrase", (F.col("phrase") != "").cast("int").alias("words"), "n")
    single.unionByName(phrases).write.parquet(f"{root}/phrases")
    return spark.read.parquet(f"{root}/phrases")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least_count: int = 10,
    contained_percent: int = 50, keep: int = 2000,
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts, A-Z lower-cased, are cut into pieces at ``. , ; : ! ?`` and line ends, and
    pieces into words at spaces and tabs.  A phrase of two to ``longest`` words that
    occurs ``a`` times, at least ``least_count``, is cut in two where its parts, with
    ``l`` and ``r`` occurrences, score lowest: ``score`` is 1,000,000 a a / (l r), rounded
    down.  It is left out if a longer phrase that contains it has ``contained_percent`` of
    its occurrences.  The best ``keep`` of each language are ranked by score, then
    ``a``, then the phrase itself; ``n`` counts all words of the language.

    Texts without a language form one called ``und``.  Null and empty texts hold no
    words; repeated rows count again; other columns of ``docs`` are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    counts = phrase_counts(texts, longest, least_count)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    words = F.split("phrase", " ")
    inner = F.expr(
        "flatten(transform(sequence(2, greatest(words - 1, 2)), size -> transform(sequence(1, words - size + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, size), ' '))))"
    )
    inside = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left_out = F.coalesce(100 * F.col("longer") >= contained_percent * F.col("a"), F.lit(False))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~left_out)

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.lit(longest)), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(part, ["lang", side])
    # a, l and r below 10**15 keep the products within 38 digits
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    square = (exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    cuts = cuts.withColumn("score", F.call_function("div", square, exact["l"] * exact["r"]))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    every = counts.where("words = 0").select("lang", "n")
    return ranked.join(every, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
