"""Similarity join of texts on word n-grams, by MinHash banding.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more.  Texts with the same shingles are one node from the
start, however many copies there are.  Each node gets a MinHash signature cut
into bands; nodes that share a band are candidates.  Candidates are joined to the
smallest node of their band, never to each other, so a band with many members
adds one edge for each.  The connected groups of candidates are then verified on
their full shingle sets.  A large group is cut into blocks and each pair of
blocks is compared in a task of its own, which returns counts and a spanning
forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.bpe import spread
from orderpulse.llm.components import components
from orderpulse.llm.words import word_prints
from orderpulse.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
#: Nodes in a block; a task compares two blocks.
BLOCK_NODES = 64
_SLICE_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def band_shape(similarity: float, recall: float, most: int) -> tuple[int, int]:
    """Bands and rows per band that find a pair of just this similarity with this chance.

    Longer bands let fewer dissimilar pairs through, so the longest are taken
    whose signature has at most ``most`` hashes.
    """
    for rows in range(most, 0, -1):
        share = similarity**rows
        bands = math.ceil(math.log1p(-recall) / math.log1p(-share)) if share < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no band shape reaches this recall with so few hashes")


def shingles(texts: list[bytes], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all shingles of all texts, and how many each text has.

    Words are runs of ASCII letters, digits and non-ASCII characters.  A text
    with fewer words has one shingle of all of them; one without words has none.
    """
    prints, n_words = word_prints(texts)
    upto = np.cumsum(n_words)
    # Words past the end of a short text count as nothing.
    padded = np.append(prints, np.zeros(words, np.uint64))
    count = np.where(n_words, np.maximum(n_words - words + 1, 1), 0)
    at = spread(upto - n_words, count, np.append(0, np.cumsum(count)))
    last = np.repeat(upto, count)
    out = np.zeros(len(at), np.uint64)
    for i in range(words):
        out = (out ^ (out >> np.uint64(31))) * _STEP + np.where(at + i < last, padded[at + i], np.uint64(0))
    return out ^ (out >> np.uint64(29)), count


def signatures(prints: np.ndarray, count: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name each text's shingles, and one hash for each band."""
    full = np.flatnonzero(count)
    names, out = np.zeros((len(count), 2), np.uint64), np.zeros((len(count), bands), np.uint64)
    if len(full):
        first = (np.cumsum(count) - count)[full]
        names[full, 0] = np.add.reduceat(prints * _STEP, first)
        mixed = (prints ^ (prints >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
        names[full, 1] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first)
        small = (prints >> np.uint64(32)).astype(np.uint32)
        rng = np.random.default_rng(5)
        for band in range(bands):
            total = np.full(len(full), band + 1, np.uint64)
            for times, plus in rng.integers(0, 1 << 32, (rows, 2), np.uint32):
                x = small * (times | np.uint32(1)) + plus
                x ^= x >> np.uint32(15)
                x *= np.uint32(0x2C1B3C6D)
                least = np.minimum.reduceat(x, first)
                total = (total ^ (total >> np.uint64(31))) * _STEP + least
            out[full, band] = total
    return names, out


def _describe(bands: int, rows: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= _SLICE_BYTES):
                    size += len(texts[end])
                    end += 1
                names, hashes = signatures(*shingles(texts[start:end]), bands, rows)
                n = end - start
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, n), batch.column(1).slice(start, n),
                        pa.array([x.tobytes() for x in names], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(n + 1) * bands, pa.int32()), pa.array(hashes.view(np.int64).reshape(-1))
                        ),
                    ],
                    names=["key", "print", "node", "bands"],
                )
                start = end

    return describe


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[value]
    owner, column = owner[keep], column[value[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, int(shared.sum()), 8192):
        low, high = np.searchsorted(column, [a, a + 8192])
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[low:high], column[low:high] - a] = 1
        out += held @ held.T
    return out


def compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of each node within its group and pair of blocks, and a node that it hangs on.

    ``rows``: ``node``, ``copies``, ``bytes`` (text), ``own`` (the node's block),
    and ``part``, ``low``, ``high``: the group and the pair of blocks.
    """
    found = []
    for (_, low, high), group in rows.groupby(["part", "low", "high"]):
        prints, count = shingles(group["bytes"].tolist())
        sets = [np.unique(s) for s in np.split(prints, np.cumsum(count)[:-1])]
        sizes = np.array([len(s) for s in sets])
        common = common_counts(sets)
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        linked &= (sizes[:, None] > 0) & ~np.eye(len(sets), dtype=bool)
        if low != high:
            own = group["own"].to_numpy()
            linked &= own[:, None] != own
        root = np.arange(len(sets))
        while True:
            least = np.minimum(root, np.where(linked, root, len(sets)).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        nodes = group["node"].to_numpy()
        found.append(pd.DataFrame({"node": nodes, "links": linked @ group["copies"].to_numpy(), "root": nodes[root]}))
    return pd.concat(found)


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each row of ``docs``: the key, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose text is similar, exact copies
    included.  A class holds all rows that links connect; its id is its smallest
    key.  Case and everything between words are ignored.  Texts with under five
    words are similar only if all their words agree; null, empty and wordless
    texts are copies of each other.  Null keys are kept; a class of nothing else
    has a null id.  An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    bands, per_band = band_shape(similarity, RECALL, MAX_HASHES)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("print"),
        F.coalesce(F.lower(text).cast("binary"), F.lit(b"")).alias("bytes"),
    )
    described = rows.mapInArrow(
        _describe(bands, per_band), f"key {kind}, print long, node binary, bands array<long>"
    )
    described.write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(described.schema).parquet(f"{folder}/signatures")

    # Candidates: an edge from each node to the smallest one of every band that it shares.
    banded = signed.select("node", "bands").distinct().select("node", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    candidates = banded.join(leads, "band").select(F.col("node").alias("a"), "b")
    grouped = components(candidates, f"{folder}/candidates")
    roots = grouped.select("root").distinct().select(F.col("root").alias("node"), "root")
    members = grouped.union(roots)

    # Blocks: every node meets its own block and each other block of its group.
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    once = signed.groupBy("node").agg(F.count("*").alias("copies"), F.min(F.struct("print", "key")).alias("at"))
    texts = rows.select(F.col("key").alias("text_key"), F.col("print").alias("text_print"), "bytes")
    place = (F.col("text_print") == F.col("at.print")) & F.col("text_key").eqNullSafe(F.col("at.key"))
    placed = members.join(sizes, "root").join(once, "node").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    placed.join(texts, place).select(
        "node", "copies", "own", "blocks", F.col("root").alias("part"), "bytes"
    ).write.parquet(f"{folder}/texts")
    placed = spark.read.parquet(f"{folder}/texts")
    tasks = max(1, placed.count() // BLOCK_NODES)
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "copies", "own", "part", "bytes",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        # Small groups share a task; a pair of blocks has its own.
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("part"), F.lit(tasks)))
        .otherwise(F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")))
        .alias("task"),
    )
    compared = met.groupBy("task").applyInPandas(
        lambda rows: compare(rows, similarity), "node binary, links long, root binary"
    )
    compared.write.parquet(f"{folder}/links")
    compared = spark.read.schema(compared.schema).parquet(f"{folder}/links")

    linked = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")), f"{folder}/classes")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        once.join(links, "node", "left")
        .join(linked, "node", "left")
        .select(
            "node", F.coalesce("root", "node").alias("root"), "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    keyed = signed.select("node", "key").join(nodes, "node")
    ids = keyed.groupBy("root").agg(F.min("key").alias("class_id"))
    return keyed.join(ids, "root").select(F.col("key").alias(key), "class_id", "n_links")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of similar documents for every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
