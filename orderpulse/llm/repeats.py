"""Remove passages that occur more than once, byte for byte, anywhere in a corpus.

A byte goes if some 200-byte string that covers it also starts at another place,
in another text or the same one.  A suffix array would show this as neighbours
that share 200 bytes; here the suffixes are dealt to buckets and only buckets
that can hold such neighbours are sorted:

1.  Cover samples (:mod:`.cover`): equal windows hold the same sample at the same
    place.  Windows whose sample occurs once in the corpus are unique and go no
    further.
2.  Runs of windows that occur twice as a whole are repeated throughout.  What
    is left are the distinct runs around a common sample: the suffixes of one
    bucket.
3.  A bucket's windows are sorted by fingerprint, one bucket after another, and
    equal neighbours are repeated.  Samples with very many occurrences would
    make buckets that no task can hold; their windows are counted by a grouped
    aggregation instead, which spreads them over all tasks.  Blocks of
    neighbouring windows are counted first, and single windows only where a
    block as a whole occurs once.
4.  The repeated runs of each text are merged and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.cover import GRAM, WINDOW, Fingerprints, cover_runs
from orderpulse.session import run_dir

#: Occurrences of a sample beyond which its windows are counted by aggregation.
BUCKET_ROWS = 256
# Neighbouring windows counted as one; about the root of the number that can share a sample.
_BLOCK = 12
# What a task handles at once: bytes of text when looking for runs, rows in the later steps.
_SLICE_BYTES = 500_000
_SLICE_ROWS = 1024


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each value ends."""
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets[1:] - offsets[0]).astype(np.int64)


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of values with about ``_SLICE_BYTES`` together; a longer value stands alone."""
    a = 0
    while a < len(ends):
        before = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
        yield a, b
        a = b


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``_SLICE_ROWS``."""
    for batch in batches:
        for a in range(0, batch.num_rows, _SLICE_ROWS):
            yield batch.slice(a, _SLICE_ROWS)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        data, ends = _buffers(batch.column(2))
        for a, b in _slices(ends):
            before = int(ends[a - 1]) if a else 0
            runs = cover_runs(data[before : ends[b - 1]], ends[a:b] - before)
            rows = pa.array(runs.text + a)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array(runs.start, pa.int32()), pa.array(runs.count, pa.int32()),
                    pa.array(runs.sample, pa.int64()), pa.array(runs.content, pa.int64()),
                ],
                names=["key", "print", "start", "count", "sample", "content"],
            )


def _windows(prints: Fingerprints, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, value and place of every window of several values."""
    counts = np.diff(ends, prepend=0) - WINDOW + 1
    value = np.repeat(np.arange(len(ends)), counts)
    place = np.arange(len(value)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.append(0, ends[:-1])
    return prints.rolling(WINDOW)[starts[value] + place], value, place


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the distinct runs, which come ordered by sample."""
    waiting: list[pa.RecordBatch] = []

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        data, ends = _buffers(rows["piece"].chunk(0))
        prints, value, place = _windows(Fingerprints(data), ends)
        order = np.argsort(prints, kind="stable")
        ranked = prints[order]
        same = ranked[1:] == ranked[:-1]
        repeated = np.zeros(len(prints), bool)
        repeated[order] = np.append(False, same) | np.append(same, False)
        repeated |= (np.asarray(rows["copies"]) > 1)[value]
        at = np.flatnonzero(repeated)
        # Neighbouring windows make one span.
        apart = (np.diff(at) > 1) | (np.diff(value[at]) > 0)
        first, last = at[np.append(True, apart)[: len(at)]], at[np.append(apart, True)[: len(at)]]
        which = pa.array(value[first])
        return pa.RecordBatch.from_arrays(
            [
                rows["sample"].chunk(0).take(which), rows["content"].chunk(0).take(which),
                pa.array(place[first], pa.int32()), pa.array(place[last] + WINDOW, pa.int32()),
            ],
            names=["sample", "content", "from", "to"],
        )

    for batch in _parts(batches):
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < _SLICE_ROWS:
            continue
        rows = pa.Table.from_batches(waiting)
        samples = np.asarray(rows["sample"])
        cut = int(np.searchsorted(samples, samples[-1]))  # the last bucket may go on
        if cut:
            yield solve(rows.slice(0, cut))
            waiting = rows.slice(cut).combine_chunks().to_batches()
    if waiting:
        yield solve(pa.Table.from_batches(waiting))


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring windows, with the fingerprints of the block and of each window.

    Blocks are laid out from the sample, so that equal passages fall into equal blocks.
    """
    for rows in _parts(batches):
        data, ends = _buffers(rows.column("piece"))
        prints = Fingerprints(data)
        windows, value, place = _windows(prints, ends)
        starts = np.append(0, ends[:-1])
        grams = prints.rolling(GRAM).view(np.int64)[starts[:, None] + np.arange(WINDOW - GRAM + 1)]
        sample = np.argmax(grams == np.asarray(rows.column("sample"))[:, None], axis=1)
        block = (sample[value] - place) // _BLOCK
        first = np.flatnonzero(np.append(True, (np.diff(block) != 0) | (np.diff(value) != 0)))
        bounds = np.append(first, len(windows))
        at = starts[value[first]] + place[first]
        which = pa.array(value[first])
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("sample").take(which), rows.column("content").take(which),
                rows.column("copies").take(which), pa.array(place[first], pa.int32()),
                pa.array(prints.of(at, at + np.diff(bounds) - 1 + WINDOW).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(windows.view(np.int64))),
            ],
            names=["sample", "content", "copies", "place", "block", "windows"],
        )


def _count_windows(pieces: DataFrame) -> DataFrame:
    """Repeated windows of the distinct runs, counted over all tasks."""
    blocks = pieces.mapInArrow(
        _list_blocks, "sample long, content long, copies long, place int, block long, windows array<long>"
    )
    distinct = blocks.groupBy("block").agg(
        F.sum("copies").alias("times"), F.first(F.struct("sample", "content", "place", "windows")).alias("at")
    )
    whole = blocks.join(distinct.where("times > 1").select("block"), "block").select(
        "sample", "content", F.col("place").alias("from"), (F.col("place") + F.size("windows") + (WINDOW - 1)).alias("to")
    )
    # Windows of repeated blocks count as well, since a block that occurs once can share some of them.
    windows = distinct.select("times", "at.sample", "at.content", "at.place", F.posexplode("at.windows").alias("i", "window"))
    common = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    place = F.col("place") + F.col("i")
    single = windows.where("times = 1").join(common, "window").select(
        "sample", "content", place.alias("from"), (place + WINDOW).alias("to")
    )
    return whole.unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist()):
            parts, at, gone, n = [], 0, 0, 0
            for span in sorted((s["from"], s["to"]) for s in found or ()):
                if span[0] > at or not n:
                    parts.append(text[at : span[0]])
                    n, at, gone = n + 1, span[0], gone
                gone += max(0, span[1] - at)
                at = max(at, span[1])
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(gone)
            spans.append(n)
        others = [batch.column(i) for i in range(batch.num_columns - 2)]
        yield pa.RecordBatch.from_arrays(
            [*others, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=[*batch.schema.names[:-2], "kept", "n_removed", "n_spans"],
        )


def repeated_spans(rows: DataFrame, folder: str) -> DataFrame:
    """``key``, ``print``, ``from`` and ``to`` of repeated bytes; spans may overlap.

    ``rows`` has ``key``, ``print`` (a fingerprint of the text) and ``bytes``.
    Intermediate tables are written to ``folder``.
    """
    spark = rows.sparkSession
    kind = rows.schema["key"].dataType.simpleString()
    rows.mapInArrow(
        _find_runs, f"key {kind}, print long, start int, count int, sample long, content long"
    ).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    samples = (
        runs.groupBy("sample")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("sample", "n", (F.col("low") == F.col("high")).alias("alike"))
    )
    runs.join(samples, "sample").write.partitionBy("alike").parquet(f"{folder}/repeated")
    repeated = spark.read.schema(
        f"key {kind}, print long, start int, count int, sample long, content long, n long, alike boolean"
    ).parquet(f"{folder}/repeated")
    whole = repeated.where("alike").select(
        "key", "print", F.col("start").alias("from"), (F.col("start") + F.col("count") + (WINDOW - 1)).alias("to")
    )

    # One copy of each distinct run stands for all, with its bytes.
    open_runs = repeated.where("NOT alike")
    distinct = open_runs.groupBy("sample", "content").agg(
        F.count("*").alias("copies"), F.max("n").alias("n"), F.min(F.struct("print", "key", "start", "count")).alias("at")
    )
    texts = rows.select(F.col("key").alias("text_key"), F.col("print").alias("text_print"), "bytes")
    place = (F.col("text_print") == F.col("at.print")) & F.col("text_key").eqNullSafe(F.col("at.key"))
    pieces = distinct.join(texts, place).select(
        "sample", "content", "copies", "n",
        F.expr(f"substring(bytes, at.start + 1, at.count + {WINDOW - 1})").alias("piece"),
    )
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    spans = "sample long, content long, `from` int, `to` int"
    sorted_spans = (
        pieces.where(F.col("n") <= BUCKET_ROWS)
        .select("sample", "content", "copies", "piece")
        .repartition("sample")
        .sortWithinPartitions("sample")
        .mapInArrow(_sort_buckets, spans)
    )
    counted_spans = _count_windows(pieces.where(F.col("n") > BUCKET_ROWS))
    found = sorted_spans.unionByName(counted_spans)
    # Rows that repeat with their key bring the same spans again.
    grouped = found.groupBy("sample", "content").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    partly = (
        open_runs.join(grouped, ["sample", "content"])
        .select("key", "print", "start", F.explode("spans").alias("span"))
        .select(
            "key", "print",
            (F.col("start") + F.col("span.from")).alias("from"), (F.col("start") + F.col("span.to")).alias("to"),
        )
    )
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` with the repeated bytes of their texts cut out.

    Adds ``kept`` (binary: the bytes that stay, joined), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (runs of removed bytes) to the columns of
    ``docs``; columns that already have these names are replaced.  A null text
    counts as empty.  Rows that repeat, with or without the same key, are texts
    of their own, so all of them lose what they share.  Texts under 200 bytes
    lose nothing.  An empty table gives an empty result.

    Cuts fall on bytes.  Where one splits a character, ``kept`` holds the rest of
    it and the text column leaves it out.
    """
    own = ["kept", "n_bytes", "n_removed", "n_spans"]
    columns = [c for c in docs.columns if c not in own]
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), content.alias("bytes"))
    spans = repeated_spans(rows, run_dir(docs.sparkSession, "repeats"))
    per_text = spans.groupBy(F.col("key").alias("span_key"), F.col("print").alias("span_print")).agg(
        F.collect_set(F.struct("from", "to")).alias("spans")
    )
    packed = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("print"),
        F.struct(*[F.col(c) for c in columns if c != text]).alias("row"), F.col(text).isNull().alias("missing"),
        content.alias("bytes"),
    )
    match = (F.col("print") == F.col("span_print")) & F.col("key").eqNullSafe(F.col("span_key"))
    joined = packed.join(per_text, match, "left").select("row", "missing", F.length("bytes").cast("long").alias("n_bytes"), "bytes", "spans")
    schema = joined.select("row", "missing", "n_bytes").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    cut = joined.mapInArrow(_cut, schema)
    whole = F.col("kept").cast("string")
    mended = F.when(F.is_valid_utf8(whole), whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    return cut.select(
        *[F.when(~F.col("missing"), mended).alias(c) if c == text else F.col("row")[c].alias(c) for c in columns],
        *own,
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents; sizes and a fingerprint of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
