"""Token-id files: blocks of ids as compressed bit planes, with an index.

A file holds the ids of consecutive documents::

    "IDPLANES"                            8 bytes
    planes of block 0, of block 1, ...    zstandard frames
    index                                 one zstandard frame
    start and length of the index         two little-endian uint64

Ids are cut into blocks of ``BLOCK_IDS``.  Plane ``b`` of a block holds bit
``b`` of all its ids side by side.  High bits of token ids are mostly alike, so
their planes shrink to almost nothing, and a vocabulary of 50,000 needs sixteen
planes instead of thirty-two.  The index says where every plane starts, which
documents the file holds and how many ids each has, so a reader can fetch any
document by reading the blocks that it touches.

Files are written by Spark tasks in ascending key order.  Each attempt of a task
writes a file of its own name, and the manifest, a table that Spark commits,
lists those of the attempts that counted; a lost executor leaves at most a file
that nobody reads.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.bpe import PieceCache, read_file, slices, strings
from orderpulse.session import run_dir

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 17
TOKENIZER_FILE = "byte_bpe_50k.json"


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """One compressed plane for each bit that occurs in the ids, lowest first."""
    width = int(ids.max(initial=0)).bit_length()
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [squeeze(np.packbits((ids >> b) & 1).tobytes()) for b in range(width)]


def unpack_planes(planes: list[bytes], n: int) -> np.ndarray:
    ids = np.zeros(n, np.uint32)
    expand = zstandard.ZstdDecompressor().decompress
    for b, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(expand(plane), np.uint8), count=n).astype(np.uint32) << np.uint32(b)
    return ids


class IdWriter:
    """Writes one file, block by block, holding no more than a block of ids."""

    def __init__(self, path: str) -> None:
        fs, at = pyarrow.fs.FileSystem.from_uri(path)
        fs.create_dir(os.path.dirname(at), recursive=True)
        self.out = fs.open_output_stream(at)
        self.out.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.blocks: list[list[int]] = []
        self.keys: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, keys: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.keys += keys
        self.lengths += lengths.tolist()
        self.waiting.append(ids.astype(np.uint32))
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(all_of_it=False)

    def _flush(self, all_of_it: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        upto = len(ids) if all_of_it else len(ids) // BLOCK_IDS * BLOCK_IDS
        for a in range(0, upto, BLOCK_IDS):
            block = ids[a : min(a + BLOCK_IDS, upto)]
            planes = pack_planes(block)
            self.blocks.append([len(block), self.out.tell(), *map(len, planes)])
            for plane in planes:
                self.out.write(plane)
        self.waiting, self.n_waiting = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._flush(all_of_it=True)
        index = json.dumps({"blocks": self.blocks, "keys": self.keys, "lengths": self.lengths})
        start, frame = self.out.tell(), zstandard.compress(index.encode())
        self.out.write(frame)
        self.out.write(np.array([start, len(frame)], "<u8").tobytes())
        self.out.close()


class IdReader:
    """Reads documents of one file, fetching only the blocks that they touch."""

    def __init__(self, path: str) -> None:
        fs, at = pyarrow.fs.FileSystem.from_uri(path)
        self.file = fs.open_input_file(at)
        size = self.file.size()
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} isn't a token-id file")
        start, length = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        index = json.loads(zstandard.decompress(self.file.read_at(length, start)))
        self.keys, self.blocks = index["keys"], index["blocks"]
        self.upto = np.append(0, np.cumsum(index["lengths"], dtype=np.int64))
        self.block = functools.lru_cache(maxsize=2)(self._block)

    def _block(self, i: int) -> np.ndarray:
        n, at, *lengths = self.blocks[i]
        raw, planes = self.file.read_at(sum(lengths), at), []
        for length in lengths:
            planes.append(raw[:length])
            raw = raw[length:]
        return unpack_planes(planes, n)

    def ids(self, document: int) -> np.ndarray:
        """The ids of a document, by its place in the file."""
        a, b = self.upto[document : document + 2].tolist()
        parts = []
        while a < b:
            i, skip = divmod(a, BLOCK_IDS)
            parts.append(self.block(i)[skip : skip + b - a])
            a += len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


@functools.lru_cache(maxsize=1)
def _library_cache(content: bytes) -> PieceCache:
    """Encodes each distinct piece with the tokenizers library and remembers its ids.

    The library's cost per text is many times that of a short piece, so pieces are
    handed over as lines of one text.  Those of white space, which would merge with
    the line ends, go one by one.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(content.decode())
    library.encode_special_tokens = True

    def ids_of(text: str) -> list[int]:
        return library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    (line_end,) = ids_of("\n")

    def encode(pieces: list[bytes]) -> Iterator[list[int]]:
        for a in range(0, len(pieces), 5_000):
            some = [p.decode() for p in pieces[a : a + 5_000]]
            ids = [*ids_of("\n".join([p for p in some if not p.isspace()])), line_end]
            start = 0
            for piece in some:
                if piece.isspace():
                    yield ids_of(piece)
                else:
                    end = ids.index(line_end, start)
                    yield ids[start:end]
                    start = end + 1

    return PieceCache(encode)


def write_ids(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Encode all texts and write their ids to files in ascending key order; returns the manifest.

    ``tokenizer_path`` names a ``tokenizers`` JSON file with byte-level BPE.
    ``end_id`` follows each document.  Null and empty texts are written as the
    end id alone; null keys come first; rows with the same key are all kept,
    side by side.  An empty table gives an empty manifest.

    The manifest (also kept as Parquet in ``folder``) has one row per file:
    ``part`` (files in key order), ``path``, ``n_docs``, ``n_ids`` and
    ``first_id``, the number of ids in all files before it.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        path = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or IdWriter(path)
            cache, keys, texts = _library_cache(content.value), batch.column(0).to_pylist(), strings(batch.column(1))
            for a, b in slices(texts):
                ids, counts = cache.encode(texts[a:b])
                writer.add(keys[a:b], np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "n_docs": len(writer.keys), "n_ids": writer.n_ids}]
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key")
    files = ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    written = spark.read.schema(files.schema).parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_documents(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document of the files: key, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = IdReader(row["path"])
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file.keys))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.keys, pa.int64()),
                        pa.array(file.upto[:-1] + row["first_id"]),
                        pa.array(np.diff(file.upto)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    tasks = manifest.sparkSession.sparkContext.defaultParallelism  # stated, or Spark merges so few rows into one task
    one_each = manifest.select("path", "first_id").repartition(tasks, "path")
    return one_each.mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long"
    ).withColumnRenamed("key", key)


def document_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_documents(write_ids(docs, tokenizer, run_dir(spark, "token_ids")))
