"""Byte-level BPE: encode every text of a table to token ids and decode ids to bytes.

Texts are cut into pieces (:mod:`.pieces`), each distinct piece is merged once
and remembered, and ids are laid out by array arithmetic.  With every document
come the byte offsets of its tokens, so any run of ids can be traced back to the
text it came from.

Ranks come from a ``.tiktoken`` file (base64 token, rank).  The session reads
the file once and sends its bytes to the executors; a vocabulary has a fixed
size, so this doesn't grow with the data.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.pieces import split_texts

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces, and ids of them, remembered by one worker before it starts afresh; bounds its memory.
CACHED_PIECES = 1_000_000
CACHED_IDS = 8_000_000
#: Characters encoded at once by one worker.
SLICE_CHARS = 1_500_000

_NO_RANK = 1 << 60


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines()) if t}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the neighbours of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < _NO_RANK:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NO_RANK)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for pieces of any length: candidate pairs wait in a heap."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def rank(a: int) -> int:
        return ranks.get(piece[a : end[end[a]]], _NO_RANK) if end[a] < n else _NO_RANK

    current = [rank(a) for a in range(n)]
    heap = [(r, a) for a, r in enumerate(current) if r < _NO_RANK]
    heapq.heapify(heap)
    while heap:
        r, a = heapq.heappop(heap)
        if current[a] != r:
            continue
        gone = end[a]
        end[a] = end[gone]
        current[gone] = _NO_RANK
        if end[a] < n:
            before[end[a]] = a
        for x in (before[a], a):
            if x >= 0:
                current[x] = rank(x)
                if current[x] < _NO_RANK:
                    heapq.heappush(heap, (current[x], x))
    ids, a = [], 0
    while a < n:
        ids.append(ranks[piece[a : end[a]]])
        a = end[a]
    return ids


class PieceCache:
    """Ids of pieces, found once per distinct piece by ``encode_pieces``."""

    def __init__(self, encode_pieces: Callable[[list[bytes]], Iterable[list[int]]]) -> None:
        self.encode_pieces = encode_pieces
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many ids each text has."""
        pieces, which, counts = split_texts(texts)
        if len(self.known) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self._clear()
        new = [p for p in pieces if p not in self.known]
        for piece, ids in zip(new, self.encode_pieces(new)):
            self.known[piece] = len(self.known)
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[which]
        ends = np.array(self.ends)
        lengths = (ends[1:] - ends[:-1])[which]
        upto = np.append(0, np.cumsum(lengths))
        ids = np.array(self.ids)[spread(ends[which], lengths, upto)]
        return ids, np.diff(upto[np.append(0, np.cumsum(counts))])


def spread(starts: np.ndarray, lengths: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: ``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` each."""
    return np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])


class Codec:
    """Encodes texts with a table of ranks and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.cache = PieceCache(lambda pieces: [merge_pairs(p, ranks) for p in pieces])
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.cache.encode(texts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and where each id's bytes end."""
        lengths = self.lengths[ids]
        upto = np.append(0, np.cumsum(lengths))
        return self.flat[spread(self.starts[ids], lengths, upto)], upto[1:]


@functools.lru_cache(maxsize=1)
def _codec(content: bytes) -> Codec:
    return Codec(parse_ranks(content))


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about so many characters together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def strings(column: pa.Array) -> list[str]:
    """Texts of an Arrow column; null is empty and invalid UTF-8 is replaced."""
    return [b.decode("utf-8", "replace") if b else "" for b in column.cast(pa.binary()).to_pylist()]


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every text, with offsets, and the bytes that the ids decode to.

    Returns one row for each row of ``docs``: the key, ``ids`` (array of int),
    ``ends`` (for each token the byte of the text where it ends) and ``decoded``
    (binary).  Null and empty texts give empty arrays; repeated rows are kept;
    other columns of ``docs``, whatever their names, are left out.  Special
    tokens have no meaning here: their strings are ordinary text.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            texts = strings(batch.column(1))
            for a, b in slices(texts):
                ids, counts = codec.encode(texts[a:b])
                decoded, ends = codec.decode(ids)
                upto = np.append(0, np.cumsum(counts))
                bytes_upto = np.append(0, ends)[upto]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids, pa.int32())),
                        pa.ListArray.from_arrays(
                            pa.array(upto, pa.int32()),
                            pa.array(ends - np.repeat(bytes_upto[:-1], counts), pa.int32()),
                        ),
                        pa.Array.from_buffers(
                            pa.binary(), b - a,
                            [None, pa.py_buffer(bytes_upto.astype(np.int32)), pa.py_buffer(decoded)],
                        ),
                    ],
                    names=["key", "ids", "ends", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(
        encode, f"key {kind}, ids array<int>, ends array<int>, decoded binary"
    ).withColumnRenamed("key", key)


def token_digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprints of encoded documents, to compare two encodings without moving the ids."""
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_ranks_path() -> str:
    """The multilingual ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and return counts and fingerprints of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(encode_documents(docs, default_ranks_path()))
