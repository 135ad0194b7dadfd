"""BPE over whole words: encode every text of a table to token ids and decode the ids.

Works for tokenizers that drop white space and mark the last symbol of a word.
A text is cut at white space; what stands between is normalised, split into
words and merged once, then remembered.  Words are merged many at a time: each
has a segment tree over the ranks of its adjacent pairs.  The root names the
leftmost pair of lowest rank.  Joining it changes three leaves, whose paths to
the root are computed anew, until no pair can be merged.

The tokenizer comes from a JSON file of the ``tokenizers`` library.  Its size is
that of a vocabulary, so sending it to the executors doesn't grow with the data.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderpulse.llm.bpe import read_file, slices, spread, strings
from orderpulse.llm.pieces import WHITE_SPACE

TOKENIZER_FILE = "word_bpe_49k.json"

#: Strings remembered by one worker before it starts afresh; bounds its memory.
CACHED_STRINGS = 1_000_000
#: Tree leaves held at once while words are merged.
LEAVES = 1 << 18

_NO_PAIR = np.iinfo(np.int64).max
_BETWEEN_SPACES = re.compile("[^" + "".join(map(re.escape, map(chr, WHITE_SPACE))) + "]+")

# Steps and settings of a tokenizer under which white space can't join or change its neighbours.
NORMALIZERS = {"NFC", "Replace", "Lowercase"}
MODEL_SETTINGS = {
    "type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
    "byte_fallback": False, "ignore_merges": False,
}


def steps(part: dict | None, name: str) -> list[dict]:
    """The steps of a normaliser or pre-tokeniser, which may be a sequence."""
    return [] if part is None else part[name] if part["type"] == "Sequence" else [part]


def check_tokenizer(spec: dict) -> None:
    """Refuse a tokenizer that this module would encode differently from its own library."""
    wrong = [k for k, v in MODEL_SETTINGS.items() if spec["model"].get(k) != v]
    wrong += [s["type"] for s in steps(spec["normalizer"], "normalizers") if s["type"] not in NORMALIZERS]
    cuts = steps(spec["pre_tokenizer"], "pretokenizers")
    if [c["type"] for c in cuts] != ["Split", "ByteLevel"] or cuts[0]["behavior"] != "Removed" or not cuts[0]["invert"]:
        wrong.append("pre_tokenizer")
    if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        wrong.append("added_tokens")
    if spec["decoder"] is not None:
        wrong.append("decoder")
    if wrong:
        raise ValueError(f"this tokenizer isn't supported; it differs in: {', '.join(wrong)}")


class PairTable:
    """Ranks of mergeable pairs, and the symbol that each pair becomes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self.base = max(vocabulary.values(), default=0) + 1
        left, right, joined = (
            np.array([vocabulary[s] for s in side], np.int64)
            for side in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
        )
        keys = left * self.base + right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], _NO_PAIR)
        self.order = np.append(self.order, 0)
        self.joined = joined

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys = left * self.base + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def merge_words(symbols: np.ndarray, counts: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words, given as symbols side by side and how many each has; returns ids in the same form."""
    widths = np.left_shift(1, np.ceil(np.log2(np.maximum(counts, 2))).astype(np.int64))
    starts = np.cumsum(counts) - counts
    n_ids = counts.copy()
    ids = symbols.copy()
    for width in np.unique(widths):
        alike = np.flatnonzero((widths == width) & (counts > 1))
        for a in range(0, len(alike), max(1, LEAVES // width)):
            rows = alike[a : a + max(1, LEAVES // width)]
            slots = np.arange(width)
            held = slots < counts[rows, None]
            at = (starts[rows, None] + slots)[held]
            table = np.full((len(rows), width + 1), -1, np.int64)
            table[:, :-1][held] = symbols[at]
            _merge_rows(table, pairs)
            kept = table[:, :-1][held]
            ids[at] = kept
            n_ids[rows] = np.count_nonzero(table >= 0, axis=1)
    return ids[ids >= 0], n_ids


def _merge_rows(table: np.ndarray, pairs: PairTable) -> None:
    """Merge one word in each row of symbols; -1 stands for none, also where a symbol joined the one before it."""
    n, width = len(table), table.shape[1] - 1
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
    before = np.tile(np.arange(-1, width), (n, 1))
    tree = np.full((n, 2 * width), _NO_PAIR)

    def leaves(row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Rank and slot in one number, for the pair that starts at the slot."""
        left, right = table[row, slot], table[row, after[row, slot]]
        rank = np.where((left >= 0) & (right >= 0), pairs.ranks(left, right), -1)
        return np.where(rank >= 0, rank * width + slot, _NO_PAIR)

    row, slot = np.nonzero(table[:, 1:] >= 0)
    tree[row, width + slot] = leaves(row, slot)
    size = width // 2
    while size:
        tree[:, size : 2 * size] = np.minimum(tree[:, 2 * size : 4 * size : 2], tree[:, 2 * size + 1 : 4 * size : 2])
        size //= 2
    row = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(row):
        rank, slot = np.divmod(tree[row, 1], width)
        gone = after[row, slot]
        beyond = after[row, gone]
        table[row, slot], table[row, gone] = pairs.joined[rank], -1
        after[row, slot], before[row, beyond] = beyond, slot
        previous = np.maximum(before[row, slot], 0)
        rows, changed = np.tile(row, 3), np.concatenate([previous, slot, gone])
        tree[rows, width + changed] = leaves(rows, changed)
        node = (width + changed) >> 1
        while node[0]:
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            node >>= 1
        row = row[tree[row, 1] != _NO_PAIR]


class WordCodec:
    """Encodes texts and decodes ids as one tokenizer file says."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        check_tokenizer(spec)
        library = Tokenizer.from_str(content.decode())
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocabulary, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.pairs = PairTable(vocabulary, spec["model"]["merges"])
        self.inner = {s: i for s, i in vocabulary.items() if len(s) == 1}
        self.last = {s[:1]: i for s, i in vocabulary.items() if s[1:] == self.suffix}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None

        tokens = {i: t.encode() + b" " for t, i in (vocabulary | self.special).items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(ordered), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _learn(self, new: list[str]) -> None:
        """Encode strings without white space and remember their ids."""
        parts = [[p for p in self.cut.split(s) if p] if self.cut else [s] for s in new]
        # White space keeps its neighbours apart, so one call normalises all parts.
        plain = iter(self.normalize(" ".join(p for ps in parts for p in ps if p not in self.special)).split(" "))
        symbols, counts, words = array("q"), array("q"), array("q")
        for string, string_parts in zip(new, parts):
            n = 0
            for part in string_parts:
                if part in self.special:
                    symbols.append(self.special[part])
                    counts.append(1)
                    n += 1
                    continue
                for word, _ in self.split(next(plain)):
                    symbols.extend([self.inner[c] for c in word[:-1]])
                    symbols.append(self.last[word[-1]])
                    counts.append(len(word))
                    n += 1
            words.append(n)
            self.known[string] = len(self.known)
        ids, per_word = merge_words(np.array(symbols, np.int64), np.array(counts, np.int64), self.pairs)
        upto = np.append(0, np.cumsum(per_word))[np.append(0, np.cumsum(np.array(words, np.int64)))]
        self.ends.frombytes((upto[1:] + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many ids each text has."""
        found = [_BETWEEN_SPACES.findall(t) for t in texts]
        if len(self.known) > CACHED_STRINGS:
            self._forget()
        new = dict.fromkeys(itertools.filterfalse(self.known.__contains__, itertools.chain.from_iterable(found)))
        if new:
            self._learn(list(new))
        n_strings = np.array([len(s) for s in found], np.int64)
        which = np.fromiter(
            map(self.known.__getitem__, itertools.chain.from_iterable(found)), np.int64, n_strings.sum()
        )
        ends = np.array(self.ends)
        lengths = (ends[1:] - ends[:-1])[which]
        upto = np.append(0, np.cumsum(lengths))
        ids = np.array(self.ids)[spread(ends[which], lengths, upto)]
        return ids, np.diff(upto[np.append(0, np.cumsum(n_strings))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text joined by spaces (UTF-8, in one array), and where each text ends."""
        lengths = self.lengths[ids]
        upto = np.append(0, np.cumsum(counts))
        lengths[upto[1:][counts > 0] - 1] -= 1
        bytes_upto = np.append(0, np.cumsum(lengths))
        return self.flat[spread(self.starts[ids], lengths, bytes_upto)], bytes_upto[upto]


@functools.lru_cache(maxsize=1)
def _codec(content: bytes) -> WordCodec:
    return WordCodec(content)


def encode_words(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every text, and the text that the ids decode to.

    Returns one row for each row of ``docs``: the key, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and ``decoded``.  Null, empty and blank texts give empty
    values; repeated rows are kept; other columns of ``docs``, whatever their names,
    are left out.  Strings of special tokens in a text become those tokens, as in the
    library.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content.value)
        for batch in batches:
            texts = strings(batch.column(1))
            for a, b in slices(texts):
                ids, counts = codec.encode(texts[a:b])
                decoded, ends = codec.decode(ids, counts)
                columns = [
                    (pa.binary(), 4 * np.append(0, np.cumsum(counts)), ids.astype("<u4")),
                    (pa.string(), ends, decoded),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a)]
                    + [
                        pa.Array.from_buffers(kind, b - a, [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(flat)])
                        for kind, upto, flat in columns
                    ],
                    names=["key", "ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by words, decode them again, and return counts and fingerprints of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_words(docs, default_tokenizer_path()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
