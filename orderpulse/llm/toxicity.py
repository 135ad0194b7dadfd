"""Toxicity of texts: a convolutional classifier on hashed words.

Words are looked up by hash in a table of embeddings; those too rare to learn from
share one row.  Filters over one, two and three neighbouring words slide along the
whole text, the strongest response of each is kept, and a weighted sum of these is
the text's logit.  Training (Adam, in numpy) runs on a bounded sample of labelled
texts.  A part of the sample is held back to find a threshold for each language,
and scores are shifted so that 0.5 is the threshold everywhere.  The language is
guessed from the text's own function words; no other column is looked at.

Scoring multiplies embeddings and filters beforehand, so each word costs a few
table look-ups, and long texts need no more memory per word than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.words import word_prints

#: Labelled texts that the model learns from at most; more don't make it grow.
SAMPLE_TEXTS = 12_000
#: Texts a word must occur in to have an embedding, and how many words can have one.
LEAST_TEXTS = 5
MOST_WORDS = 40_000
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Passes over the sample, or as many more as make this number of steps.
EPOCHS = 6
LEAST_STEPS = 600
BATCH = 64
_SLOT_BITS = 22
_SLICE_BYTES = 2_000_000

# Frequent function words, to tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as his on be at by this had not are but from or have an they which",
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec aux",
    "es": "de la que el en y los del se las por un para con no una su al lo como más o pero sus le ha me si",
}


def _slots(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _language_table() -> np.ndarray:
    """For every hash slot a bit for each language whose function words fall there."""
    table = np.zeros(1 << _SLOT_BITS, np.uint8)
    for bit, words in enumerate(FUNCTION_WORDS.values()):
        table[_slots(word_prints([words.encode()])[0])] |= 1 << bit
    return table


@dataclass
class Classifier:
    """Weights of the trained model; ``predict`` needs nothing else."""

    row_of: np.ndarray  # embedding row of each hash slot; 0 for all unknown words
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray  # for each language; the last for texts of no known one

    def responses(self, rows: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in every text, and at which word."""
        best = np.zeros((len(count), len(self.biases)), np.float32)
        at = np.full(best.shape, -1)
        ends = np.cumsum(count)
        for i, kernel in enumerate(self.filters):
            columns = slice(i * FILTERS, (i + 1) * FILTERS)
            moved = [self.embeddings @ part for part in kernel]
            n = len(rows) - len(kernel) + 1
            if n <= 0:
                continue
            found = moved[0][rows[:n]]
            for j in range(1, len(kernel)):
                found += moved[j][rows[j : j + n]]
            for text in np.flatnonzero(count >= len(kernel)):
                part = found[ends[text] - count[text] : ends[text] - len(kernel) + 1]
                place = part.argmax(0)
                at[text, columns] = place + ends[text] - count[text]
                best[text, columns] = part[place, np.arange(FILTERS)]
        return np.where(at >= 0, np.maximum(best + self.biases, 0), 0), at

    def logits(self, rows: np.ndarray, count: np.ndarray) -> np.ndarray:
        return self.responses(rows, count)[0] @ self.weights + self.bias

    def predict(self, texts: list[bytes], languages: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of lower-case UTF-8 texts."""
        prints, count = word_prints(texts)
        slots = _slots(prints)
        shifted = self.logits(self.row_of[slots], count) - self.thresholds[language_of(slots, count, languages)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def language_of(slots: np.ndarray, count: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The language with most function words in each text; its number, or one more than the last."""
    bits = np.unpackbits(table[slots][:, None], axis=1, bitorder="little")[:, : len(FUNCTION_WORDS)]
    upto = np.concatenate([np.zeros((1, len(FUNCTION_WORDS)), np.int64), np.cumsum(bits, 0, dtype=np.int64)])
    ends = np.cumsum(count)
    seen = upto[ends] - upto[ends - count]
    return np.where(seen.any(1), seen.argmax(1), len(FUNCTION_WORDS))


def _best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the cut with the fewest wrong decisions."""
    order = np.argsort(logits)
    logits, labels = logits[order], labels[order]
    wrong = np.append(0, np.cumsum(labels)) + np.append(np.cumsum((1 - labels)[::-1])[::-1], 0)
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    return float(edges[best[len(best) // 2]])


#: A threshold that no text reaches, for when no toxic text was there to learn from.
NEVER = 1000.0


def train(texts: list[bytes], labels: np.ndarray, held_back: np.ndarray) -> Classifier:
    """Fit a model; the texts marked in ``held_back`` only set thresholds."""
    labels = labels.astype(np.float32)
    slots, count = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    # For each hash slot: texts with such a word, those to learn from, and toxic ones among these.
    seen, learned, toxic = (np.zeros(1 << _SLOT_BITS, np.float32) for _ in range(3))
    for i, text in enumerate(texts):
        slots.append(_slots(word_prints([text])[0]).astype(np.int32))
        count[i], own = len(slots[-1]), np.unique(slots[-1])
        seen[own] += 1
        learned[own] += not held_back[i]
        toxic[own] += labels[i] * (not held_back[i])
    slots = np.concatenate(slots)
    frequent = np.flatnonzero(seen >= LEAST_TEXTS)
    words = frequent[np.argsort(-seen[frequent], kind="stable")][:MOST_WORDS]
    row_of = np.zeros(1 << _SLOT_BITS, np.uint16)
    row_of[words] = np.arange(1, len(words) + 1)
    rows = row_of[slots]

    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (len(words) + 1, DIMENSIONS)).astype(np.float32)
    # The first dimension starts as each word's log-odds of standing in a toxic text.
    share = labels[~held_back].mean() if (~held_back).any() else 0.5
    odds = (toxic[words] + 4 * share) / (learned[words] + 4)
    embeddings[1:, 0] = np.log((odds + 1e-3) / (1 + 1e-3 - odds)) - np.log((share + 1e-3) / (1 + 1e-3 - share))
    model = Classifier(
        row_of, embeddings, [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0.2, 0.05, len(WIDTHS) * FILTERS).astype(np.float32), 0.0,
        np.zeros(len(FUNCTION_WORDS) + 1),
    )
    _descend(model, rows, count, labels, np.flatnonzero(~held_back), rng)

    judged = np.flatnonzero(held_back) if held_back.any() else np.arange(len(texts))
    if len(judged):
        starts, table, logits, languages = np.cumsum(count) - count, _language_table(), [], []
        for text in judged:
            own = slice(starts[text], starts[text] + count[text])
            logits.append(model.logits(rows[own], count[text : text + 1]))
            languages.append(language_of(slots[own], count[text : text + 1], table))
        logits, languages = np.concatenate(logits), np.concatenate(languages)
        model.thresholds[:] = _best_threshold(logits, labels[judged])
        for language in range(len(FUNCTION_WORDS)):
            mine = languages == language
            if 0 < labels[judged][mine].sum() < mine.sum() and mine.sum() >= 100:
                model.thresholds[language] = _best_threshold(logits[mine], labels[judged][mine])
    if not labels.any():
        model.thresholds[:] = NEVER
    return model


def _descend(
    model: Classifier, rows: np.ndarray, count: np.ndarray, labels: np.ndarray, chosen: np.ndarray, rng: np.random.Generator
) -> None:
    """Adam on the logistic loss; gradients reach only the words that filters responded to."""
    starts = np.cumsum(count) - count
    bias = np.zeros(1, np.float32)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.embeddings, *model.filters, model.biases, model.weights, bias)]
    step = 0
    for _ in range(max(EPOCHS, LEAST_STEPS // max(1, len(chosen) // BATCH))):
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // BATCH)):
            if not len(batch):
                continue
            own = np.concatenate([rows[starts[t] : starts[t] + count[t]] for t in batch])
            hidden, at = model.responses(own, count[batch])
            error = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias))) - labels[batch]
            error = (error / len(batch)).astype(np.float32)
            back = error[:, None] * model.weights * (hidden > 0)
            grads = [np.zeros_like(model.embeddings), *map(np.zeros_like, model.filters), back.sum(0), error @ hidden, error.sum(keepdims=True)]
            for i, kernel in enumerate(model.filters):
                columns = np.arange(i * FILTERS, (i + 1) * FILTERS)
                text, which = np.nonzero(back[:, columns])
                force, place = back[text, columns[which]], at[text, columns[which]]
                for j in range(len(kernel)):
                    word = own[place + j]
                    np.add.at(grads[1 + i][j].T, which, force[:, None] * model.embeddings[word])
                    np.add.at(grads[0], word, force[:, None] * kernel[j].T[which])
            step += 1
            parameters = (model.embeddings, *model.filters, model.biases, model.weights, bias)
            for parameter, grad, (mean, square) in zip(parameters, grads, state):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad**2 - square)
                parameter -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            model.bias = float(bias[0])


def fold(key: Column) -> Column:
    """0 to 4 by the key's checksum; fold 0 is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> Classifier:
    """Train on the labelled texts outside fold 0, or on ``SAMPLE_TEXTS`` of them chosen by hash."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & (fold(F.col(key)) != 0))
        .select(F.col(key).alias("label_key"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("label_key"), "label_key", "label")
        .limit(SAMPLE_TEXTS)
    )
    rows = (
        docs.select(F.col(key).alias("key"), F.lower(text).cast("binary").alias("text"))
        .join(F.broadcast(chosen), F.col("key") == F.col("label_key"))
        .select("key", "text", "label", (fold(F.col("key")) == 1).alias("held_back"))
        .limit(2 * SAMPLE_TEXTS)  # keys that repeat can't enlarge the sample without end
        .toPandas()
        .sort_values(["key", "text"], na_position="first")
    )
    texts = [t or b"" for t in rows["text"]]
    return train(texts, (rows["label"] > 0).to_numpy(), rows["held_back"].to_numpy(bool))


def toxicity(model: Classifier, spark: SparkSession, text: Column) -> Column:
    """The model's score of a text column, from 0 to 1; null counts as empty."""
    sent = spark.sparkContext.broadcast((model, _language_table()))  # its size is bounded by MOST_WORDS

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier, languages = sent.value
        for batch in batches:
            texts = batch.tolist()
            out, start = [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= _SLICE_BYTES):
                    size += len(texts[end])
                    end += 1
                out.append(classifier.predict(texts[start:end], languages))
                start = end
            yield pd.Series(np.concatenate([*out, np.zeros(0)]))

    return score(F.coalesce(F.lower(text).cast("binary"), F.lit(b"")))


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``held_out`` (in fold 0), ``score`` and ``predicted`` (1 from 0.5 up) of every row of ``docs``.

    Null and empty texts get the score of a text without words.  Repeated rows
    and null keys are kept; the latter count as learned from.  Without any labels
    no text is called toxic.
    """
    scored = docs.select(
        F.col(key), F.coalesce(fold(F.col(key)) == 0, F.lit(False)).alias("held_out"),
        toxicity(fit(docs, labels, text, key), docs.sparkSession, F.col(text)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
