"""Language identification with a small convolutional network over bytes.

A text is its UTF-8 bytes in windows of fixed length. Filters of several widths slide
over each window, the strongest response of each filter is kept, and a softmax turns
those into language probabilities; a text's score averages its windows. Since a byte is
one of 256 values, each filter is a table of one weight per byte and position, so the
convolution is a sum of look-ups. The network is trained in numpy on a bounded sample of
labelled texts (``examples`` per language) and applied to whole texts on the cluster.

Defined results: a null text or one without a letter gets ``und`` and score 0. Rows that
repeat get equal results. An empty table gives no rows, and so do no labels at all:
every text is then ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
BATCH = 128  # windows scored at once; their responses take some 2 MB per width
ROWS_AT_ONCE = 1024
_LETTER = regex.compile(r"\p{L}")


def _windows(text: bytes) -> np.ndarray:
    """The bytes of a text as rows of ``WINDOW`` values, the last one filled up with zeros."""
    rows = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    rows[:len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, WINDOW)


class ByteNetwork:
    """Multi-width byte filters, max pooling and a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        # tables[width][position, byte, filter]
        self.weights = {f"w{w}": rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.weights["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(labels), np.float32)

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, places = [], []
        for width in WIDTHS:
            table, span = self.weights[f"w{width}"], WINDOW - width + 1
            response = table[0][rows[:, :span]]
            for k in range(1, width):
                response += table[k][rows[:, k:k + span]]
            pooled.append(response.max(axis=1))
            places.append(response)
        return np.concatenate(pooled, axis=1), places

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = np.maximum(self._pool(rows)[0], 0) @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def _gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        pooled, responses = self._pool(rows)
        active = np.maximum(pooled, 0)
        scores = active @ self.weights["out"] + self.weights["bias"]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(rows)), target] -= 1
        chance /= len(rows)
        found = {"out": active.T @ chance, "bias": chance.sum(axis=0)}
        back = (chance @ self.weights["out"].T) * (pooled > 0)
        row, column = np.arange(len(rows))[:, None], np.arange(FILTERS)[None, :]
        for i, width in enumerate(WIDTHS):
            best = responses[i].argmax(axis=1)  # only the strongest place of a filter learns
            found[f"w{width}"] = np.zeros_like(self.weights[f"w{width}"])
            for k in range(width):
                np.add.at(found[f"w{width}"][k], (rows[row, best + k], column), back[:, i * FILTERS:(i + 1) * FILTERS])
        return found

    def fit(self, rows: np.ndarray, target: np.ndarray, epochs: int = 12, rate: float = 0.01, size: int = 64) -> None:
        """Train with Adam on windows and label positions."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), size):
                step += 1
                for k, g in self._gradients(rows[order[at:at + size]], target[order[at:at + size]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def train_language_model(labelled: DataFrame, examples: int = 400, text_col: str = "text", label_col: str = "lang") -> ByteNetwork | None:
    """Fit a network on ``examples`` different texts per language, chosen by a hash of the text; None without labels.

    Each text contributes up to four windows, so the sample on the driver stays bounded. Two passes over
    the texts find it: one counts different texts per language, one keeps the lowest hashes.
    """
    known = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")).where(
        "label IS NOT NULL AND text IS NOT NULL").withColumn("order", F.xxhash64("text"))
    texts = {row["label"]: row["texts"] for row in known.groupBy("label").agg(F.approx_count_distinct("order").alias("texts")).collect()}
    if not texts:
        return None
    labels = sorted(texts)
    # Hashes are spread evenly, so this share of them holds about twice as many texts as needed.
    share = F.create_map(*[F.lit(v) for label in labels for v in (label, 2 * examples / texts[label])])[F.col("label")]
    # A window from each quarter of the text, so that openings count no more than the rest.
    pieces = [F.substring("text", F.floor(F.char_length("text") * quarter / 4).cast("int") + 1, WINDOW) for quarter in range(4)]
    lowest = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    chosen = (
        known.where(F.col("order") / 2.0**64 + 0.5 < share)
        .groupBy("label", "order").agg(F.min(F.concat(*pieces)).alias("text"))
        .withColumn("place", lowest).where(F.col("place") <= examples)
    )
    rows, target = [], []
    for row in chosen.orderBy("label", "order").collect():
        if _LETTER.search(row["text"]):
            windows = _windows(row["text"].encode())[:4]
            rows.append(windows)
            target += [labels.index(row["label"])] * len(windows)
    if not rows:
        return None
    model = ByteNetwork(labels)
    model.fit(np.concatenate(rows), np.array(target))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: ByteNetwork | None):
    for batch in batches:
        count = batch.num_rows
        labels, scores = [UNKNOWN] * count, np.zeros(count)
        total = np.zeros((count, len(model.labels) if model else 1))
        weights = np.zeros((count, 1))
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []

        def score() -> None:
            rows, owner = np.concatenate(waiting), np.concatenate(owners)
            for at in range(0, len(rows), BATCH):
                part = rows[at:at + BATCH]
                weight = np.count_nonzero(part, axis=1)[:, None] / WINDOW  # a short last window counts less
                np.add.at(total, owner[at:at + BATCH], model.log_probabilities(part) * weight)
                np.add.at(weights, owner[at:at + BATCH], weight)
            waiting.clear()
            owners.clear()

        for i, text in enumerate(batch.column(1)):
            text = text.as_py()
            if model and text and _LETTER.search(text):
                windows = _windows(text.encode())
                waiting.append(windows)
                owners.append(np.full(len(windows), i))
                labels[i] = None
                if sum(map(len, waiting[-64:])) > BATCH or len(waiting) >= BATCH:
                    score()
        if waiting:
            score()
        if model:
            total /= np.maximum(weights, 1e-9)
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            for i in np.flatnonzero([label is None for label in labels]):
                best = int(chance[i].argmax())
                labels[i], scores[i] = model.labels[best], chance[i, best]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(labels, pa.string()), pa.array(scores)], names=["row", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, lang_pred and score, from the whole text."""
    source = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(partial(_predict, model=model), f"row {kind}, lang_pred string, score double").withColumnRenamed("row", id_col)


def keep_identified(docs: DataFrame, model: ByteNetwork | None, least_score: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a recognisable language, all columns unchanged, without a shuffle."""
    def keep(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):  # what is kept is copied, so few texts at once
                part = batch.slice(at, ROWS_AT_ONCE)
                text = part.column(place)
                found = next(_predict(iter([pa.RecordBatch.from_arrays([text, text], names=["row", "text"])]), model))
                known = pc.and_(pc.not_equal(found["lang_pred"], UNKNOWN), pc.greater_equal(found["score"], least_score))
                yield part.filter(known)

    place = docs.columns.index(text_col)
    return docs.mapInArrow(keep, docs.schema)
