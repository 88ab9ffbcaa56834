"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from text
labelled bad. A text is compressed in blocks with each; the dictionary that knows its
style makes it smaller. The difference of the two sizes, divided by the text's size,
becomes a probability through a logistic curve fitted on labelled texts that the
dictionaries have not seen; how far the text shrinks at all is the curve's second input,
since neither dictionary helps with endlessly repeated words. Fitting uses a bounded sample (``examples`` per label);
scoring reads whole texts on the cluster.

Defined results: null and empty texts score as an undecided difference of 0 and no shrinking. Rows that
repeat get equal results. An empty table gives no rows. Without labels of both kinds
every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # bytes compressed at once, so that the dictionary matters in long texts too
DICTIONARY_BYTES = 262_144
PIECE = 256  # bytes of a text that enter a dictionary together
LEVEL = 3
GOOD_AT = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over their size difference."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float]  # weights of the difference, of the remaining size, and the offset


class _Sizes:
    """(size with the bad dictionary - size with the good one) and the latter, both divided by the text's size."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.packers = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> tuple[float, float]:
        data = (text or "").encode()
        if not data:
            return 0.0, 1.0
        good, bad = (sum(len(packer.compress(data[at:at + BLOCK])) for at in range(0, len(data), BLOCK))
                     for packer in self.packers)
        return (bad - good) / len(data), good / len(data)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights and offset by Newton's method, slightly regularised so that separable labels converge."""
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.column_stack([(x - center) / scale, np.ones(len(x))])
    weights, penalty = np.zeros(design.shape[1]), 1e-3 * len(x)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, design.T @ (chance - y) + penalty * weights)
    slopes = weights[:-1] / scale
    return (*map(float, slopes), float(weights[-1] - slopes @ center))


def _dictionary(texts: list[str]) -> bytes:
    """Pieces of ``PIECE`` bytes from all over the texts: one of each text, then a second one, until it is full."""
    cut = []
    for place, data in enumerate(text.encode() for text in texts):
        pieces = [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
        first = place % len(pieces)  # so that single pieces are not all openings
        cut.append(pieces[first:] + pieces[:first])
    chosen = [piece for turn in zip_longest(*cut) for piece in turn if piece]
    return b"\n".join(chosen[:DICTIONARY_BYTES // PIECE])[:DICTIONARY_BYTES]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, examples: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel | None:
    """Fit on up to ``examples`` texts per label, chosen by a hash of the id; None unless both labels occur.

    A text longer than two blocks is represented by four pieces of half a block, one from each of its
    quarters, so the sample on the driver is bounded.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL")
    chosen = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(examples) for label in (0, 1)]
    size = F.char_length(text_col)
    quarters = F.concat(*[F.substring(text_col, F.floor(size * q / 4).cast("int") + 1, BLOCK // 2) for q in range(4)])
    text = F.when(size <= 2 * BLOCK, F.col(text_col)).otherwise(quarters)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).where("text <> ''")
    # The sample is bounded, so it may be broadcast to the documents.
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").orderBy(F.xxhash64("id"), "text").collect()
    by_label = {label: list(dict.fromkeys(r["text"] for r in rows if r["label"] == label)) for label in (0, 1)}
    if min(map(len, by_label.values())) < 2:
        return None
    content = {label: _dictionary(found[::2]) for label, found in by_label.items()}
    shortest = min(map(len, content.values()))  # equal sizes, so that neither has an advantage
    sizes = _Sizes(content[1][:shortest], content[0][:shortest])
    x = np.array([sizes(t) for label in (0, 1) for t in by_label[label][1::2]])
    y = np.repeat([0.0, 1.0], [len(by_label[label][1::2]) for label in (0, 1)])
    return QualityModel(content[1][:shortest], content[0][:shortest], _logistic(x, y))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel | None):
    sizes = _Sizes(model.good, model.bad) if model else None
    for batch in batches:
        score = np.full(batch.num_rows, 0.5)
        if model and batch.num_rows:
            x = np.array([(*sizes(t.as_py()), 1.0) for t in batch.column(1)])
            score = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, score (0 to 1) and predicted (1 from a score of 0.7)."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scored = source.mapInArrow(partial(_score, model=model), f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
