"""Document quality by quadratic discriminant analysis of text statistics.

Each class of labelled documents is a normal distribution over nine transformed statistics
of a text. Its covariance is shrunk towards the covariance of all classes and towards its own
diagonal, so a small or uniform class still has an invertible one. A document's score is the
probability of the good class, from the difference of the two log densities.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import about

#: Labelled documents that a model learns from, about; a random sample if there are more.
TRAINING_ROWS = 20_000
#: Shares of the pooled covariance and of the own diagonal in a class covariance.
POOLED, DIAGONAL = 0.05, 0.05

FEATURES = ("word_length", "vocabulary", "repeated_neighbours", "upper_case", "digits", "other_signs", "prose_marks",
            "line_words", "repeated_lines")
#: Words of plain prose that are counted in with every text, so that a short one is not judged by chance.
PLAIN_WORDS = 30
#: The number of distinct words grows as this power of the length of a text.
VOCABULARY_GROWTH = 0.8
_LOWER, _UPPER, _DIGIT, _SPACE, _PROSE_MARK, _OTHER = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character of the basic plane."""
    def kind(c: str) -> int:
        if c.isalpha():
            return _UPPER if c.isupper() else _LOWER
        return _DIGIT if c.isdigit() else _SPACE if c.isspace() else _PROSE_MARK if c in ".,;:?'\"()-’“”–¿¡«»。、" else _OTHER

    return np.array([kind(chr(i)) for i in range(1 << 16)], dtype=np.uint8)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``FEATURES``."""
    text = text or ""
    words = text.split()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lower, upper, digits, spaces, marks, others = np.bincount(_kinds()[np.minimum(codes, 0xFFFF)], minlength=6).tolist()
    lines = [x for x in text.split("\n") if x]
    n = len(words) + PLAIN_WORDS
    letters = lower + upper + 5 * PLAIN_WORDS
    return [
        np.log((len(text) - spaces + 5 * PLAIN_WORDS) / n),
        np.log(len(set(words)) + PLAIN_WORDS) - VOCABULARY_GROWTH * np.log(n),
        np.sqrt(sum(map(operator.eq, words, words[1:])) / n),
        np.sqrt((upper + 0.1 * PLAIN_WORDS) / letters),
        np.sqrt(digits / letters),
        np.sqrt(others / letters),
        np.sqrt((marks + 0.2 * PLAIN_WORDS) / n),
        np.log((n + PLAIN_WORDS) / (len(lines) + 1)),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + 20)),
    ]


@dataclass
class Discriminant:
    """Two normal distributions over the statistics, as means and inverse Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray
    log_weight: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = [w - 0.5 * (((x - m) @ inverse.T) ** 2).sum(axis=1)
                   for m, inverse, w in zip(self.means, self.whiten, self.log_weight, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _statistics_of(parts: Iterator[pa.RecordBatch], done) -> Iterator[pa.RecordBatch]:
    for part in parts:
        if part.num_rows:
            yield done(part, np.array([statistics(t.as_py()) for t in part.column("text")]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        training_rows: int = TRAINING_ROWS) -> Discriminant | float:
    """Learn from the documents that ``labels`` marks 0 or 1; other labels and null ids are left out.

    Tasks reduce their documents to counts, sums and products, so the driver gets a few numbers from
    each. Without two documents of either class there is nothing to tell apart: the result is then
    the share of label 1 as every document's score, 0.5 if there are no labels.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = about(marked.where("id is not null and label in (0, 1)"), training_rows)
    width = len(FEATURES) + 1

    def moments(part: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        label, x = part.column("label").to_numpy(), np.hstack((np.ones((len(x), 1)), x))
        sums = [(x[label == k].T @ x[label == k]).ravel() for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(map(list, sums), pa.list_(pa.float64()))],
                                          names=["label", "products"])

    lean = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = lean.join(F.broadcast(marked), "id").select("text", "label").mapInArrow(
        lambda parts: _statistics_of(parts, moments), "label int, products array<double>")
    summed = found.select("label", F.posexplode("products").alias("at", "value")).groupBy("label", "at").agg(F.sum("value").alias("value"))
    products = np.zeros((2, width * width))
    for row in summed.collect():
        products[row["label"], row["at"]] = row["value"]
    products = products.reshape(2, width, width)
    n = products[:, 0, 0]
    if n.min() < 2:
        return float((n[1] + 0.5 * (not n.any())) / max(1.0, n.sum()))
    means = products[:, 0, 1:] / n[:, None]
    own = products[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), own, 1)
    whiten, weight = [], []
    for k in (0, 1):
        shrunk = (1 - POOLED) * own[k] + POOLED * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(shrunk)) + 1e-6 * np.eye(width - 1)
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        weight.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(weight))


def score(docs: DataFrame, model: Discriminant | float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``, scores from 0 to 1; higher means label 1 is likelier.

    Only the whole text counts. Null and blank texts are scored as empty ones. Ids pass through, null
    and repeated ones too, one output row per input row. An empty table gives an empty table. No shuffle.
    """
    def scored(part: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        values = np.full(len(x), model) if isinstance(model, float) else model.score(x)
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(values, pa.float64())], names=["id", "score"])

    lean = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return lean.mapInArrow(lambda parts: _statistics_of(parts, scored), f"id {lean.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Discriminant | float, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least_score`` or more, with all their columns, without a shuffle."""
    at = docs.columns.index(text_col)

    def good(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                x = np.array([statistics(t.as_py()) for t in part.column(at)])
                values = np.full(len(x), model) if isinstance(model, float) else model.score(x)
                yield part.filter(pa.array(values >= least_score))

    return docs.mapInArrow(good, docs.schema)
