"""Mixing a corpus to target shares of domains that documents belong to softly.

A classifier learned from a labelled table gives each document its probabilities of the domains. Each
document then gets a rate, the number of times it should be seen, such that the expected tokens of
every domain meet their targets. The rates solve a least-squares problem with one unknown per document
by projected gradient steps. A step depends on the corpus only through one sum per domain, and a
document's rate follows from its probabilities and the steps so far, so a step is one distributed
sum and no rates have to be kept.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import Scratch, about

#: Labelled documents that the classifier learns from, about; a random sample if there are more.
TRAINING_ROWS = 4_000
#: Pairs of neighbouring bytes are counted in this many classes.
PAIR_CLASSES = 512
#: Relative error of a domain's total at which gradient steps end.
TOLERANCE = 1e-3
#: Steps also end when this many in a row have not brought the error down by a hundredth.
PATIENCE = 8
#: Room above the smallest corpus that meets the targets without leaving anything out.
HEADROOM = 1.05
_LEARNING_STEPS, _RIDGE = 300, 1e-3
_log = logging.getLogger(__name__)


def byte_pairs(text: str | None) -> np.ndarray:
    """How often each class of neighbouring bytes occurs in a text, as a vector of length one."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8).astype(np.uint16)
    counts = np.bincount((data[:-1] * 31 + data[1:]) % PAIR_CLASSES, minlength=PAIR_CLASSES) if len(data) > 1 else np.zeros(PAIR_CLASSES)
    shares = np.sqrt(counts)
    return shares / (np.sqrt(counts.sum()) or 1)


@dataclass
class DomainClassifier:
    """Softmax regression on byte pairs; ``domains`` names the columns of its probabilities."""

    domains: list[str]
    weights: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        raised = np.hstack((x, np.ones((len(x), 1)))) @ self.weights
        odds = np.exp(raised - raised.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain",
                training_rows: int = TRAINING_ROWS) -> DomainClassifier:
    """Learn ``domains`` from the rows of ``labelled`` that name one of them and have a text.

    Tasks turn texts into byte pairs; the driver gets those of about ``training_rows`` rows. A domain
    without labelled rows gets a small probability everywhere; without any rows all are equally likely.
    """
    named = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).alias("domain")).where(F.col("domain").isin(domains))
    rows = about(named, training_rows).where(F.char_length("text") > 0)

    def pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = [byte_pairs(t.as_py()).astype(np.float32).tobytes() for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("domain"), pa.array(x, pa.binary())], names=["domain", "x"])

    found = rows.mapInArrow(pairs, "domain string, x binary").collect()
    weights = np.zeros((PAIR_CLASSES + 1, len(domains)))
    if found:
        x = np.hstack((np.array([np.frombuffer(r["x"], dtype=np.float32) for r in found], dtype=float), np.ones((len(found), 1))))
        y = np.array([[r["domain"] == d for d in domains] for r in found], dtype=float)
        model, momentum = DomainClassifier(domains, weights), np.zeros_like(weights)
        for _ in range(_LEARNING_STEPS):
            slope = x.T @ (model.probabilities(x[:, :-1]) - y) / len(x) + _RIDGE * model.weights
            momentum = 0.9 * momentum - 2.0 * slope
            model.weights = model.weights + momentum
        weights = model.weights
    return DomainClassifier(domains, weights)


def with_probabilities(docs: DataFrame, model: DomainClassifier, text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """(row, text hash, tokens, p): the domain probabilities of each text and its number of words.

    ``row`` holds the columns of ``docs`` if ``keep_row`` is on, and all but the text otherwise.
    """
    columns = docs.columns if keep_row else [c for c in docs.columns if c != text_col]
    lean = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                texts = [t.as_py() or "" for t in part.column("text")]
                p = model.probabilities(np.array([byte_pairs(t) for t in texts]))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("version"), pa.array([len(t.split()) for t in texts], pa.int64()),
                                                  pa.array(p.tolist(), pa.list_(pa.float64()))], names=["row", "version", "tokens", "p"])

    return lean.mapInArrow(run, f"row {lean.schema['row'].dataType.simpleString()}, version long, tokens long, p array<double>")


def rate(steps: list[np.ndarray], least_rate: float) -> Column:
    """The rate of a document with probabilities ``p`` after the gradient ``steps``, never below ``least_rate``."""
    value = F.lit(max(1.0, least_rate))
    for step in steps:
        value = F.greatest(F.lit(float(least_rate)), value - sum((F.col("p")[k] * F.lit(float(s)) for k, s in enumerate(step)), F.lit(0.0)))
    return value


def fit_rates(weighed: DataFrame, targets: list[float], total: float | None = None, least_rate: float = 0.0) -> list[np.ndarray]:
    """Gradient steps after which the expected tokens of each domain are ``targets`` times ``total``.

    ``weighed`` has ``tokens`` and ``p``. Without a ``total``, the corpus grows just enough that no domain
    has to lose tokens. If rates from ``least_rate`` up can't meet the targets, steps go on until the error
    stops falling, and a warning names the error that is left.
    """
    k, share = len(targets), np.array(targets) / sum(targets)
    p = [F.col("p")[i] for i in range(k)]
    sums = weighed.agg(*(F.sum(F.col("tokens") * p[i] * p[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(k)),
                       *(F.sum(F.col("tokens") * p[i]).alias(f"s{i}") for i in range(k))).first()
    gram = np.array([[sums[f"g{i}_{j}"] or 0 for j in range(k)] for i in range(k)], dtype=float)
    now = np.array([sums[f"s{i}"] or 0 for i in range(k)], dtype=float)
    if not now.sum():
        return []
    goal = share * (total or HEADROOM * (now / share).max())
    # Errors are weighed by the inverse of the products of all documents, so steps of one suit all domains.
    scale = np.linalg.inv(gram + 1e-9 * np.trace(gram) * np.eye(k))
    steps: list[np.ndarray] = []
    now = now * max(1.0, least_rate)
    best, best_at = np.inf, 0
    while (error := np.abs(now - goal).max() / goal.min()) > TOLERANCE:
        if error < 0.99 * best:
            best, best_at = error, len(steps)
        elif len(steps) - best_at >= PATIENCE:
            _log.warning("the targets can't be met: a domain's total is off by %.3g of the smallest target", best)
            return steps[:best_at]
        steps.append(scale @ (now - goal))
        weighted = weighed.withColumn("seen", F.col("tokens") * rate(steps, least_rate))
        sums = weighted.agg(*(F.sum(F.col("seen") * p[i]).alias(f"s{i}") for i in range(k))).first()
        now = np.array([sums[f"s{i}"] for i in range(k)])
    return steps


def mix(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
        text_col: str = "text", domain_col: str = "domain", total: float | None = None, least_rate: float = 0.0,
        keep_row: bool = False) -> DataFrame:
    """(row, tokens, p, rate, copies) for every row of ``docs``, such that tokens by domain meet ``targets``.

    ``targets`` maps each domain to its positive share. ``row`` is a struct of the other columns of ``docs``,
    and of all with ``keep_row``; ``p`` has the probabilities in the order of ``targets``. ``copies`` rounds the
    rate up or down by a hash of id and text, so that it meets the rate on average and is the same in each
    run. With a ``least_rate`` of 1 every document is seen at least once. Null and blank texts have no
    tokens and get a rate like others. Equal rows get equal rates. An empty table gives an empty table.
    """
    model = fit_domains(labelled, list(targets), text_col, domain_col)
    scratch = Scratch(spark, "mixing")
    weighed = scratch.keep(with_probabilities(docs.select(text_col), model, text_col).select("tokens", "p"))
    steps = fit_rates(weighed, list(targets.values()), total, least_rate)
    scratch.drop(weighed)
    chance = F.pmod(F.xxhash64(F.col(f"row.`{id_col}`"), "version"), F.lit(1 << 30)) / float(1 << 30)
    rated = with_probabilities(docs, model, text_col, keep_row).withColumn("rate", rate(steps, least_rate))
    return rated.select("row", "tokens", "p", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
