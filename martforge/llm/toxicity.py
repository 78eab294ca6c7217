"""Toxicity scores learned by weak supervision.

Voters are words and word beginnings that turn up far more often in texts
labelled toxic. A voter speaks for "toxic" where its pattern occurs and is
silent elsewhere; the recorded label votes too, as it may be wrong. A
generative model estimates from the votes how reliable each voter is and how
far voters repeat each other, and gives every text of the sample a probability
of being toxic. A linear classifier learns these probabilities from the
patterns alone and scores the corpus.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents and at most
``VOTERS`` voters, so its size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import free_worker
from martforge.llm.words import text_lists
from martforge.sources.tables import read_tables

SAMPLE_ROWS = 20_000
VOTERS = 400
THRESHOLD = 0.3
#: Share of the recorded labels taken to be right.
LABEL_ACCURACY = 0.95
#: Lengths of the word beginnings that may vote; whole words vote as "word ".
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"\w+")
_REMEMBERED = 200_000


def patterns(word: str) -> list[str]:
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts of the partition that hold each pattern."""
    free_worker()
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update({p for w in set(WORD.findall((text or "").lower())) for p in patterns(w)})
    names = [*(counts[0] | counts[1])]
    yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][p] for p in names], pa.int64()),
                           pa.array([counts[0][p] for p in names], pa.int64())], names=["pattern", "toxic", "other"])


@dataclass
class Classifier:
    """Weights of the patterns and the score of a text in which none occurs."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def votes(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                own = self.known[word] = tuple(self.voters[p] for p in patterns(word) if p in self.voters)
            if own:
                found.update(own)
        return sorted(found)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.votes(text)].sum())))


def label_model(votes: np.ndarray, recorded: np.ndarray, passes: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from its votes and its recorded label.

    Expectation-maximisation over a model in which every voter fires with one
    probability on toxic texts and another on the rest. The recorded label is
    right with probability ``LABEL_ACCURACY``, which ties the two classes to
    their meaning. A silent voter says nothing, as its word may belong to
    another language. Voters that fire together more often than their classes
    explain share their weight.
    """
    votes = votes.astype(np.float32, copy=False)
    stated = (np.where(recorded > 0, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))).astype(np.float32)
    truth = 1 / (1 + np.exp(-stated))
    for _ in range(passes):
        # rates start from those of an average voter, so that a few hits prove little
        fires = [(t @ votes + votes.mean(0)) / (t.sum() + 1) for t in (1 - truth, truth)]
        rest = votes - np.column_stack([1 - truth, truth]) @ np.array(fires)
        deviation = np.sqrt(np.einsum("ij,ij->j", rest, rest) / len(rest)) + 1e-9
        alike = np.clip(rest.T @ rest / len(rest) / np.outer(deviation, deviation), 0, 1)
        own = 1 / np.maximum((alike * (alike > 0.1)).sum(0), 1)
        truth = 1 / (1 + np.exp(-np.clip(stated + votes @ (own * np.log(fires[1] / fires[0])), -30, 30)))
    return truth


def fit_linear(votes: np.ndarray, truth: np.ndarray, passes: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps with momentum."""
    data = np.column_stack([votes, np.ones(len(votes), np.float32)])
    weights = np.zeros(data.shape[1], np.float32)
    weights[-1] = np.log((truth.mean() + 1e-4) / (1 - truth.mean() + 1e-4))
    speed, rate = np.zeros_like(weights), 4 / max(np.einsum("ij,ij->", data, data) / len(data), 1)
    for _ in range(passes):
        slope = data.T @ (1 / (1 + np.exp(-data @ weights)) - truth) / len(data)
        slope[:-1] += penalty * weights[:-1]
        speed = 0.95 * speed - rate * slope
        weights = weights + speed
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Learn a classifier from the documents that ``labels`` (``doc_id``, ``toxic``) cover.

    Of more than ``SAMPLE_ROWS`` labels a random part is used, chosen by a hash
    of the id. A document with several labels is toxic if one of them says so;
    null ids and null labels are ignored. Without toxic examples every text
    scores near zero.
    """
    sample = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("boolean").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), "doc_id")
             .groupBy(F.md5("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    counts = (texts.select("text", "toxic").mapInArrow(count_patterns, "pattern string, toxic bigint, other bigint")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .filter("toxic >= 3"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    lift = F.log((F.col("toxic") + 0.1) / (size.get(True, 0) + 1) / ((F.col("other") + 0.5) / (size.get(False, 0) + 1)))
    chosen = (counts.withColumn("lift", lift).filter("lift > 1.5")
              .orderBy((F.col("lift") * F.col("toxic")).desc(), "pattern").limit(4 * VOTERS).collect())
    # a longer pattern that occurs no less often than its beginning adds no voter
    counted = {r["pattern"]: r["toxic"] for r in chosen}
    chosen = [r for r in chosen if all(counted.get(r["pattern"][:n]) != r["toxic"]
                                       for n in range(1, len(r["pattern"])))][:VOTERS]
    model = Classifier({r["pattern"]: n for n, r in enumerate(chosen)}, np.zeros(len(chosen)), -10.0)
    if not chosen:
        return model

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [model.votes(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(votes, pa.list_(pa.int32())), batch.column("toxic")],
                                  names=["votes", "toxic"])

    rows = texts.select("text", "toxic").mapInArrow(vote, "votes array<int>, toxic boolean").toArrow()
    votes = np.zeros((len(rows), len(chosen)), np.float32)
    fired = rows["votes"].to_pylist()
    votes[np.repeat(np.arange(len(rows)), [len(v) for v in fired]), [n for v in fired for n in v]] = 1
    recorded = rows["toxic"].to_numpy().astype(float)
    model.weights, model.bias = fit_linear(votes, label_model(votes, recorded))
    return model


def score(text: Column, model: Classifier) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for part in text_lists(texts) for t in part], pa.float64())

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, by CRC-32, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(score(F.col("text"), model) < threshold)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels that are held out."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
