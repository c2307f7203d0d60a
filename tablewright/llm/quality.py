"""A text-quality score learnt from trusted good texts and unlabelled ones.

No text needs to be marked as bad.  A small network is fitted to the
non-negative unbiased risk: with the share of good texts (the class prior) known,
the risk on bad texts follows from that on all texts less that on good ones, and
is not let below zero, which would only reward over-fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from tablewright.llm.arrow_text import groups, map_texts, text_buffers
from tablewright.llm.words import LOWER, NOT_SPACE, WordHasher, find_words

# Bounds of the two samples that the network is fitted on, in rows.
MAX_GOOD = 20_000
MAX_UNLABELLED = 20_000
HIDDEN = 24
STEPS = 800
BATCH = 512
SEED = 7
# A text counts as good from this score on.
GOOD_SCORE = 0.7

# Kinds of bytes whose shares describe a text.
BYTE_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".", ",", "!", "?",
              "|", "#$%&*+=@^~", "\"'()-:;/_`<>[]{}\\", "\t\r"]
KIND_OF = np.full(256, len(BYTE_KINDS), np.uint8)  # the last kind is every byte beyond ASCII
for number, own in enumerate(BYTE_KINDS):
    KIND_OF[np.frombuffer(own.encode(), np.uint8)] = number


def text_features():
    """A function that describes each text by about thirty numbers, from all of its bytes and words."""
    hasher = WordHasher()

    def describe(column: pa.Array) -> list[pa.Array]:
        every, cuts = text_buffers(column)
        rows = []
        for top, bottom in groups(cuts):
            data, offsets = every[cuts[top]:cuts[bottom]], cuts[top:bottom + 1] - cuts[top]
            count = bottom - top
            size = np.maximum(np.diff(offsets), 1)
            kinds = len(BYTE_KINDS) + 1
            of = np.repeat(np.arange(count), np.diff(offsets))
            shares = np.bincount(of * kinds + KIND_OF[data], minlength=count * kinds).reshape(count, kinds) / size[:, None]
            starts, ends, first = find_words(data, offsets, NOT_SPACE)
            words = np.maximum(np.diff(first), 1)
            of = np.repeat(np.arange(count), np.diff(first))
            share = lambda mask: np.bincount(of[mask], minlength=count) / words
            length, hashes = ends - starts, hasher(LOWER[data], starts, ends)
            order = np.lexsort((hashes, of))
            fresh = np.ones(len(of), bool)
            fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
            again = np.zeros(len(of), bool)
            again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
            last = KIND_OF[data[ends - 1]]
            head = KIND_OF[data[starts]]
            second = KIND_OF[data[np.minimum(starts + 1, ends - 1)]]
            rows.append(np.column_stack([
                np.sqrt(shares), np.bincount(of, length, count) / words / 10, np.bincount(of[order][fresh], minlength=count) / words,
                share(again), share(length <= 3), share(length > 12), share((head == 0) & (second == 0) & (length > 1)),
                share(np.isin(last, [5, 6])), share(np.isin(last, [7, 10])), share(head > 1),
                np.log1p(size) / 10, np.log1p(words) / 10]))
        values = np.concatenate(rows).astype(np.float32)
        return [pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float32()))]

    return describe


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Scaling of the features and the weights of a network with one hidden layer."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -6, 6)

    def score(self, features: np.ndarray) -> np.ndarray:
        inner, bias, outer, shift = self.weights
        return sigmoid(np.maximum(self.scaled(features) @ inner + bias, 0) @ outer + shift)


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk over features of good and of unlabelled texts."""
    rng = np.random.default_rng(SEED)
    width = unlabelled.shape[1]
    model = QualityModel(unlabelled.mean(0), unlabelled.std(0) + 1e-6, [
        rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    good, unlabelled, weights = model.scaled(good), model.scaled(unlabelled), model.weights
    size, step = min(BATCH, len(unlabelled)), 0
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for _ in range(max(1, STEPS * size // len(unlabelled))):
        order, picks = rng.permutation(len(unlabelled)), rng.permutation(len(good))
        for start in range(0, len(order) - size + 1, size):
            rows = np.concatenate([good[picks[np.arange(start, start + size) % len(good)]], unlabelled[order[start:start + size]]])
            hidden = np.maximum(rows @ weights[0] + weights[1], 0)
            output = hidden @ weights[2] + weights[3]
            chance, as_bad = sigmoid(output), np.logaddexp(0, output)
            risk_on_bad = as_bad[size:].mean() - prior * as_bad[:size].mean()
            slope = np.concatenate([-prior * chance[:size], chance[size:]]) / size
            if risk_on_bad >= 0:
                slope[:size] += prior * (chance[:size] - 1) / size
            else:  # over-fitted: step back until the risk is positive again
                slope = -slope
            back = np.outer(slope, weights[2]) * (hidden > 0)
            step += 1
            for k, change in enumerate([rows.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]):
                means[k] = 0.9 * means[k] + 0.1 * change
                squares[k] = 0.999 * squares[k] + 0.001 * change ** 2
                weights[k] -= 3e-3 * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


FEATURES = StructType([StructField("features", ArrayType(FloatType()))])
SCORE = StructType([StructField("score", DoubleType())])


def sample(ids: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of a column ``id`` with the smallest hashes, or all; the same ones each time.

    A first cut by hash leaves somewhat more than that, whatever the size of the
    table, so that no task has to order many rows.
    """
    rows = ids.count()
    if rows <= most:
        return ids
    place = F.call_function("shiftrightunsigned", F.xxhash64("id", F.lit(SEED)), F.lit(1))
    return ids.where(place < int(min(1.0, (1.5 * most + 100) / rows) * (2 ** 63 - 1))).orderBy(place, "id").limit(most)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    A model tells the two samples apart on half of each.  On the other half, above
    a high enough score nearly all unlabelled texts are good, and there the share
    of all unlabelled texts over that of good texts is the prior.  The score is the
    one where that ratio, with room for chance, is smallest.
    """
    if len(good) < 20 or len(unlabelled) < 20:
        return 0.5
    model = fit_quality(good[::2], unlabelled[::2], 0.5)
    known, other = np.sort(model.score(good[1::2]))[::-1], np.sort(model.score(unlabelled[1::2]))
    share = np.arange(1, len(known) + 1) / len(known)
    above = 1 - np.searchsorted(other, known, "left") / len(other)
    chance = len(known) ** -0.5 + len(other) ** -0.5
    best = np.argmin((above + chance) / share)
    return float(np.clip(above[best] / share[best], 0.01, 0.99))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel | None:
    """Fit on documents whose id passes ``usable`` (a condition on ``doc_id``).

    Trusted texts are those with ``quality`` 1, at most ``MAX_GOOD``; unlabelled
    ones are at most ``MAX_UNLABELLED`` of all documents.  Other labels are not
    used; the class prior is estimated from these texts.  Gives None when there is
    no text of either kind.
    """
    good = sample(labels.where(usable & (F.col("quality") == 1)).select(F.col("doc_id").alias("id")), MAX_GOOD)
    every = sample(docs.where(usable).select(F.col("doc_id").alias("id")), MAX_UNLABELLED)
    # Both samples are bounded, so their ids can go to every task.
    chosen = good.withColumn("good", F.lit(True)).unionByName(every.withColumn("good", F.lit(False)))
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("good", "text")
    rows = map_texts(texts, ["text"], ["good"], FEATURES, text_features).toArrow()
    if not rows.num_rows:
        return None
    features = np.array(rows["features"].combine_chunks().flatten(), np.float64).reshape(rows.num_rows, -1)
    is_good = rows["good"].to_numpy()
    if not is_good.any() or is_good.all():
        return None
    # In an order of their own, so that equal inputs give equal models.
    good, unlabelled = (own[np.lexsort(own.T)] for own in (features[is_good], features[~is_good]))
    rng = np.random.default_rng(SEED)
    good, unlabelled = rng.permutation(good), rng.permutation(unlabelled)
    return fit_quality(good, unlabelled, estimate_prior(good, unlabelled))


def score_texts(docs: DataFrame, model: QualityModel | None, text: str = "text",
                carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the whole text is a good one.

    Null and empty texts are scored as texts without words; without a model
    every score is 0.5.  All rows are kept; a column already named ``score`` is replaced.
    """
    def start():
        describe = text_features()

        def score(column: pa.Array) -> list[pa.Array]:
            features, = describe(column)
            features = np.array(features.flatten(), np.float64).reshape(len(column), -1)
            return [pa.array(np.full(len(column), 0.5) if model is None else model.score(features))]
        return score

    return map_texts(docs, [text], docs.columns if carry is None else carry, SCORE, start)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~is_held_out())
    return score_texts(docs, model, carry=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
