"""A document quality classifier with supervised subword embeddings.

Each word and each run of ``GRAM`` bytes is hashed to a learned vector; a word that repeats the
one before it has a vector of its own, which tells stuttering text apart. A document is the
average of its vectors, and a softmax layer on that average gives the class probabilities.
Numpy fits the vectors by stochastic gradient descent on a bounded labelled sample.

Because the softmax layer is linear in the average, a fitted vector acts on the score only
through one number. Scoring therefore looks up and averages single numbers, over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.sampling import class_share, held_out, labelled_rows
from martkit.llm.wordhash import CASED, NOT_SPACE, hash_words, span_hashes, text_blocks
from martkit.sources.files import read_table

BUCKET_BITS = 18
GRAM = 4
#: Stands for a word that repeats its predecessor.
REPEAT = np.uint64(0x5EED) << np.uint64(40)
SIZE = 8
EPOCHS = 4
RATE = 0.2
#: Labelled documents of each class that a model is fitted on.
ROWS_PER_CLASS = 3000


class QualityModel(NamedTuple):
    """What each hashed feature adds to the log-odds of class 1, and the log-odds of no evidence."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array):
    """Yield ``(feature buckets, bounds)`` for blocks of texts; ``bounds`` has one more entry than texts."""
    shift = np.uint64(64 - BUCKET_BITS)
    for _, content, offsets in text_blocks(texts):
        words = hash_words(content, offsets, NOT_SPACE, CASED)
        whole = np.ones(max(0, len(content) - GRAM + 1), dtype=bool)
        # Byte runs that would reach into the next text are none.
        across = (offsets[1:-1, None] - np.arange(1, GRAM)).reshape(-1)
        whole[across[(across >= 0) & (across < len(whole))]] = False
        starts = np.flatnonzero(whole)
        grams = span_hashes(words.sums, starts, starts + GRAM)
        # Words and byte runs in the order of their first byte keep the features of a text together.
        tokens = words.hashes.copy()
        repeats = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        tokens[np.setdiff1d(repeats, words.bounds)] = REPEAT
        places = np.concatenate([starts, words.starts])
        order = np.argsort(places, kind="stable")
        hashes = np.concatenate([grams, tokens])[order]
        yield (hashes >> shift).astype(np.int64), np.searchsorted(places[order], offsets)


def fit(texts: list[str], labels: np.ndarray, class_share: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit a model to 0/1 ``labels``; ``class_share`` is the share of class 1 where the model will be used.

    Without both classes there is nothing to tell apart, and every text scores ``class_share``.
    """
    share = min(max(class_share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    ones = float(np.mean(labels)) if len(labels) else 0.0
    if not 0 < ones < 1:
        return QualityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), prior)
    # Features and their shares of all documents lie in few large arrays, which are given back when the fit ends.
    documents = []
    for buckets, bounds in _features(pa.array(texts, pa.large_string())):
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        keys, counts = np.unique(owner << BUCKET_BITS | buckets, return_counts=True)
        owner, features = keys >> BUCKET_BITS, (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
        shares = (counts / sizes[owner]).astype(np.float32)
        cuts = np.searchsorted(owner, np.arange(len(sizes) + 1))
        documents += [(features[a:b], shares[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
    output, bias = np.zeros((SIZE, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = EPOCHS * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = random.permutation(len(documents))
        row = order[step % len(documents)]
        features, shares = documents[row]
        rate = np.float32(RATE * (1 - step / steps))
        average = shares @ vectors[features]
        logits = average @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[int(labels[row])] -= 1
        towards = output @ error
        output -= rate * np.outer(average, error)
        bias -= rate * error
        vectors[features] -= rate * towards
    sample_prior = np.log(ones / (1 - ones))
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] + prior - sample_prior))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of class 1 for each whole text; NULL and empty texts score the model's bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for buckets, bounds in _features(texts):
            sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
            scores.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))
        logits = np.concatenate(scores) if scores else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(logits + model.bias, -500, 500))))

    return score(text)


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit a model on a bounded sample of ``labels.quality``, in one task that holds the sample."""
    share = class_share(labels, "quality")

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            # Sorted, because the order in which rows arrive may differ between runs.
            sample = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("doc_id", "label", "text")])
            model = fit(sample.column("text").to_pylist(), sample.column("label").to_numpy(), share)
            yield pa.RecordBatch.from_pylist([{"weights": model.weights.astype(np.float32).tobytes(), "bias": model.bias}])

    sample = labelled_rows(documents, labels, "quality", rows_per_class).repartition(1)
    fitted = sample.mapInArrow(fit_sample, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(fitted.weights, dtype=np.float32), fitted.bias) if fitted else fit([], np.zeros(0), share)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with the labels of one fold in five kept out of the fit."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    evaluation = held_out("doc_id", 5, 0)
    model = fit_on_labels(documents, labels.where(~evaluation))
    return documents.select(
        "doc_id", evaluation.alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
