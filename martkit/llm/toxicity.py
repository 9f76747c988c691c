"""A toxicity classifier: a convolutional network over hashed word embeddings.

A word's embedding is the sum of learned vectors for its hash and for the hashes of its first
bytes, so inflected forms share what is learned about their stem. Filters of several widths
slide over the words, each keeps its strongest response anywhere in the text, and a logistic
layer weighs those responses. A few offensive words therefore count as much in a long text as
in a short one. Numpy fits the network on a bounded labelled sample.

The score never sees a document's language. Languages differ in how well they separate, though,
so each gets its own decision threshold, set on all labelled rows that the fit has not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.llm.sampling import held_out, labelled_sample
from martkit.llm.wordhash import ALPHANUMERIC, hash_words, text_blocks
from martkit.sources.files import read_table

BUCKET_BITS = 17
STEMS = (4, 5, 6)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 4
RATE = 0.1
#: Labelled documents of each class in the sample.
ROWS_PER_CLASS = 3000
#: Every fifth document of the sample sets thresholds instead of weights, so that small label sets have some for both.
CALIBRATION_SHARE = 5
#: The share of clean documents that a language's threshold may let through as toxic.
FALSE_ALARMS = 0.01
#: With fewer clean texts, a single wrong label could decide a threshold.
LEAST_TEXTS = 100
#: Ranks of the thresholds are right to one part in so many.
RANK_ACCURACY = 10_000


class ToxicityModel(NamedTuple):
    """``filters[k]`` has the shape (width, ``SIZE``, ``FILTERS``)."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    output: np.ndarray
    bias: float


def _word_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(buckets, bounds)`` for blocks of texts: a row per word with its hash and those of its stems."""
    for _, content, offsets in text_blocks(texts):
        words = hash_words(content, offsets, ALPHANUMERIC)
        hashes = [words.hashes, *(words.prefix_hashes(size) + np.uint64(size) for size in STEMS)]
        yield (np.stack(hashes, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.bounds


def _responses(model: ToxicityModel, embedded: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each filter width the responses at every word, 0 at least and 0 where the filter would leave the text."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(embedded))
    for filters, offset in zip(model.filters, model.offsets):
        response = np.tile(offset, (len(embedded), 1))
        for step, weights in enumerate(filters):
            response[: len(embedded) - step] += embedded[step:] @ weights
        response[left < len(filters)] = 0
        yield np.maximum(response, 0, out=response)


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic; one without words scores the bias alone."""
    logits = [np.zeros(0)]
    for buckets, bounds in _word_buckets(texts):
        pooled = np.zeros((len(bounds) - 1, FILTERS * len(WIDTHS)), dtype=np.float32)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            embedded = sum(model.vectors[column] for column in buckets.T)
            responses = _responses(model, embedded, bounds)
            pooled[filled] = np.hstack([np.maximum.reduceat(r, bounds[:-1][filled], axis=0) for r in responses])
        logits.append(pooled @ model.output + model.bias)
    return 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -500, 500)))


def _evidence(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often toxic than clean texts hold each bucket, as smoothed log-odds; 0 for unseen ones."""
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for buckets, label in zip(documents, labels):
        counts[int(label), np.unique(buckets)] += 1
    sizes = np.bincount(labels.astype(np.int64), minlength=2)[:, None]
    smooth = 10 * sizes / sizes.sum()
    odds = np.log((counts + smooth) / (sizes + smooth))
    return (odds[1] - odds[0] - (np.log(smooth / (sizes + smooth))[1] - np.log(smooth / (sizes + smooth))[0])).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the network to 0/1 ``labels``. Without both classes every text scores that class's share, smoothed."""
    random = np.random.default_rng(seed)

    def normal(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    ones = (np.sum(labels) + 1) / (len(labels) + 2)
    model = ToxicityModel(
        normal(1 << BUCKET_BITS, SIZE) / 4,
        [normal(width, SIZE, FILTERS) for width in WIDTHS],
        [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS],
        np.abs(normal(FILTERS * len(WIDTHS))) * np.tile([1, -1], FILTERS * len(WIDTHS) // 2).astype(np.float32),
        float(np.log(ones / (1 - ones))),
    )
    if len(np.unique(labels)) < 2:
        return model._replace(output=np.zeros_like(model.output))
    documents = [
        buckets[first:last]
        for buckets, bounds in _word_buckets(pa.array(texts, pa.large_string()))
        for first, last in zip(bounds[:-1], bounds[1:])
    ]
    # The first coordinate starts as the evidence of the labels, which few documents suffice for.
    model.vectors[:, 0] = _evidence(documents, labels) / 2
    for filters, offset in zip(model.filters, model.offsets):
        filters[:, 0, ::2] = 0.5
        offset[::2] = -0.5
    # Adagrad: vectors of rare words take larger steps than those of common ones.
    seen = np.full((1 << BUCKET_BITS, 1), 1e-3, dtype=np.float32)
    bias, output = model.bias, model.output
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for row in random.permutation(len(documents)):
            buckets = documents[row]
            if not len(buckets):
                continue
            embedded = model.vectors[buckets].sum(axis=1)
            responses = list(_responses(model, embedded, np.array([0, len(buckets)])))
            places = [response.argmax(axis=0) for response in responses]
            pooled = np.concatenate([response.max(axis=0) for response in responses])
            error = np.float32(1 / (1 + np.exp(-np.clip(pooled @ output + bias, -30, 30))) - labels[row])
            towards = error * output * (pooled > 0)
            output -= rate * 0.3 * error * pooled
            bias -= float(rate * 0.3 * error)
            for k, (filters, at) in enumerate(zip(model.filters, places)):
                gradient = towards[k * FILTERS : (k + 1) * FILTERS]
                for step in range(len(filters)):
                    words = np.minimum(at + step, len(buckets) - 1)
                    change = gradient[:, None] * filters[step].T
                    filters[step] -= rate * 0.3 * (embedded[words] * gradient[:, None]).T
                    touched = buckets[words]
                    np.add.at(seen, touched.ravel(), np.repeat((change**2).mean(axis=1), touched.shape[1])[:, None])
                    scaled = rate * change[:, None, :] / np.sqrt(seen[touched])
                    np.subtract.at(model.vectors, touched.ravel(), scaled.reshape(-1, SIZE))
                model.offsets[k][:] -= rate * 0.3 * gradient
    return model._replace(bias=bias)


def language_thresholds(clean: DataFrame) -> dict[str | None, float]:
    """For each language the smallest threshold that at most ``FALSE_ALARMS`` of its clean texts reach, 0.3 at least.

    ``clean`` has the ``lang`` and ``score`` of clean texts. The key None has the threshold over all
    languages, for those with fewer than ``LEAST_TEXTS`` texts; they have no key of their own.
    """
    reached = F.percentile_approx("score", 1 - FALSE_ALARMS, RANK_ACCURACY).alias("reached")
    groups = clean.rollup("lang").agg(F.grouping("lang").alias("total"), F.count("score").alias("texts"), reached)
    rows = groups.where((F.col("texts") >= LEAST_TEXTS) & (F.col("lang").isNotNull() | (F.col("total") == 1))).collect()
    return {row.lang: max(0.3, float(np.nextafter(row.reached, 2))) for row in rows}


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict(model, texts))

    return score(text)


def is_toxic(score: Column, language: Column, thresholds: dict[str | None, float]) -> Column:
    """Whether a score reaches the threshold of its language, or that of None, or 0.3 if there is neither."""
    limit = F.lit(thresholds.get(None, 0.3))
    for name, threshold in thresholds.items():
        if name is not None:
            limit = F.when(language == name, threshold).otherwise(limit)
    return score >= limit


def fit_on_labels(
    documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
) -> tuple[ToxicityModel, dict[str | None, float]]:
    """A model from a bounded sample of ``labels.toxic``, and language thresholds from all other labelled rows."""
    sample, _ = labelled_sample(documents, labels, "toxic", rows_per_class)
    used = sample[sample.index % CALIBRATION_SHARE != 0]
    model = fit(used["text"].tolist(), used["label"].to_numpy())
    id_type = StructType([StructField("doc_id", labels.schema["doc_id"].dataType)])
    fitted = documents.sparkSession.createDataFrame([(doc,) for doc in used["doc_id"].unique().tolist()], id_type)
    clean = labels.where(F.col("toxic") == 0).select("doc_id").join(F.broadcast(fitted), "doc_id", "left_anti").distinct()
    # Scores are joined rather than texts, which are much larger.
    scored = documents.select("doc_id", "lang", toxicity_score(F.col("text"), model).alias("score"))
    return model, language_thresholds(scored.join(clean, "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the labels of one fold in four kept out of the fit."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluation = held_out("doc_id", 4, 2)
    model, thresholds = fit_on_labels(documents, read_table(spark, data_dir, "labels").where(~evaluation))
    scored = documents.select(
        "doc_id", evaluation.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"), "lang"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        is_toxic(F.col("score"), F.col("lang"), thresholds).alias("over_language_threshold"),
    )
