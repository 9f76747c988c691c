"""Classifiers on made-up labelled texts: held-out accuracy, odd rows and missing classes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import quality_classifier, toxicity
from martkit.llm.sampling import held_out, labelled_sample
from tests.llm.odd import odd_documents


def made_up_texts(count: int, seed: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Random syllables; bad ones are full of signs, toxic ones hold a single inflected insult."""
    source = random.Random(seed)
    texts, good, toxic = [], [], []
    for _ in range(count):
        words = ["".join(source.choices(["ra", "li", "mo", "te", "su"], k=source.randrange(1, 5))) for _ in range(80)]
        good.append(source.random() < 0.7)
        toxic.append(source.random() < 0.3)
        if not good[-1]:
            words = [word + source.choice(["$$$", "&&&"]) for word in words]
        if toxic[-1]:
            words[source.randrange(80)] = "blorkan" + source.choice(["", "s", "ed", "ing", "ich", "oso"])
        texts.append(" ".join(words))
    return texts, np.array(good, dtype=int), np.array(toxic, dtype=int)


def test_quality_of_held_out_texts(spark):
    texts, good, _ = made_up_texts(400, 1)
    model = quality_classifier.fit(texts, good, class_share=0.7)
    unseen, truth, _ = made_up_texts(200, 2)
    rows = spark.createDataFrame(list(zip(unseen, truth.tolist())), "text string, truth int")
    scored = rows.select("truth", quality_classifier.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == r.truth for r in scored]) > 0.95


def test_toxicity_of_held_out_texts():
    texts, _, toxic = made_up_texts(500, 3)
    model = toxicity.fit(texts, toxic)
    unseen, _, truth = made_up_texts(200, 4)
    assert np.mean((toxicity.predict(model, pa.array(unseen)) >= 0.3) == truth) > 0.95


@pytest.mark.parametrize("module, score", [(quality_classifier, "quality_score"), (toxicity, "toxicity_score")])
def test_every_odd_row_has_a_score(spark, module, score):
    texts, good, toxic = made_up_texts(60, 5)
    model = module.fit(texts, good if module is quality_classifier else toxic)
    documents = odd_documents(spark)
    scores = [r[0] for r in documents.select(getattr(module, score)(F.col("text"), model)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    empty = documents.limit(0).select(getattr(module, score)(F.col("text"), model))
    assert empty.count() == 0


def test_one_class_gives_one_score():
    assert len(set(toxicity.predict(toxicity.fit(["a b", "c"], np.zeros(2)), pa.array(["a", "x y", None])).tolist())) == 1
    model = quality_classifier.fit([], np.zeros(0), class_share=0.8)
    assert not model.weights.any() and model.bias == pytest.approx(np.log(4))


def test_labelled_sample_is_bounded_and_balanced(spark):
    documents = spark.range(100).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.range(120).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("quality"))
    sample, share = labelled_sample(documents, labels.where(~held_out("doc_id", 5, 0)), "quality", 10)
    assert sample["label"].value_counts().max() <= 10 and 0.1 < share < 0.4
    again, _ = labelled_sample(documents.repartition(7), labels.where(~held_out("doc_id", 5, 0)), "quality", 10)
    assert sample.equals(again)


def test_language_thresholds_limit_false_alarms(spark):
    scores = np.concatenate([np.linspace(0, 1, 101), np.linspace(0, 0.2, 101)])
    languages = ["xx"] * 101 + ["yy"] * 101
    limits = toxicity.language_thresholds(spark.createDataFrame(list(zip(languages, scores.tolist())), "lang string, score double"))
    assert limits["xx"] > 0.98 and limits["yy"] == 0.3


def test_one_wrong_label_does_not_set_a_threshold(spark):
    rows = [("xx", 0.1)] * 500 + [("yy", 0.1)] * 20 + [("yy", 0.99), (None, 0.1)]
    scores = spark.createDataFrame(rows, "lang string, score double")
    limits = toxicity.language_thresholds(scores)
    assert limits == {"xx": 0.3, None: 0.3}
    assert scores.where(toxicity.is_toxic(F.col("score"), F.col("lang"), limits)).count() == 1
    assert toxicity.language_thresholds(scores.limit(0)) == {}


def test_thresholds_use_labels_outside_the_fitting_sample(spark):
    texts, _, toxic = made_up_texts(1500, 6)
    # In one language a tenth of the toxic texts counts as clean, which a small sample hardly shows.
    rows = [(i, text, "yy" if i % 4 == 0 else "xx", int(bad and i % 40 != 0)) for i, (text, bad) in enumerate(zip(texts, toxic))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, limits = toxicity.fit_on_labels(table.drop("toxic"), table.select("doc_id", "toxic"), 20)
    scores = toxicity.predict(model, pa.array(texts))
    for language in ("xx", "yy"):
        clean = np.array([lang == language and not label for _, _, lang, label in rows])
        assert np.mean(scores[clean] >= limits[language]) < 0.02


def test_scores_depend_on_their_own_text_only(spark):
    texts, good, toxic = made_up_texts(300, 5)
    texts += ["", "a", "ab", "abc", "é"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    quality = quality_classifier.quality_score(F.col("text"), quality_classifier.fit(texts[:300], good))
    toxicity_ = toxicity.toxicity_score(F.col("text"), toxicity.fit(texts[:300], toxic))
    together = rows.coalesce(1).select("id", quality.alias("q"), toxicity_.alias("t")).collect()
    turned = rows.repartition(1, "text").orderBy(F.desc("id")).coalesce(1).select("id", quality.alias("q"), toxicity_.alias("t"))
    alone = {row.id: row for row in turned.collect()}
    for row in together:
        assert row.q == pytest.approx(alone[row.id].q, abs=1e-9)
        assert row.t == pytest.approx(alone[row.id].t, abs=1e-5)
