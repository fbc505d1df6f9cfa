"""Toxicity scores by their accuracy on texts that the fit didn't see."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from marketlens.llm.jobs import toxicity_scores
from marketlens.llm.toxicity import fit_toxicity, score_toxicity


def ranked_right(scores, labels):
    """How often a toxic text scores higher than a clean one."""
    toxic, clean = scores[labels == 1][:, None], scores[labels == 0][None]
    return (toxic > clean).mean() + (toxic == clean).mean() / 2


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id in labels]
    scores, truth = np.array([row.score for row in held]), np.array([labels[row.doc_id] for row in held])
    assert ranked_right(scores, truth) > 0.95
    assert (scores[truth == 0] < 0.5).mean() > 0.99 and (scores[truth == 1] >= 0.5).mean() > 0.75


@pytest.fixture(scope="module")
def paired(spark):
    """Made-up texts that are toxic only if an insult and a group come together; each alone is as common in clean ones."""
    pick, rows = random.Random(1), []
    for k in range(3_000):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words = [f"w{pick.randrange(40)}" for _ in range(8)] + ["Grumblers!"] * insult + ["neighbours,"] * group
        pick.shuffle(words)
        rows.append((k, " ".join(words), int(insult == group), 1.0, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double, terms string").repartition(4)


def test_terms_that_matter_only_together(spark, paired):
    model = fit_toxicity(paired.select("doc_id", "text"), paired.where("doc_id < 2000").select("doc_id", "toxic"))
    found = score_toxicity(paired.where("doc_id >= 2000"), model).join(paired.select("doc_id", "toxic"), "doc_id").toPandas()
    assert len(found) == 1_000
    assert ranked_right(found.score.to_numpy(), found.toxic.to_numpy()) > 0.95  # weights alone reach one half


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (2, ""), (None, "fool"), (3, "fool " * 100_000), (4, "!?"), (5, "fine"), (6, "fool")]
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(3, 1), (3, 1), (5, 0), (2, 0), (None, 1), (6, None), (4, 7), (99, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) and scores[1] == scores[2] == scores[4] and scores[3] == scores[6] == scores[None]
    for none in (labels.limit(0), labels.where("doc_id = 99")):
        assert {row.score < 0.5 for row in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {True}
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
