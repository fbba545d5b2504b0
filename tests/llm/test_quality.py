"""Tests for the quality classifier on held-out labels. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from faultline.llm.jobs import quality_scores, read_table, train_quality_model
from faultline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.brute_force import area_under_roc
from tests.helpers import assert_rows, make_df
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_numbered_documents,
    random_text,
    stored_rows,
)


def to_noisy_uppercase(text):
    return text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        random_text(rng, 80) if n % 4 else to_noisy_uppercase(random_text(rng, 80))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    return fit_quality_model(
        make_numbered_documents(spark, texts), labels_df, max_examples=40
    )


def test_prediction_uses_full_text(spark, model):
    good = LONG_TEXT
    bad = to_noisy_uppercase(LONG_TEXT)
    docs_df = make_numbered_documents(
        spark, [good[:300], bad[:300], bad[:50_000] + good, good[:50_000] + bad]
    )
    assert_rows(
        score_quality(docs_df, model).select("doc_id", "predicted"),
        enumerate([1, 0, 1, 0]),
    )


def test_short_texts_get_less_confident_scores(spark, model):
    good = LONG_TEXT[:3000]
    bad = to_noisy_uppercase(LONG_TEXT[:3000])
    docs_df = make_numbered_documents(spark, [bad, bad[:25], good[:25], good])
    ranked = score_quality(docs_df, model).orderBy("score").collect()
    assert [row.doc_id for row in ranked] == [0, 1, 2, 3]


def test_handles_edge_case_documents(odd_docs, no_docs, model):
    scored = (
        score_quality(odd_docs, model)
        .select("doc_id", "text", "score", "predicted")
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert {row.score for row in scored if not row.text} == {0.0}

    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.select("doc_id"), [(row.doc_id,) for row in scored if row.predicted]
    )
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [
        ([], 0.5),
        (
            [
                (3, 1),
                (3, 1),
                (6, 1),
                (7, 0),
                (7, 1),
                (8, None),
                (5, 2),
                (None, 0),
                (99, 0),
            ],
            0.75,
        ),
    ],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, odd_docs, marks, score
):
    fitted_model = fit_quality_model(odd_docs, labels(spark, marks))
    assert_rows(
        score_quality(make_numbered_documents(spark, ["any"]), fitted_model).select(
            "score"
        ),
        [(score,)],
    )


def test_fits_on_tiny_training_set(spark, odd_docs):
    fitted_model = fit_quality_model(
        odd_docs, labels(spark, [(7, 1), (8, 1), (6, 0), (4, 0), (-5, 0)])
    )
    assert np.isfinite(fitted_model.weights).all()
    scored_df = score_quality(odd_docs, fitted_model).where("score BETWEEN 0 AND 1")
    assert scored_df.count() == len(EDGE_CASE_DOCUMENTS)


def test_dictionary_sizes_match_despite_class_imbalance(spark, sample_dir):
    bad_dictionary, good_dictionary = train_quality_model(
        read_table(spark, sample_dir, "documents"), sample_dir
    ).dictionaries
    assert len(bad_dictionary) == len(good_dictionary) > 0


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(stored_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, sample_dir).toPandas()
    held_out = scored[scored.held_out & scored.doc_id.isin(true_labels)]
    is_good = held_out.doc_id.map(true_labels)
    assert area_under_roc(is_good, held_out.score) >= 0.95
    assert (held_out.predicted == is_good).mean() >= 0.95
    assert abs(held_out.score.mean() - is_good.mean()) <= 0.05

    docs_df = read_table(spark, sample_dir, "documents")
    flipped_label = 1 - col("quality")
    label_override = when(col("doc_id").isin(held_out.doc_id.tolist()), flipped_label)
    labels_df = read_table(spark, sample_dir, "labels")
    labels_df = labels_df.withColumn("quality", coalesce(label_override, "quality"))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert train_quality_model(
        docs_df.repartition(5), str(tmp_path)
    ) == train_quality_model(docs_df, sample_dir)
