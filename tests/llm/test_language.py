"""Tests for language and span detection on unseen text. The toy languages are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from faultline.llm.jobs import document_languages
from faultline.llm.language import fit_language_model, identify_languages, viterbi
from tests.helpers import assert_rows
from tests.llm.samples import (
    documents,
    make_numbered_documents,
    random_text,
    stored_rows,
)

SYLLABLES = {
    "ka": "ka lo mi ten ru sa vor el",
    "zu": "zu qui bé wy ph og dd ix",
    "cy": "да ни ко ру мел ст",
    "han": "文 字 山 水 人",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (1, random_text(rng, 500, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [
        (2, random_text(rng, 900), "ka"),
        (3, None, "no text"),
        (4, "1 2", "none"),
        (5, "x", None),
    ]
    return fit_language_model(documents(spark, rows), label_column="source")


def test_viterbi_finds_optimal_path():
    def score_path(scores, path):
        return scores[range(len(path)), path].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, path in zip(
        np.split(scores, offsets), np.split(viterbi(scores, lengths, 1.5), offsets)
    ):
        best_score = max(
            score_path(doc_scores, list(candidate))
            for candidate in product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score)


def test_spans_detect_language_switches_and_ignore_isolated_words(
    spark, at_scale, model
):
    rng, texts, expected = random.Random(1), [], []
    for doc_id in range(30):
        text, spans = "🔧 1. ", []
        for lang, num_words in zip(rng.sample(["ka", "zu", "cy"], 3), (15, 60, 15)):
            segment = random_text(rng, num_words, SYLLABLES[lang]).title()
            spans.append((len(text), len(text) + len(segment), lang))
            text += f"{segment}; "
        texts.append(text)
        expected.append((doc_id, spans[1][2], spans))
    texts.append("kalo miten quizuwy rusa vorel")
    expected.append((30, "ka", [(0, len(texts[-1]), "ka")]))

    actual = sorted(
        identify_languages(make_numbered_documents(spark, texts), model).collect()
    )
    assert [(row.doc_id, row.lang_pred, row.spans) for row in actual] == expected
    assert all(0.5 < row.score < 0.8 for row in actual[:30]) and actual[30].score > 0.99


def test_falls_back_to_script_for_unseen_letters(spark, model):
    predictions_df = identify_languages(
        make_numbered_documents(spark, ["щэю", "龍", "ไทย"]), model
    )
    expected = [(0, "cy", 1.0), (1, "han", 1.0), (2, "ka", 0.25)]
    assert_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_handles_edge_case_documents(spark, odd_docs, no_docs, model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [row.spans for row in rows if row.doc_id == 8][0][-1].end > 900_000

    non_alpha_df = identify_languages(
        make_numbered_documents(spark, ["12 \u0301 🔧", None]), model
    )
    assert_rows(non_alpha_df.select("lang_pred"), [("und",)] * 2)
    assert identify_languages(no_docs, model).isEmpty()


def test_handles_empty_model_and_rejects_too_many_languages(odd_docs, no_docs):
    empty_model = fit_language_model(no_docs, label_column="source")
    predictions_df = identify_languages(odd_docs, empty_model).select(
        "lang_pred", "score", "spans"
    )
    assert_rows(predictions_df.distinct(), [("und", 0.0, [])])
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(odd_docs, max_languages=2, label_column="source")


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > len(true_labels) / 4
        and np.mean(is_correct) >= 0.98
    )
