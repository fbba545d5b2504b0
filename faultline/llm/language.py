"""Language identification with span-level labels for mixed-language text.

A word's script narrows the candidates to the languages that are written in it. Among those, the
word is scored by the frequencies of its character n-grams. Viterbi decoding then finds the label
sequence with the highest total score, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from faultline.llm.batches import lengths_to_offsets, iter_text_batch_slices
from faultline.llm.tables import sanitize_text
from faultline.llm.words import (
    NGRAM_BITS,
    NGRAM_ORDERS,
    NUM_SCRIPTS,
    Alphabet,
    Words,
    hash_ngrams,
    split_words,
    unicode_alphabet,
)
from faultline.workspace import unique_name

UNDETERMINED_LANGUAGE = "und"

_NGRAM_BUCKETS = 1 << NGRAM_BITS
_BATCH_BYTES = 4 << 20
_BATCH_CELLS = 1 << 24
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.01
# Cap one word's log-likelihood penalty for a language, so an isolated name doesn't start a span.
_MAX_WORD_EVIDENCE = 6.0
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """N-gram log probabilities and script usage per language, most frequent language first."""

    languages: tuple[str, ...]
    ngram_scores: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_languages: int = 256,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full text of every labelled document.

    The model takes half a megabyte per language, regardless of corpus size. Rows with a null label
    or no letters are ignored. Raises ``ValueError`` if there are over ``max_languages`` labels.
    """
    labelled = docs.select(col(label_column).cast("string"), sanitize_text(text_column))
    labelled = labelled.toDF("label", "text").filter("label IS NOT NULL")
    distinct_labels = labelled.select("label").distinct().limit(max_languages + 1)
    labels = sorted(label for (label,) in distinct_labels.collect())
    if len(labels) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")

    count_features = partial(
        _count_features, labels=labels, alphabet=unicode_alphabet()
    )
    totals = (
        labelled.mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, sums = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros((len(labels), _NGRAM_BUCKETS + NUM_SCRIPTS))
    counts.flat[flat_indices] = sums

    letter_counts = counts[:, _NGRAM_BUCKETS:].sum(axis=1)
    label_order = np.argsort(-letter_counts, kind="stable")[
        : np.count_nonzero(letter_counts)
    ]
    ngram_freqs, script_freqs = (
        c / c.sum(1, keepdims=True)
        for c in np.hsplit(counts[label_order], [_NGRAM_BUCKETS])
    )
    # Smooth with a shared background distribution, so an unseen n-gram scores the same in
    # high-resource and low-resource languages.
    background = (ngram_freqs.sum(axis=0) + 1 / _NGRAM_BUCKETS) / (len(label_order) + 1)
    log_probs = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING * background).astype(
        np.float32
    )
    return LanguageModel(
        tuple(labels[i] for i in label_order),
        log_probs,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and ``spans`` for the full text.

    Each span has a ``lang`` and zero-based character offsets ``start`` and ``end`` (exclusive).
    ``lang_pred`` is the language whose spans cover the largest fraction of letters, and ``score``
    is that fraction times the probability of the language given those words. Ties go to the more
    frequent language.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Words in a script that no language uses score equally for all languages.
    Every row is labelled, regardless of nulls or duplicates in other columns. Existing columns with
    the three output names are overwritten, and empty input gives empty output.
    """
    alphabet = unicode_alphabet()
    batch_bytes = min(_BATCH_BYTES, _BATCH_CELLS // max(1, len(model.languages)))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_batch_slices(texts, batch_bytes):
                yield _predict_languages(
                    split_words(texts[batch_slice], alphabet), model, switch_penalty
                )

    undetermined = struct(lit(UNDETERMINED_LANGUAGE), lit(0), array()).cast(
        f"struct<{_RESULT_SCHEMA}>"
    )
    result = identify(sanitize_text(text_column)) if model.languages else undetermined
    result_column = unique_name("found")
    output_columns = {
        name: col(result_column)[name] for name in ("lang_pred", "score", "spans")
    }
    return (
        docs.withColumn(result_column, result)
        .withColumns(output_columns)
        .drop(result_column)
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's label on the highest-scoring path through its text.

    ``scores`` has one row per word, and ``lengths`` holds each text's word count. Words are packed
    by position, longest text first, so that one vectorized step advances every text that has a
    word at that position.
    """
    positions = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(length_ranks, lengths)
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, stop in zip(step_offsets, step_offsets[1:]):
        step_scores = path_scores[start:stop]
        step_scores += np.maximum(prev_scores[: len(step_scores)], -switch_penalty)
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = step_scores

    # Backtrack: use the next word's label unless switching from the best label scores higher.
    labels = path_scores.argmax(axis=1)
    rows = np.arange(len(scores))
    for start, next_start, next_stop in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        next_labels = labels[next_start:next_stop]
        active = slice(start, start + next_stop - next_start)
        np.copyto(
            labels[active],
            next_labels,
            where=path_scores[rows[active], next_labels] >= -switch_penalty,
        )
    return labels[packed_indices]


def _count_features(
    batches: Iterator[pa.RecordBatch], labels: list[str], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram and per-script letter counts as a sparse label-feature matrix."""
    counts = np.zeros((len(labels), _NGRAM_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        for label in batch["label"].unique():
            ngram_counts, letter_counts = np.split(
                counts[labels.index(label.as_py())], [_NGRAM_BUCKETS]
            )
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for batch_slice in iter_text_batch_slices(texts, _BATCH_BYTES):
                words = split_words(texts[batch_slice], alphabet)
                word_counts = np.bincount(words.numbers)
                scripts = words.distinct_scripts[words.numbers]
                letter_counts += np.bincount(scripts, words.lengths, NUM_SCRIPTS)
                for word_ids, ngram_ids in hash_ngrams(words.distinct):
                    ngram_counts += np.bincount(
                        ngram_ids, word_counts[word_ids], _NGRAM_BUCKETS
                    )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": flat_indices, "count": counts.flat[flat_indices].astype(np.int64)}
    )


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return each distinct word's log likelihood per language, relative to the best candidate."""
    scores = np.zeros((len(model.languages), len(words.distinct)))
    for word_ids, ngram_ids in hash_ngrams(words.distinct):
        for word_scores, ngram_scores in zip(scores, model.ngram_scores):
            word_scores += (
                np.bincount(word_ids, ngram_scores[ngram_ids], len(word_scores))
                / NGRAM_ORDERS
            )
    is_candidate = model.uses_script[:, words.distinct_scripts]
    relative_scores = scores - scores.max(axis=0, where=is_candidate, initial=-np.inf)
    masked_scores = np.where(
        is_candidate, np.maximum(relative_scores, -_MAX_WORD_EVIDENCE), -np.inf
    )
    return np.where(is_candidate.any(axis=0), masked_scores, 0).T.astype(
        np.float32, order="C"
    )


def _predict_languages(
    words: Words, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    scores = _score_words(words, model).take(words.numbers, axis=0)
    labels = viterbi(scores, words.per_text, switch_penalty)
    num_texts = len(words.per_text)
    num_languages = len(model.languages)
    text_ids = np.repeat(np.arange(num_texts), words.per_text)

    letter_counts = np.bincount(
        text_ids * num_languages + labels, words.lengths, num_texts * num_languages
    )
    letter_counts = letter_counts.reshape(num_texts, num_languages)
    predictions = letter_counts.argmax(axis=1)
    scores[labels != predictions[text_ids]] = 0
    logits = np.array(
        [np.bincount(text_ids, column, num_texts) for column in scores.T], float
    )
    posterior = np.exp(
        logits[predictions, np.arange(num_texts)] - np.logaddexp.reduce(logits)
    )
    coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

    language_codes = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    fields = [
        language_codes.take(np.where(words.per_text > 0, predictions, num_languages)),
        coverage * posterior,
        _build_language_spans(words, labels, language_codes),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])


def _build_language_spans(
    words: Words, labels: np.ndarray, language_codes: pa.Array
) -> pa.ListArray:
    text_offsets = lengths_to_offsets(words.per_text)
    span_offsets = np.union1d(text_offsets, np.flatnonzero(np.diff(labels)) + 1)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    ends = words.starts[last_words] + words.lengths[last_words]
    fields = [words.starts[first_words], ends, language_codes.take(labels[first_words])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(span_offsets, text_offsets), spans)
