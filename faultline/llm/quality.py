"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. Each document is compressed with
both, and logistic calibration converts the good dictionary's savings per input byte into a
probability. Texts are compressed in short passages, because later in a long text the compressor
would match against the text itself instead of the dictionary.

Highly repetitive text shows no savings, because it compresses well with either dictionary, so the
overall compression ratio is also a feature. Because a few bytes can be saved by chance, scores for
short texts are shrunk towards a learned prior.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    octet_length,
    when,
    xxhash64,
)

from faultline.llm.tables import store, sanitize_text

BAD, GOOD = 0, 1
DEFAULT_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_PASSAGE_BYTES = 512
_MIN_DICTIONARY_BYTES = 1 << 10
# Fewer passages are not enough for the trainer, so the raw text is used as the dictionary.
_MIN_TRAINING_PASSAGES = 8
# Short examples are oversampled up to this many passages, so that long ones don't dominate.
_PASSAGES_PER_EXAMPLE = 32
# Text length at which the text's own features and the prior have equal weight.
_PRIOR_BYTES = 128
_FOLDS = 3
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and the calibration weights."""

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the full, untruncated text is good, or 0 if null or empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            features = _compute_compression_features(
                (text.as_py() for text in texts), self.dictionaries
            )
            return pa.array(_logistic(features @ self.weights))

        probability = quality(sanitize_text(text_column).cast("binary"))
        return when(octet_length(text_column) > 0, probability).otherwise(0.0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    max_example_bytes: int = 16 << 20,
    dictionary_bytes: int = 110 << 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents that ``labels`` marks as 0 (bad) or 1 (good).

    Up to ``max_examples`` full texts and ``max_example_bytes`` per class are sampled by hash and
    fitted on the driver. Texts larger than a sixteenth of that byte budget are skipped. Calibration
    uses out-of-fold features and weights the classes to match the full label distribution.

    Null ids, other label values, ids with conflicting labels and empty texts are ignored, and texts
    are deduplicated. If either class has no examples, the model predicts the smoothed fraction of
    good labels, which is 0.5 if there are no labels.
    """
    texts = docs.select(id_column, sanitize_text(text_column).cast("binary")).toDF(
        "id", "text"
    )
    valid_labels = store(
        labels.select(id_column, col(label_column).cast("double"))
        .toDF("id", "label")
        .filter(col("label").isin(BAD, GOOD))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("id").distinct(), "id")
        .drop("highest")
    )
    class_counts = Counter(dict(valid_labels.groupBy("label").count().collect()))
    examples = _sample_examples(
        texts, valid_labels, class_counts, max_examples, max_example_bytes
    )
    if not all(examples):
        log_odds = np.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1))
        return QualityModel((b"", b""), (log_odds, log_odds, 0.0, 0.0))
    weights = _calibrate(
        _compute_out_of_fold_features(examples, dictionary_bytes), class_counts
    )
    return QualityModel(_build_dictionaries(examples, dictionary_bytes), weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    Every row is scored, regardless of nulls or duplicates in other columns. Null and empty texts
    score 0. Existing columns with either name are overwritten, and empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with all columns unchanged."""
    return docs.filter(model.score(text_column) >= threshold)


def _sample_examples(
    texts: DataFrame,
    valid_labels: DataFrame,
    class_counts: Counter,
    max_rows: int,
    max_bytes: int,
) -> list[list[bytes]]:
    """Sample texts from each class, in an order that doesn't depend on the partitioning."""

    def sample_ids(label: int) -> DataFrame:
        # The filter downsamples a large class before the sort; the limit bounds the broadcast size.
        is_candidate = F.abs(xxhash64("id") % (class_counts[label] + 1)) <= 2 * max_rows
        class_ids = valid_labels.filter((col("label") == label) & is_candidate)
        return class_ids.orderBy(xxhash64("id")).limit(max_rows)

    candidates = texts.join(
        broadcast(sample_ids(BAD).union(sample_ids(GOOD))), "id"
    ).select(
        "label", xxhash64("text").alias("lot"), length("text").alias("size"), "text"
    )
    candidates = store(candidates).filter(col("size").between(1, max_bytes // 16))
    within_budget = (
        candidates.drop("text")
        .distinct()
        .orderBy("lot", "label")
        .limit(2 * max_rows)
        .withColumn(
            "used", F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
        )
        .filter(col("used") <= max_bytes)
    )
    sample = candidates.join(
        broadcast(within_budget), ["lot", "label"], "semi"
    ).distinct()
    rows = sorted(sample.collect())
    return [
        [bytes(row.text) for row in rows if row.label == label] for label in (BAD, GOOD)
    ]


def _split_passages(text: bytes) -> Iterator[bytes]:
    """Split the full text into passages of nearly equal length."""
    num_passages = -(-len(text) // _PASSAGE_BYTES)
    offsets = (len(text) * i // max(1, num_passages) for i in range(num_passages + 1))
    return (text[start:stop] for start, stop in pairwise(offsets))


def _build_dictionaries(
    examples: Sequence[Sequence[bytes]], max_bytes: int
) -> tuple[bytes, ...]:
    """Build one dictionary per class, equally sized so that size alone doesn't bias the score."""
    # Lines found in both classes are boilerplate and would favour any dictionary containing them.
    boilerplate = set.intersection(
        *({*b"\n".join(texts).split(b"\n")} for texts in examples)
    )

    def prepare_passages(text: bytes) -> list[bytes]:
        cleaned = list(
            _split_passages(
                b"\n".join(
                    line for line in text.split(b"\n") if line not in boilerplate
                )
            )
        )
        return cleaned * max(1, _PASSAGES_PER_EXAMPLE // max(1, len(cleaned)))

    # The trainer selects from one contiguous range of its input at a time, so shuffle by hash.
    class_passages = [
        sorted(chain(*map(prepare_passages, texts)), key=zlib.crc32)
        for texts in examples
    ]
    # Budget about one passage per example of the smaller class, so only typical content is kept.
    byte_budget = (
        min(sum(map(len, passages)) for passages in class_passages)
        // _PASSAGES_PER_EXAMPLE
    )
    size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, byte_budget))
    return tuple(_build_dictionary(passages, size) for passages in class_passages)


def _build_dictionary(passages: list[bytes], size: int) -> bytes:
    distinct_passages = dict.fromkeys(passages)
    raw_text = b"".join(distinct_passages)[:size]
    if len(distinct_passages) < _MIN_TRAINING_PASSAGES or len(raw_text) < size:
        return raw_text
    trained = zstandard.train_dictionary(
        size, passages, k=200, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
    )
    # On small inputs, the trainer may return only a tenth of the requested size. Pad with raw text.
    return (trained.as_bytes() + raw_text)[:size]


def _compute_compression_features(
    texts: Iterable[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return four features per text, each divided by the text length plus ``_PRIOR_BYTES``.

    The features are the prior size, the text length, the bytes that the good dictionary saves over
    the bad one, and the minimum of the raw and compressed sizes.
    """
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]

    def compute_sizes(text: bytes) -> list[int]:
        compressed_sizes = (
            sum(map(len, map(c.compress, _split_passages(text)))) for c in compressors
        )
        return [len(text), *compressed_sizes]

    raw_sizes, bad_sizes, good_sizes = (
        np.array(list(map(compute_sizes, texts)), float).reshape(-1, 3).T
    )
    prior = np.full_like(raw_sizes, _PRIOR_BYTES)
    min_sizes = np.minimum.reduce([raw_sizes, bad_sizes, good_sizes])
    return (
        np.stack([prior, raw_sizes, bad_sizes - good_sizes, min_sizes], 1)
        / (prior + raw_sizes)[:, None]
    )


def _compute_out_of_fold_features(
    examples: Sequence[list[bytes]], dictionary_bytes: int
) -> list[np.ndarray]:
    """Compute features for each class's examples using dictionaries trained on the other folds."""
    class_features = [[], []]
    for fold in range(_FOLDS):
        train_examples = [
            [t for i, t in enumerate(texts) if i % _FOLDS != fold] for texts in examples
        ]
        dictionaries = _build_dictionaries(train_examples, dictionary_bytes)
        for label in (BAD, GOOD):
            class_features[label].append(
                _compute_compression_features(
                    examples[label][fold::_FOLDS], dictionaries
                )
            )
    return [np.concatenate(fold_features) for fold_features in class_features]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    class_features: Sequence[np.ndarray], class_counts: Counter
) -> tuple[float, ...]:
    """Fit Platt scaling: logistic regression on smoothed targets, using damped Newton steps."""
    sample_counts = np.array([len(rows) for rows in class_features])
    class_priors = (
        np.array([class_counts[BAD], class_counts[GOOD]]) / class_counts.total()
    )
    sample_weights = np.repeat(
        class_priors * sample_counts.sum() / sample_counts, sample_counts
    )
    targets = np.repeat(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)], sample_counts
    )
    # An empty example anchors the prior at the fraction of good labels if there are no short texts.
    features = np.concatenate(
        [*class_features, _compute_compression_features([b""], (b"", b""))]
    )
    sample_weights = np.append(sample_weights, 1)
    targets = np.append(targets, class_priors[GOOD])
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        weights -= (
            np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient)
            / 2
        )
    return tuple(weights.tolist())
