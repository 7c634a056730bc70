"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) over document statistics.

Each class is a Gaussian with its own covariance, which suits the task: good prose has low variance in these
statistics, while low-quality text deviates in many directions. Fitting needs only sums, so it uses every labelled row.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import map_texts, bounds_to_row_indices, row_sums
from reelsift.llm.corpus import prefilter_by_ids
from reelsift.llm.words import (
    WHITE_SPACE,
    build_byte_mask,
    classify_bytes,
    hash_ngrams,
    split_on_spaces,
)
from reelsift.operators.arrays import from_matrix, to_values

# Each statistic and its typical value in ordinary prose. The first is bytes per word, the next four are fractions of
# those bytes, and the rest are fractions of the word count.
STATISTICS = {
    "word_length": 5.5,
    "capitals": 0.02,
    "digits": 0.01,
    "punctuation": 0.03,
    "symbols": 0.005,
    "short_words": 0.35,
    "stuttered_words": 0.01,
    "commonest_word": 0.06,
    "repeated_phrases": 0.03,
}
# Smooth each text's statistics by adding this many typical words, since short texts give noisy estimates.
PRIOR_WORDS = 20

# Byte classes: symbol (0, default), lowercase or non-ASCII, uppercase, digit, punctuation, whitespace.
_BYTE_CLASSES = np.select(
    [
        build_byte_mask(string.ascii_lowercase, beyond_ascii=True),
        build_byte_mask(string.ascii_uppercase),
        build_byte_mask(string.digits),
        build_byte_mask(".,;:?'\"()-"),
        build_byte_mask(WHITE_SPACE),
    ],
    range(1, 6),
).astype(np.uint8)


def _count_values_per_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and count of each distinct (row, value) pair. Values must be below 2**40."""
    keys, counts = np.unique(row_indices << 40 | values, return_counts=True)
    return keys >> 40, counts


def compute_text_statistics(texts: pa.LargeStringArray) -> np.ndarray:
    """Compute ``STATISTICS`` per full text, made roughly normal: log of word length, arcsine root of fractions."""
    words = split_on_spaces(texts)
    n_texts = len(texts)
    class_counts = np.bincount(
        bounds_to_row_indices(words.text_bounds) * 6
        + classify_bytes(_BYTE_CLASSES, words.data),
        minlength=6 * n_texts,
    )
    symbols, lowercase, uppercase, digits, punctuation, _ = class_counts.reshape(
        n_texts, 6
    ).T
    non_whitespace = symbols + lowercase + uppercase + digits + punctuation
    n_words = np.diff(words.bounds)

    row_indices = bounds_to_row_indices(words.bounds)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(row_indices, prepend=-1) == 0
    )
    max_word_counts = np.ones(n_texts, np.int64)
    np.maximum.at(max_word_counts, *_count_values_per_row(row_indices, words.codes))
    trigram_hashes, positions = hash_ngrams(
        words.codes.astype(np.uint64), words.bounds, 3
    )
    trigram_rows, trigram_counts = _count_values_per_row(
        row_indices[positions], trigram_hashes.view(np.int64) & (1 << 40) - 1
    )

    n_short_words = row_sums(words.ends - words.starts <= 3, words.bounds)
    word_stats = (
        n_short_words,
        row_sums(repeats_previous, words.bounds),
        max_word_counts - 1,
        np.bincount(trigram_rows, trigram_counts - 1, n_texts),
    )
    numerators = np.column_stack(
        [non_whitespace, uppercase, digits, punctuation, symbols, *word_stats]
    )
    denominators = np.column_stack([n_words, *[non_whitespace] * 4, *[n_words] * 4])
    priors = PRIOR_WORDS * np.array([1, *[STATISTICS["word_length"]] * 4, *[1] * 4])
    ratios = (numerators + priors * list(STATISTICS.values())) / (denominators + priors)
    return np.column_stack([np.log(ratios[:, 0]), np.arcsin(np.sqrt(ratios[:, 1:]))])


class ClassGaussian(NamedTuple):
    """Gaussian for one class. ``whitener`` is the inverse Cholesky factor of the covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


class QualityModel(NamedTuple):
    """Class-conditional Gaussians for poor and good documents."""

    poor: ClassGaussian
    good: ClassGaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit the model from each class's sum of outer products of ``(1, *statistics)``."""
        counts = moments[:, 0, 0]
        dimensions = moments.shape[1] - 1
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                *(
                    ClassGaussian(np.zeros(dimensions), np.eye(dimensions), prior)
                    for prior in log_priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        variances = np.diag(np.maximum(np.diag(pooled_cov), 1e-3))
        covariances = (1 - shrinkage) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + shrinkage * variances
        return cls(
            *map(
                ClassGaussian,
                means,
                np.linalg.inv(np.linalg.cholesky(covariances)),
                log_priors,
            )
        )

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log odds that each row is good rather than poor."""
        return self.good.log_density(statistics) - self.poor.log_density(statistics)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on all documents whose ``labels.quality`` is 1 (good) or 0 (poor).

    ``pooling`` blends each class's covariance with the pooled covariance, and ``shrinkage`` with a diagonal one, which
    keeps it invertible even with very few rows. Other labels and null ids are ignored, a document with both labels
    counts as poor, and duplicate documents are each counted. If a class has no rows, the model gives every text the
    smoothed fraction of good labels, or 0.5 if there are no labels at all.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    features = map_texts(
        prefilter_by_ids(docs, labels),
        lambda texts: [from_matrix(compute_text_statistics(texts))],
        "statistics array<double>",
    )
    terms = ["1D", *(f"statistics[{i}]" for i in range(len(STATISTICS)))]
    rows, columns = np.triu_indices(len(terms))
    moment_aggs = (
        F.expr(f"sum({terms[row]} * {terms[column]})")
        for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, *sums in (
        features.join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(*moment_aggs)
        .collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the probability that its text is good.

    Null or blank text scores 0. Rows are scored independently, regardless of id and without a shuffle.
    """

    def score_batch(texts: pa.LargeStringArray) -> list:
        probability = np.exp(
            -np.logaddexp(0, -model.log_odds(compute_text_statistics(texts)))
        )
        return [
            probability
            * to_values(pc.match_substring_regex(texts, f"[^{WHITE_SPACE}]"))
        ]

    return map_texts(docs, score_batch, "score double", keep)
