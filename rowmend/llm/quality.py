"""Text quality classification using regularised quadratic discriminant analysis (QDA) of document statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and a scaled identity
matrix, as in Friedman (1989), "Regularized discriminant analysis". Shrinkage is tuned by cross-validation.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.names import column, unique_column_name
from rowmend.llm.arrays import (
    sizes_to_offsets,
    distinct_lists,
    list_sums,
    to_list_array,
    rolling_hashes,
)
from rowmend.llm.batches import apply_text_udf
from rowmend.llm.training import sigmoid
from rowmend.llm.words import Words, byte_class

POOLING_GRID = (0.0, 0.03, 0.1, 0.3, 0.6, 0.9)
SPHERING_GRID = (0.003, 0.03, 0.1, 0.3)
NUM_FOLDS = 4

# Non-ASCII bytes are treated as caseless letters.
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_PUNCTUATION = byte_class(rb"[.,;:'\"()-]")
_SYMBOL = byte_class(rb"[!#$%&*+/<=>?@\[\\\]^_`{|}~\x00-\x08\x0E-\x1F\x7F]")
_LINE_END = byte_class(rb"\n")
_SHORT_WORD_BYTES = 3

_PRIOR_WORDS = 20
"""Pseudocount of typical words used for smoothing, so that sampling noise cannot make a short text an outlier."""

_ORDINARY_WORD_BYTES = 5


def document_statistics(words: Words) -> np.ndarray:
    """Return one feature row per text, using log sizes and arcsine square root ratios to stabilise variance."""
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices, positions = words.places()
    word_count = words.counts + _PRIOR_WORDS
    byte_count = list_sums(lengths, words.bounds) + _PRIOR_WORDS * _ORDINARY_WORD_BYTES

    def compute_byte_ratio(lookup_table: bytes, prior: float) -> np.ndarray:
        match_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(lookup_table), bool)
        )
        counts = np.diff(np.searchsorted(match_offsets, words.text_bounds))
        return (counts + prior * _PRIOR_WORDS * _ORDINARY_WORD_BYTES) / byte_count

    def compute_word_ratio(counts: np.ndarray, prior: float) -> np.ndarray:
        return (counts + prior * _PRIOR_WORDS) / word_count

    def count_duplicate_ngrams(length: int) -> np.ndarray:
        in_bounds = positions + length <= words.counts[text_indices]
        offsets = sizes_to_offsets(in_bounds)[words.bounds]
        return np.diff(
            offsets
            - distinct_lists(
                rolling_hashes(hashes, length)[np.flatnonzero(in_bounds)], offsets
            )[1]
        )

    ratios = [
        compute_byte_ratio(_CAPITAL, prior=0.02),
        compute_byte_ratio(_DIGIT, prior=0),
        compute_byte_ratio(_PUNCTUATION, prior=0.03),
        compute_byte_ratio(_SYMBOL, prior=0),
        compute_byte_ratio(_LINE_END, prior=0.005),
        compute_word_ratio(
            list_sums(lengths <= _SHORT_WORD_BYTES, words.bounds), prior=0.35
        ),
        compute_word_ratio(
            list_sums((hashes == np.roll(hashes, 1)) & (positions > 0), words.bounds),
            prior=0,
        ),
        compute_word_ratio(count_duplicate_ngrams(1), prior=0.1),
        compute_word_ratio(count_duplicate_ngrams(3), prior=0),
    ]
    sizes = [word_count, byte_count / word_count]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(np.minimum(ratios, 1)))])


@dataclass(frozen=True)
class _Gaussian:
    """Class-conditional Gaussian.

    Stores the inverse Cholesky factor of the covariance. ``offset`` is the log prior minus half the log determinant.
    """

    mean: np.ndarray
    inverse_factor: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        squared_mahalanobis = (
            np.einsum("ij,nj->ni", self.inverse_factor, samples - self.mean) ** 2
        ).sum(axis=1)
        return self.offset - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    scale: np.ndarray
    junk: _Gaussian
    good: _Gaussian

    @classmethod
    def of(
        cls, features: np.ndarray, is_good: np.ndarray, pooling: float, sphering: float
    ) -> "QualityModel":
        """Fit the model. An empty class reuses the other's distribution, so only the smoothed priors affect the score."""
        num_features = features.shape[1]
        all_samples = features if len(features) else np.zeros((1, num_features))
        scale = np.maximum(all_samples.std(axis=0), 0.01)
        class_samples = [features[~is_good], features[is_good]]
        priors = [(len(samples) + 1) / (len(features) + 2) for samples in class_samples]
        class_samples = [
            (samples if len(samples) else all_samples) / scale
            for samples in class_samples
        ]
        # Add one pseudo-observation of unit variance so that identical samples do not give a singular covariance.
        covariances = [
            np.cov(samples.T, bias=True) + np.eye(num_features) / len(samples)
            for samples in class_samples
        ]
        pooled = np.average(covariances, axis=0, weights=priors)
        gaussians = []
        for samples, covariance, prior in zip(class_samples, covariances, priors):
            covariance = (1 - pooling) * covariance + pooling * pooled
            covariance = (1 - sphering) * covariance + sphering * np.trace(
                covariance
            ) / num_features * np.eye(num_features)
            gaussians.append(_Gaussian.of(samples.mean(axis=0), covariance, prior))
        return cls(scale, *gaussians)

    def chance_of_good(self, features: np.ndarray) -> np.ndarray:
        scaled_features = features / self.scale
        return sigmoid(
            self.good.log_density(scaled_features)
            - self.junk.log_density(scaled_features)
        )

    def score(self, docs: DataFrame, output_col: str | None = None) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is high quality, in a struct ``output_col`` if set.

        Rows are scored independently. Texts that are null or contain no words score 0.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            words = Words(texts)
            return [
                self.chance_of_good(document_statistics(words)) * (words.counts > 0)
            ]

        return apply_text_udf(
            docs, "score double", lambda: score_batch, into=output_col
        )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving the input schema."""
    quality_col = unique_column_name(docs, "_verdict")
    return (
        model.score(docs, quality_col)
        .filter(column(quality_col, "score") >= min_score)
        .drop(quality_col)
    )


def fit_quality(labelled: DataFrame, max_rows: int = 50_000) -> QualityModel:
    """Fit a model on ``text`` and ``label`` (1 for high quality, 0 for low). Other and null labels are ignored.

    Executors compute the features, and a hash-based sample of at most ``max_rows`` distinct rows is collected.
    If either class has no examples, every text containing words scores the smoothed fraction of high-quality rows.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        batch_features = document_statistics(Words(texts))
        return [
            to_list_array(
                batch_features.ravel(),
                np.arange(len(batch_features) + 1) * batch_features.shape[1],
            )
        ]

    valid_df = labelled.select("text", "label").filter("label IN (0, 1)")
    features_df = (
        apply_text_udf(valid_df, "statistics array<double>", lambda: extract_features)
        .drop("text")
        .distinct()
    )
    sample = (
        features_df.orderBy(F.xxhash64("statistics", "label")).limit(max_rows).toArrow()
    )
    num_features = document_statistics(Words(pa.array([""]))).shape[1]
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    is_good = sample["label"].to_numpy() == 1
    param_grid = product(POOLING_GRID, SPHERING_GRID)
    shrinkage = min(
        param_grid, key=lambda params: _validation_error(features, is_good, *params)
    )
    return QualityModel.of(features, is_good, *shrinkage)


def _validation_error(
    features: np.ndarray, is_good: np.ndarray, pooling: float, sphering: float
) -> float:
    """Return the sum of squared errors on held-out rows across all cross-validation folds."""
    error = 0.0
    for fold in range(NUM_FOLDS):
        is_held_out = np.arange(len(features)) % NUM_FOLDS == fold
        model = QualityModel.of(
            features[~is_held_out], is_good[~is_held_out], pooling, sphering
        )
        error += (
            (model.chance_of_good(features[is_held_out]) - is_good[is_held_out]) ** 2
        ).sum()
    return error
