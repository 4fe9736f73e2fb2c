"""Classify text quality by comparing compressed sizes under two dictionaries.

One Zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
one passage at a time, because in a long frame the text's own history would soon displace the
dictionary. The size difference, normalised by text length, is converted to a probability by Platt
scaling on examples held out from dictionary training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import as_list, sigmoid
from tallyrail.llm.sampling import sample_excerpt, labelled_sample
from tallyrail.llm.tables import with_struct_fields
from tallyrail.llm.workers import apply_to_texts

SAMPLE_SIZE = 6_000
EXCERPT_CHARS = 2_048
PASSAGE_BYTES = 512
DICTIONARY_BYTES = 110_000
_COMPRESSION_LEVEL = 3
_MIN_TRAINING_TEXTS = 8
_MIN_TRAINED_BYTES = 1_024


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the coefficients that map compression savings to a logit."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        savings = _compute_compression_savings(
            as_list(texts.cast(pa.large_binary())), self.good, self.bad
        )
        return sigmoid(self.slope * savings + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Fit on one excerpt from each of up to ``sample_size`` documents labelled 1 (good) or 0.

    Half of each class trains its dictionary and the other half is used for calibration. Null ids,
    texts and labels are ignored, and excerpts are deduplicated. With no examples every score is
    0.5; with only one class every text gets the same score.
    """
    sample = labelled_sample(docs, labels, column, sample_size)
    text = sample_excerpt(F.col("text"), EXCERPT_CHARS).cast("binary")
    rows = sorted(
        set(sample.select("label", F.xxhash64(text), text, "weight").collect())
    )
    excerpts = np.array([row[2] for row in rows], object)
    is_good = np.array([row.label for row in rows], bool)
    weights = np.array([row.weight for row in rows])

    good_dict, bad_dict = _train_dictionaries(excerpts[::2], is_good[::2])
    coefs = _calibrate(
        _compute_compression_savings(excerpts[1::2], good_dict, bad_dict),
        is_good[1::2],
        weights[1::2],
    )
    return QualityModel(good_dict, bad_dict, *coefs)


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add or overwrite column ``name`` with the probability that the full ``text`` is good.

    Scores depend only on the text, so duplicate rows get the same score. Null and empty texts are
    scored as having zero compression savings.
    """
    score = apply_to_texts(
        lambda texts: pa.array(model.scores(texts)), "double", F.col("text")
    )
    return with_struct_fields(docs, F.struct(score.alias(name)), name)


def _train_dictionaries(excerpts: np.ndarray, is_good: np.ndarray) -> list[bytes]:
    """Train the good and bad dictionaries at the same size, so size does not bias the scores."""
    by_class = (excerpts[is_good].tolist(), excerpts[~is_good].tolist())
    size = min(DICTIONARY_BYTES, *(sum(map(len, texts)) for texts in by_class))
    if size < _MIN_TRAINED_BYTES or min(map(len, by_class)) < _MIN_TRAINING_TEXTS:
        # Not enough training data, so use the raw examples as dictionaries.
        return [b"".join(texts)[:size] for texts in by_class]
    settings = {
        "k": min(1_024, size // 32),
        "d": 8,
        "level": _COMPRESSION_LEVEL,
        "split_point": 1.0,
    }
    return [
        zstandard.train_dictionary(size, texts, **settings).as_bytes()
        for texts in by_class
    ]


def _compute_compression_savings(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return the bytes saved per input byte by using the good dictionary instead of the bad one."""
    lengths = np.array([max(len(text), 1) for text in texts])
    return (
        _compute_compressed_sizes(texts, bad_dict)
        - _compute_compressed_sizes(texts, good_dict)
    ) / lengths


def _compute_compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress

    def get_compressed_size(text: bytes) -> int:
        starts = range(0, len(text), PASSAGE_BYTES)
        return sum(
            len(compress(text[start : start + PASSAGE_BYTES])) for start in starts
        )

    return np.fromiter(map(get_compressed_size, texts), np.int64, len(texts))


def _calibrate(
    savings: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the Platt slope and intercept. Label smoothing keeps both finite on separable data."""
    if not len(savings):
        return [0.0, 0.0]
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features, coefs = np.stack([savings, np.ones(len(savings))], axis=1), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        scores = sigmoid(features @ coefs)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (scores - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return coefs.tolist()
