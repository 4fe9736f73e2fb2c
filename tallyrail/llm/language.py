"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams of length 1 to 4
that two passages share, normalised so that a passage's self-similarity is 1. The Nyström
method restricts the regression to a few landmark passages, and a one-vs-rest regression is fitted
for each language.

The kernel is a dot product of presence vectors, so the landmarks and their coefficients reduce to
one weight matrix, and a batch of passages is scored by a single matrix product. A long text would
contain nearly every n-gram, so it is scored as the mean of its passages, weighted by letter count.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import as_list, lengths_to_offsets, parent_indices
from tallyrail.llm.sampling import balanced_sample, sample_excerpt
from tallyrail.llm.tables import with_struct_fields
from tallyrail.llm.workers import apply_to_texts

UNDETERMINED = "und"
SAMPLE_SIZE = 3_000
NUM_LANDMARKS = 256
PASSAGE_CHARS = 2_000
MAX_NGRAM_LENGTH = 4
# Low enough to accept a single word, or an even mix of two or three known languages.
MIN_CONFIDENCE = 0.3

_HASH_BITS = 15
_NUM_HASH_BUCKETS = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)
_PASSAGES_PER_BATCH = 16
_RIDGE_PENALTY = 0.01
# Truncate training passages to these lengths round-robin, so the model also learns short texts.
_TRAINING_CHARS = (PASSAGE_CHARS, 400, 100, 40)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a row per n-gram hash bucket and a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        passages_by_text = [_split_passages(text) for text in as_list(texts)]
        batches = _iter_feature_batches(
            [passage for passages in passages_by_text for passage in passages]
        )
        weighted_batches = [
            np.column_stack(
                [
                    letter_counts,
                    presence @ self.weights * (scale * letter_counts)[:, None],
                ]
            )
            for presence, scale, letter_counts in batches
        ]
        totals = np.add.reduceat(
            np.vstack(weighted_batches),
            lengths_to_offsets(list(map(len, passages_by_text)))[:-1],
        )
        letter_counts = totals[:, 0]
        outputs = totals[:, 1:]
        labels = np.full(len(passages_by_text), UNDETERMINED, object)
        scores = np.zeros(len(passages_by_text))
        if self.languages:
            has_letters = letter_counts > 0
            outputs = outputs[has_letters] / letter_counts[has_letters, None]
            probabilities = _softmax(self.sharpness * outputs)
            labels[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            # Regression outputs sum to 1 on in-distribution text and to much less on unseen scripts.
            scores[has_letters] = probabilities.max(axis=1) * outputs.sum(axis=1).clip(
                0, 1
            )
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()


def fit_language_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, num_landmarks: int = NUM_LANDMARKS
) -> LanguageModel:
    """Fit a classifier for ``lang`` on one passage from each of up to ``sample_size`` distinct texts.

    Rows with a null ``lang`` or a text without letters are ignored. With no training examples, the
    model predicts ``und`` for every text. Set ``num_landmarks`` to about twenty per language.
    """
    passage = sample_excerpt(F.col("text"), PASSAGE_CHARS).alias("passage")
    labelled = docs.select(passage, F.col("lang").alias("label"))
    sample = balanced_sample(labelled, "passage", sample_size).select(
        "label", F.xxhash64("passage"), F.make_valid_utf8("passage")
    )
    examples = [
        row for row in sorted(sample.collect()) if any(map(str.isalpha, row[2]))
    ]
    if not examples:
        return LanguageModel((), np.zeros((_NUM_HASH_BUCKETS, 0), np.float32), 1.0)
    languages, class_starts, class_ids = np.unique(
        [row.label for row in examples], return_index=True, return_inverse=True
    )
    index_in_class = np.arange(len(examples)) - class_starts[class_ids]
    lengths = np.take(_TRAINING_CHARS, index_in_class, mode="wrap")
    passages = [row[2][:length] for row, length in zip(examples, lengths, strict=True)]

    # Select landmarks round-robin so that each language gets the same number.
    landmark_indices = np.argsort(index_in_class, kind="stable")[:num_landmarks]
    basis = _to_unit_vectors([passages[index] for index in landmark_indices])
    batch_starts = range(0, len(passages), 128)
    kernel = np.vstack(
        [
            _to_unit_vectors(passages[start : start + 128]) @ basis.T
            for start in batch_starts
        ]
    )
    targets = np.eye(len(languages))[class_ids]
    coefficients = _fit_nystrom_ridge(kernel.astype(float), landmark_indices, targets)
    weights = basis.T @ coefficients.astype(np.float32)
    inverse_temperature = _fit_inverse_temperature(kernel @ coefficients, targets)
    return LanguageModel(tuple(languages.tolist()), weights, inverse_temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` for each full ``text``.

    Existing columns with these names are overwritten. A text that is null or has no letters gets
    ``und`` with score 0. Ties go to the language that sorts first, and duplicate rows get
    identical results.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_confidence``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    prediction = _predict_language(docs, model)
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_confidence)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "lang_pred string, score double"
    text = F.make_valid_utf8("text")
    return apply_to_texts(
        lambda texts: broadcast_model.value.predict(texts), result_type, text
    )


def _split_passages(text: str) -> list[str]:
    """Split a text into one or more passages of roughly equal length."""
    count = len(text) // (PASSAGE_CHARS + 1) + 1
    return [
        text[n * len(text) // count : (n + 1) * len(text) // count]
        for n in range(count)
    ]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _iter_feature_batches(passages: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of binary hashed n-gram features, L2 normalisation factors and letter counts."""
    for start in range(0, len(passages), _PASSAGES_PER_BATCH):
        batch = passages[start : start + _PASSAGES_PER_BATCH]
        padded = [f" {passage.lower()}{' ' * MAX_NGRAM_LENGTH}" for passage in batch]
        lengths = np.array(list(map(len, padded)))
        code_points = _build_letter_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        row_offsets = parent_indices(lengths) * _NUM_HASH_BUCKETS
        ends = np.cumsum(lengths)

        presence = np.zeros((len(batch), _NUM_HASH_BUCKETS), bool)
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            shifted = np.roll(code_points, -shift)
            shifted[ends[:, None] - np.arange(1, shift + 1)] = 0
            hashes = ((hashes ^ (hashes >> 15)) + shifted + 1) * _HASH_MULTIPLIER
            presence.ravel()[row_offsets + (hashes >> (32 - _HASH_BITS))] = True
        scale = (
            np.array([np.count_nonzero(row) for row in presence], np.float32) ** -0.5
        )
        yield presence.astype(np.float32), scale, np.add.reduceat(
            code_points > 0, ends - lengths
        )


def _to_unit_vectors(passages: Sequence[str]) -> np.ndarray:
    return np.vstack(
        [
            presence * scale[:, None]
            for presence, scale, _ in _iter_feature_batches(passages)
        ]
    )


def _fit_nystrom_ridge(
    kernel: np.ndarray, landmark_indices: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve for the landmark coefficients, given the kernel between all examples and the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_indices])
    above_tolerance = eigenvalues > 1e-5
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    normal_matrix = features.T @ features + _RIDGE_PENALTY * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)


def _fit_inverse_temperature(outputs: np.ndarray, targets: np.ndarray) -> float:
    """Find the softmax inverse temperature that minimises cross-entropy on the smoothed targets."""
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])

    def loss(inverse_temperature: float) -> float:
        return -(
            smoothed_targets * np.log(_softmax(inverse_temperature * outputs) + 1e-12)
        ).sum()

    return float(min(np.geomspace(1, 32, 21), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
