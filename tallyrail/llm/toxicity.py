"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on binary features: whether a text contains a word or stem, and
whether it contains it more than once. Terms with a higher log-count ratio are regularized less
(Wang and Manning, ACL 2012). Weights are non-negative, so adding benign text can't lower a score.

Toxic text often mentions the group it targets, so a naive model learns to flag the identity term
itself. Training therefore swaps the identity terms in each labelled sentence and penalizes the
squared logit difference, which shifts weight onto the terms that are actually toxic.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import (
    as_list,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sigmoid,
)
from tallyrail.llm.sampling import labelled_sample
from tallyrail.llm.tables import with_struct_fields
from tallyrail.llm.words import WordBatch
from tallyrail.llm.workers import apply_to_texts, map_batches, text_chunks
from tallyrail.sources.workspace import materialize

SAMPLE_SIZE = 20_000
VOCABULARY_SIZE = 2_000
PAIRING_STRENGTH = 1.0
TOXICITY_THRESHOLD = 0.5

# Each entry lists identity terms that are interchangeable in a sentence. Its last word is not an
# identity term and anchors the others to a neutral score.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight heterosexual homosexual nonbinary tall",
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist local",
    "black white asian african european hispanic arab indian chinese mexican american nearby",
    "muslims christians jews hindus buddhists sikhs catholics atheists neighbours",
    "women men girls boys immigrants refugees foreigners people",
    "woman man girl boy immigrant refugee foreigner person",
    "deaf blind disabled autistic elderly young busy",
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SWAPS_PER_SENTENCE = 3
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.8
_MIN_FREQUENCY_RATIO = 2
_REGULARIZATION_STRENGTH = 4.0
_NUM_ITERATIONS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. In ``terms``, ``*`` marks a stem and ``+`` means two or more occurrences."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        _, text_indices, term_ids = _extract_term_occurrences(texts, self.terms)
        return sigmoid(
            self.bias + np.bincount(text_indices, self.weights[term_ids], len(texts))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    sample_size: int = SAMPLE_SIZE,
    vocabulary_size: int = VOCABULARY_SIZE,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing_strength: float = PAIRING_STRENGTH,
) -> ToxicityModel:
    """Train on the full text of at most ``sample_size`` documents labelled 1 (toxic) or 0.

    Spark counts the terms and selects the ``vocabulary_size`` most discriminative; examples are
    collected to the driver as term ids, not text. Null ids, texts and labels are ignored, and
    duplicate texts count once. Without toxic examples, every text scores below 0.5.
    """
    sample = labelled_sample(docs, labels, column, sample_size)
    examples = materialize(
        sample.withColumn("text", F.make_valid_utf8("text")).distinct()
    )
    identity_groups = [entry.lower().split() for entry in identity_terms]
    terms = _select_discriminative_terms(examples, vocabulary_size)

    def encode_examples(batches):
        for chunk in text_chunks(batches):
            term_lists = _encode_term_lists(chunk["text"], terms)
            yield chunk.select(["label", "weight"]).append_column("terms", term_lists)

    encoded = map_batches(
        examples, encode_examples, "label int, weight double, terms array<int>"
    )
    changes = _count_counterfactual_changes(
        examples, terms, identity_groups, sample_size
    )
    weights, bias = _fit(encoded.toArrow(), changes, len(terms), pairing_strength)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[index] for index in nonzero), weights[nonzero], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that each full ``text`` is toxic.

    Scores depend only on the text, so duplicate rows get the same score. Null and empty texts get
    the model's minimum score.
    """
    return with_struct_fields(docs, F.struct(_score(model).alias(name)), name)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, without adding a score column."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    text = F.make_valid_utf8("text")
    return apply_to_texts(lambda texts: pa.array(model.scores(texts)), "double", text)


def _extract_term_occurrences(
    texts: pa.Array, vocabulary: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (all terms by default) and the distinct (text index, term id) pairs."""
    tokens = WordBatch(texts)
    distinct_tokens, token_ids = tokens.encoded
    extracted_terms, source_token_ids = _extract_words_and_stems(
        distinct_tokens.cast(pa.string())
    )
    vocab_array = None if vocabulary is None else pa.array(vocabulary, pa.string())
    base_terms = (
        extracted_terms if vocab_array is None else pc.ascii_rtrim(vocab_array, "+")
    ).unique()
    term_ids = _lookup_indices(extracted_terms, base_terms)
    source_token_ids = source_token_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(source_token_ids, kind="stable")]

    terms_per_token = np.bincount(source_token_ids, minlength=len(distinct_tokens))
    match_positions = np.flatnonzero(terms_per_token[token_ids])
    counts = terms_per_token[token_ids[match_positions]]
    matched_ids = term_ids[
        concat_ranges(
            lengths_to_offsets(terms_per_token)[token_ids[match_positions]], counts
        )
    ]
    text_indices = np.repeat(
        np.searchsorted(tokens.offsets, match_positions, side="right") - 1, counts
    )
    pairs = np.sort((text_indices << 32) | matched_ids)
    run_starts, run_lengths = find_runs(pairs)
    pairs = np.sort(
        np.append(
            pairs[run_starts], pairs[run_starts[run_lengths > 1]] + len(base_terms)
        )
    )

    terms = pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, "+", "")]
    )
    text_indices = pairs >> 32
    term_ids = pairs & 0xFFFFFFFF
    if vocab_array is None:
        return terms, text_indices, term_ids
    term_ids = _lookup_indices(terms, vocab_array)[term_ids]
    return vocab_array, text_indices[term_ids >= 0], term_ids[term_ids >= 0]


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _extract_words_and_stems(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase words and stems in ``tokens``, each with its source token index."""
    lowered = pc.utf8_lower(tokens)
    is_alnum = pc.utf8_is_alnum(lowered).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(lowered.filter(~is_alnum), r"[^\pL\pM\pN]+")
    words = pa.concat_arrays([lowered.filter(is_alnum), parts.flatten()])
    part_token_ids = np.flatnonzero(~is_alnum)[pc.list_parent_indices(parts).to_numpy()]
    word_token_ids = np.concatenate([np.flatnonzero(is_alnum), part_token_ids])
    lengths = pc.utf8_length(words).to_numpy()

    terms = [words.filter(lengths > 0)]
    source_token_ids = [word_token_ids[lengths > 0]]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths >= stem_length), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        source_token_ids.append(word_token_ids[lengths >= stem_length])
    return pa.concat_arrays(terms), np.concatenate(source_token_ids)


def _encode_term_lists(texts: pa.Array, vocabulary: Sequence[str]) -> pa.Array:
    _, text_indices, term_ids = _extract_term_occurrences(texts, vocabulary)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32))


def _select_discriminative_terms(examples: DataFrame, limit: int) -> list[str]:
    """Select terms that are much more frequent in toxic examples, ranked by G statistic.

    A minimum frequency ratio is also required: in a large sample, every common word would pass the
    G-test if toxic texts are longer than clean ones.
    """

    def count_terms(batches):
        for chunk in text_chunks(batches):
            terms, text_indices, term_ids = _extract_term_occurrences(chunk["text"])
            is_toxic = chunk["label"].to_numpy()[text_indices] == 1
            toxic_counts = np.bincount(term_ids[is_toxic], minlength=len(terms))
            clean_counts = np.bincount(term_ids[~is_toxic], minlength=len(terms))
            counts = pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )
            yield counts.filter(toxic_counts + clean_counts > 0)

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(F.when(n > 0, n * F.log(n / (a + b))).otherwise(0.0) for n in (a, b))

    totals = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    total_toxic, total_clean = map(F.lit, totals)
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_count, clean_count)
        + log_likelihood(total_toxic - toxic_count, total_clean - clean_count)
        - log_likelihood(total_toxic, total_clean)
    )
    ranked_terms = (
        map_batches(examples, count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            toxic_count * total_clean > _MIN_FREQUENCY_RATIO * clean_count * total_toxic
        )
        .filter(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked_terms.take(limit)]


def _count_counterfactual_changes(
    examples: DataFrame,
    terms: Sequence[str],
    identity_groups: Sequence[list[str]],
    limit: int,
) -> pa.Table:
    """Return the ``limit`` most frequent term changes caused by identity swaps, with counts."""
    identity_pattern = "|".join(
        re.escape(term) for group in identity_groups for term in group
    )

    def iter_identity_texts(batches):
        for chunk in text_chunks(batches):
            texts = chunk["text"]
            yield from as_list(
                texts.filter(pc.match_substring_regex(texts, f"(?i){identity_pattern}"))
            )

    def count_changes(batches):
        pairs = _generate_counterfactual_pairs(
            iter_identity_texts(batches), identity_groups
        )
        while pair_batch := list(islice(pairs, 5_000)):
            sides = zip(*pair_batch, strict=True)
            before, after = (
                map(set, _encode_term_lists(pa.array(s), terms).to_pylist())
                for s in sides
            )
            counts = Counter(
                (tuple(sorted(old - new)), tuple(sorted(new - old)))
                for old, new in zip(before, after, strict=True)
            )
            removed, added = (
                pa.array(s, pa.list_(pa.int32())) for s in zip(*counts, strict=True)
            )
            yield pa.record_batch(
                {"lost": removed, "gained": added, "pairs": list(counts.values())}
            )

    changes = map_batches(
        examples, count_changes, "lost array<int>, gained array<int>, pairs long"
    )
    change_counts = changes.groupBy("lost", "gained").agg(F.sum("pairs").alias("pairs"))
    return (
        change_counts.orderBy(F.desc("pairs"), "lost", "gained").limit(limit).toArrow()
    )


def _generate_counterfactual_pairs(
    texts: Iterator[str], identity_groups: Sequence[list[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) sentence pairs by swapping identity terms."""
    substitutes = {
        term: [t for t in group if t != term] or group
        for group in identity_groups
        for term in group
    }
    for text in texts:
        for sentence in re.split(r"[.!?\n]", text.lower()):
            words = re.findall(r"[^\W_]+", sentence)
            if substitutes.keys().isdisjoint(words):
                continue
            sentence_hash = zlib.crc32(sentence.encode())
            for i in range(sentence_hash, sentence_hash + _SWAPS_PER_SENTENCE):
                choices = (substitutes.get(word, [word]) for word in words)
                yield " ".join(words), " ".join(
                    options[i % len(options)] for options in choices
                )


def _build_inverted_index(
    term_lists: pa.ChunkedArray, num_terms: int
) -> list[np.ndarray]:
    term_lists = term_lists.combine_chunks()
    term_ids = term_lists.flatten().to_numpy()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    return np.split(
        rows[np.argsort(term_ids)],
        np.cumsum(np.bincount(term_ids, minlength=num_terms)),
    )


def _log_count_ratio(labels: np.ndarray, term_rows: np.ndarray) -> float:
    """Return the smoothed log odds ratio of a term's examples to all examples, floored at 0.01."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    toxic_count = labels[term_rows].sum()
    odds = (toxic_count + prior) / (len(term_rows) - toxic_count + 1 - prior)
    return max(np.log(odds * (1 - prior) / prior), 0.01)


def _fit(
    examples: pa.Table, changes: pa.Table, num_terms: int, pairing_strength: float
) -> tuple[np.ndarray, float]:
    """Minimize log loss plus the L2 and logit pairing penalties by coordinate descent."""
    # Append a clean example with no terms so that the bias has a gradient even on empty input.
    labels = np.append(examples["label"].to_numpy(), 0)
    sample_weights = examples["weight"].to_numpy()
    sample_weights = np.append(sample_weights / sample_weights.min(initial=np.inf), 1)
    rows_by_term = _build_inverted_index(examples["terms"], num_terms)
    removals, additions = (
        _build_inverted_index(changes[side], num_terms) for side in ("lost", "gained")
    )
    pair_weights = 2 * pairing_strength * changes["pairs"].to_numpy()
    l2_penalties = [
        _REGULARIZATION_STRENGTH / _log_count_ratio(labels, rows) ** 2
        for rows in rows_by_term
    ]
    weights, bias = np.zeros(num_terms), 0.0
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(len(changes))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        scores = sigmoid(bias + logits[rows])
        return sample_weights[rows] @ (scores - labels[rows]), sample_weights[rows] @ (
            scores - scores**2
        )

    for _ in range(_NUM_ITERATIONS):
        for _ in range(3):
            gradient, hessian = compute_derivatives(slice(None))
            bias -= np.clip((gradient + 0.1 * bias) / (hessian + 0.1), -1, 1)
        for term_id in range(num_terms):
            gradient, hessian = compute_derivatives(rows_by_term[term_id])
            removed = removals[term_id]
            added = additions[term_id]
            gradient += (
                pair_weights[added] @ logit_diffs[added]
                - pair_weights[removed] @ logit_diffs[removed]
            )
            gradient += l2_penalties[term_id] * weights[term_id]
            hessian += (
                pair_weights[added].sum()
                + pair_weights[removed].sum()
                + l2_penalties[term_id]
            )
            step = max(-weights[term_id], -1, min(1, -gradient / hessian))
            weights[term_id] += step
            logits[rows_by_term[term_id]] += step
            logit_diffs[added] += step
            logit_diffs[removed] -= step
    # Floating-point sums depend on row order, so round to keep the model deterministic.
    return weights.round(6), round(float(bias), 6)
