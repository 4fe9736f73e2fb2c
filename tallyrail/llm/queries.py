"""Queries that run the corpus operators on a data directory with production parameters.

Where a query can be expressed in SQL, ``sql/<query>.sql`` holds a DuckDB reference implementation,
and the tests compare the two results.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.llm.jaccard_join import Similarity, cluster_near_duplicates
from tallyrail.llm.language import fit_language_model, identify_language
from tallyrail.llm.packing import pack_documents
from tallyrail.llm.piece_sampling import PieceVocabulary, sample_pieces
from tallyrail.llm.quality import fit_quality_model, score_quality
from tallyrail.llm.sampling import is_held_out
from tallyrail.llm.substring_dedup import remove_repeated_passages
from tallyrail.llm.tables import read_corpus_table
from tallyrail.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tallyrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyrail.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallyrail.llm.vector_search import build_index, quantize, search
from tallyrail.sources.inputs import literal_rows

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def get_reference_sql(query: Callable) -> str:
    """Return the DuckDB reference SQL for a query."""
    file = resources.files(__package__).joinpath("sql", f"{query.__name__}.sql")
    return file.read_text(encoding="utf-8")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20, skip_own_id=True
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the retained words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(folds=3, fold=1)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5, fold=0)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(folds=5, fold=0)
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample one segmentation per document and flag whether it decodes to the original text."""
    vocabulary = PieceVocabulary(resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir))
    sampled = sample_pieces(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, seed
    )
    return sampled.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`URL_RULES` to each page. Pages that match no rule are allowed."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    encoder = TextEncoder(resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, encoder, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "rank",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, Similarity(n=4, percent=85))


QUERIES = (
    nearest_embeddings,
    deduplicated_passages,
    quality_scores,
    language_predictions,
    toxicity_scores,
    sampled_segmentations,
    url_verdicts,
    packed_pieces,
    near_duplicate_components,
)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
