"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. The classifiers
are trained on that directory's ``documents`` and ``labels`` tables. Every stage except the last
preserves its input columns, including extra ones, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.llm.jaccard_join import drop_near_duplicates
from tallyrail.llm.language import fit_language_model, filter_by_language
from tallyrail.llm.packing import pack_documents
from tallyrail.llm.queries import END_OF_DOCUMENT_ID, PACKING_VOCABULARY
from tallyrail.llm.substring_dedup import remove_repeated_passages
from tallyrail.llm.tables import read_corpus_table
from tallyrail.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tallyrail.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyrail.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus languages.

    Documents are dropped if their text is null, has no letters or is unlike the training data.
    The existing ``lang`` column is ignored and left unchanged.
    """
    return filter_by_language(
        docs, fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(training_docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Identical rows are deduplicated. Documents with no words never count as near duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped; those that had none are left unchanged.
    """
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text").cast("long"))
    filtered_df = deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(updated_doc.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. Null text is treated as empty."""
    return pack_documents(
        docs,
        TextEncoder(resolve_vocabulary_path(PACKING_VOCABULARY)),
        END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("language", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
