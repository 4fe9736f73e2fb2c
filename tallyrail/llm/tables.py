"""Corpus table schemas, document join keys and column helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrail.operators.parsing import with_computed
from tallyrail.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of ``<table_name>.parquet``, cast to their declared types."""
    return spark.read.parquet(table_path(data_dir, table_name)).to(
        StructType.fromDDL(SCHEMAS[table_name])
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any columns with the same names.

    The struct is evaluated once, even if the caller later filters on one of the fields.
    """
    temp_name = unique_column_name(df, "result")
    columns = {field: F.col(temp_name)[field] for field in fields}
    return with_computed(df, temp_name, struct_col).withColumns(columns).drop(temp_name)
