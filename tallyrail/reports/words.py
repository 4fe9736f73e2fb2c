"""Word frequencies of free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.text import split_on_whitespace, unicode_lower
from tallyrail.operators.partitioning import repartition_small_input


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Count occurrences of each lowercased word, tokenizing on whitespace only."""
    words = split_on_whitespace(unicode_lower(F.col(text_col)))
    return (
        repartition_small_input(documents.select(text_col))
        .select(F.explode(words).alias("word"))
        .filter("word != ''")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
