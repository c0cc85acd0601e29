"""Helpers for preparing and filtering document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.operators.groups import assume_hot_groups
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import with_row_number
from quotevane.runtime import checkpoint


def to_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes; null becomes empty and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def drop_null_ids(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Drop rows with a null id."""
    return df.filter(F.col(id_column).isNotNull())


def select_id_and_text(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id as a long and the text as UTF-8 bytes, dropping rows with a null id."""
    columns = F.col(id_column).cast("long"), to_utf8("text").alias("text")
    return drop_null_ids(df, id_column).select(*columns)


def number_duplicate_ids(texts: DataFrame) -> DataFrame:
    """Add ``repeat``, a one-based row number within each ``doc_id``, ordered by text.

    This gives every row a unique key, so a heavily skewed id can be distributed across tasks. Texts
    with a unique id are not shuffled.
    """
    duplicate_ids = checkpoint(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    with_default = texts.withColumn("repeat", F.lit(1).cast("long"))
    if duplicate_ids.isEmpty():
        return with_default
    duplicates = join_lookup(texts, duplicate_ids, ["doc_id"], "left_semi")
    numbered = with_row_number(
        duplicates, assume_hot_groups(["doc_id"]), ["text"], "repeat"
    )
    return join_lookup(
        with_default, duplicate_ids, ["doc_id"], "left_anti"
    ).unionByName(numbered)


def select_retained_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row per id marked ``stays``, given a decision for every row with an id.

    If several rows share a retained id, the one whose text sorts first is kept.
    """
    by_id = decisions.groupBy("doc_id").agg(F.bool_or("stays"), F.count("*"))
    flagged = checkpoint(
        by_id.toDF("doc_id", "stays", "n").filter("NOT stays OR n > 1")
    )
    retained = exclude_ids(documents, flagged)
    duplicate_ids = flagged.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return retained
    duplicates = join_lookup(documents, duplicate_ids, ["doc_id"], "left_semi")
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("first")
    return retained.unionByName(
        duplicates.groupBy("doc_id").agg(first_row).select("first.*")
    )


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose id is null or appears in ``excluded``, preserving the schema."""
    ids = excluded.select("doc_id").distinct()
    return join_lookup(drop_null_ids(documents), ids, ["doc_id"], "left_anti").to(
        documents.schema
    )
