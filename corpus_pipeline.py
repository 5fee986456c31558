"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the document schema, with ``n_chars`` recomputed where the text changes. Nulls, empty
and very long texts, ties, duplicate rows and empty tables are handled as documented by each stage's
operator. Extra input columns are dropped, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, struct

from ledgerflow.llm import recipe
from ledgerflow.llm.columns import NON_SPACE
from ledgerflow.llm.jaccard import drop_near_duplicates
from ledgerflow.llm.language import fit_identifier, identify_language
from ledgerflow.llm.lines import remove_boilerplate
from ledgerflow.llm.mixing import expand_mix
from ledgerflow.scratch import (
    IterationCheckpointer,
    materialize_with_metric,
    scratch_scope,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages or contain no letters."""
    return _select_document_columns(
        identify_language(docs, fit_identifier(docs)).filter(~col("rejected"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    The lines of a heavily duplicated text look like boilerplate. Emptied documents are therefore deduplicated
    per source and re-evaluated. If a text then has content, the copy with the lowest id is kept.
    """
    has_content = (col("n_removed_lines") == 0) | col("text").rlike(NON_SPACE)
    cleaned = remove_boilerplate(
        _select_document_columns(docs).withColumn("original", col("text")),
        col("source"),
    )
    retained_docs = cleaned.filter(has_content)
    emptied_docs = cleaned.filter(~has_content)

    first_copy = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "lang", "n_chars")
    )
    text_groups = emptied_docs.groupBy("source", "original").agg(
        first_copy.alias("first"), count("*").alias("copies")
    )
    text_groups, max_copies = materialize_with_metric(text_groups, F.max("copies"))
    if (max_copies or 0) <= 1:
        return _refresh_char_counts(retained_docs)

    deduplicated_docs = _restore_original_text(
        text_groups.select("source", "original", "first.*")
    ).withColumn("emptied", lit(True))
    second_pass_docs = (
        _restore_original_text(retained_docs)
        .withColumn("emptied", lit(False))
        .unionByName(deduplicated_docs)
    )
    restored_docs = remove_boilerplate(second_pass_docs, col("source")).filter(
        col("emptied") & has_content
    )
    return _refresh_char_counts(retained_docs).unionByName(
        _refresh_char_counts(restored_docs)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return _select_document_columns(drop_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document gets one row per epoch it is sampled in."""
    return _refresh_char_counts(expand_mix(recipe.build_source_mix(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its position in a training sequence."""
    return recipe.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each stage.

    A stage's scratch tables and input are released as soon as its output is written.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs, _ = checkpointer.advance(stage(spark, docs, sf_dir), count("*"))
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def _refresh_char_counts(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


def _restore_original_text(df: DataFrame) -> DataFrame:
    return _select_document_columns(df.withColumn("text", col("original")))
