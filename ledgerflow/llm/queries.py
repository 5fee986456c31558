"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2

from ledgerflow.llm import recipe
from ledgerflow.llm.columns import extract_words
from ledgerflow.llm.jaccard import cluster_near_duplicates
from ledgerflow.llm.language import fit_identifier, identify_language
from ledgerflow.llm.lines import remove_boilerplate
from ledgerflow.llm.neighbours import build_index, search
from ledgerflow.llm.quality import fit_quality_model, score_quality
from ledgerflow.llm.recipe import read_table
from ledgerflow.llm.substrings import remove_repeated_substrings
from ledgerflow.llm.tokens import count_tokens, tokenizer_path
from ledgerflow.llm.urls import filter_urls


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = identify_language(docs, fit_identifier(docs.filter(~col("held_out"))))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the site."""
    cleaned_docs = remove_boilerplate(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned_docs.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl's URL rules and domain blocklist."""
    pages = read_table(spark, data_dir, "pages")
    classified_pages = filter_urls(
        pages, recipe.url_rules(spark), recipe.blocked_domains(spark)
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    mix_plan = recipe.build_source_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return recipe.build_packing_plan(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a short-text model's context length."""
    doc_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(recipe.COUNTING_TOKENIZER),
    )
    over_limit = col("n_tokens") > recipe.SHORT_CONTEXT
    return doc_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the model trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans, returning each document's removed word count and a digest of the rest."""
    cleaned_docs = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    digest = sha2(array_join(extract_words(col("text")), " "), 256)
    return cleaned_docs.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity >= 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )
