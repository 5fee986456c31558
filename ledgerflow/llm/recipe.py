"""Configuration for one training corpus: blocklists, source weights, tokenizers and sequence length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, crc32, lit, struct

from ledgerflow.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerflow.llm.packing import tokenize_and_split, pack_pieces
from ledgerflow.llm.tokens import tokenizer_path
from ledgerflow.llm.urls import ALLOW, BLOCK

# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Advertising, adult, gambling and spam sites, each under three top-level domains.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SHORT_CONTEXT = 512

TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_rules(spark: SparkSession) -> DataFrame:
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.tvf.inline(rules).toDF("host", "path", "verdict")


def blocked_domains(spark: SparkSession) -> DataFrame:
    return spark.tvf.explode(lit(list(BLOCKED_DOMAINS))).toDF("domain")


def build_source_mix(docs: DataFrame) -> DataFrame:
    """Build a mix the same size as the corpus, with weights assigned to sources round-robin."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece a training sequence and offset, keeping only a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_metadata, SEQUENCE_LENGTH)
