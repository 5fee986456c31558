"""Token ids and token counts for full texts, matching the output of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.columns import sanitized_text
from ledgerflow.llm.encoder import Encoder
from ledgerflow.llm.tasks import Columns, with_computed_columns

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Every batch looks up all cached words, so batches are larger than for other operators to amortise the cost.
BATCH_BYTES = 6 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@lru_cache(maxsize=1)
def _get_worker_encoder(
    definition: str, chunk_chars: int, overlap_chars: int
) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, chunk_chars, overlap_chars)


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file (a few MB) from the driver and return a getter for the worker's cached encoder."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value, chunk_chars, overlap_chars)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` and the UTF-8 size ``n_bytes`` of each ``text``, using a ``tokenizers`` JSON file.

    Texts longer than ``chunk_chars`` are encoded in overlapping chunks and resynchronised (see
    ``splicing``); the count is independent of chunk and overlap size. No special tokens are added, but
    a special token's string in a text counts as that token. Requires no shuffle.

    Both counts are 0 for null and empty texts, and duplicate rows get the same counts. Empty input
    gives empty output, and existing columns with these two names are overwritten.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer_file, chunk_chars, overlap_chars
    )

    def compute_counts(batch: pa.RecordBatch) -> Columns:
        _, offsets = get_encoder().encode(batch["text"])
        return {
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": np.diff(offsets),
        }

    return with_computed_columns(
        docs,
        compute_counts,
        "n_bytes long, n_tokens long",
        BATCH_BYTES,
        text=sanitized_text(),
    )
