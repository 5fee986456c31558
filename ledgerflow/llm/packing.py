"""Pack tokenized documents into fixed-length training sequences with little padding.

Run ``tokenize_and_split``, ``pack_pieces`` and ``assemble_sequences`` in that order. ``pack_pieces`` uses
only each piece's length, so the caller chooses the payload, such as token ids or just their checksum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerflow.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from ledgerflow.llm.columns import nest_row, unnest_row, sanitized_text
from ledgerflow.llm.differencing import pack_windows
from ledgerflow.llm.encoder import ID_TYPE
from ledgerflow.llm.tasks import Columns, to_binary_array, map_texts, ship_library
from ledgerflow.llm.tokens import BATCH_BYTES, broadcast_encoder
from ledgerflow.scratch import materialize_with_metric
from ledgerflow.session import get_shuffle_partitions

# Splicing is slower than encoding cached words, so chunks are as large as worker memory allows.
_CHUNK_CHARS = 1 << 18


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, sequence_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split only documents longer than ``sequence_length``.

    Each piece has its ``doc_id``, the document's token count (``doc_tokens``), its token offset in the
    document (``start``), its ``length``, and its ``ids`` as little-endian uint32 values. A null or empty
    text produces only ``eos_id``, a null ``doc_id`` stays null, and duplicate rows each produce their own
    pieces. Other columns are ignored, and empty input gives empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, _CHUNK_CHARS)

    def tokenize_and_split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // sequence_length)
        doc_indices = parent_indices(n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * sequence_length
        lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "doc_tokens": doc_tokens[doc_indices],
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], eos_id), counts_to_offsets(lengths)
            ),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return map_texts(
        texts,
        tokenize_and_split_batch,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
        BATCH_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int, group_size: int = 2048
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Each ``length`` must be between 1 and ``sequence_length``. Pieces are hashed into groups of about
    ``group_size`` regardless of source, so duplicates and hot sources cause no skew. Multiway differencing
    partitions each group into sequences of nearly equal length, retrying with more sequences while any is
    too long. Pieces are contiguous within a sequence, but sequence ids may have gaps. Packing is
    deterministic for the same input files, with ties broken by input order.

    Duplicate pieces are each packed, empty input gives empty output, and existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    ship_library(pieces.sparkSession)
    # Materialize so that a retried task sees the same row ids and assigns the same groups.
    numbered_pieces = nest_row(
        pieces, length=col("length").cast("long"), number=monotonically_increasing_id()
    )
    numbered_pieces, n_pieces = materialize_with_metric(numbered_pieces, count("*"))
    n_groups = max(1, math.ceil(n_pieces / group_size))

    def pack_group(key, group):
        group = group.sort_by("number")
        lengths = group["length"].to_numpy()
        bin_ids = pack_windows(lengths, sequence_length)
        order = np.argsort(bin_ids, kind="stable")
        bin_ids = bin_ids[order]
        prefix_sums = counts_to_offsets(lengths[order])[:-1]
        offsets = prefix_sums - prefix_sums[np.searchsorted(bin_ids, bin_ids)]
        sequence_ids = bin_ids * n_groups + key[0].as_py()
        return pa.table(
            {
                "row": group["row"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    schema = (
        StructType([numbered_pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    grouped_pieces = numbered_pieces.withColumn(
        "group", pmod(xxhash64("number"), lit(n_groups)).cast("int")
    )
    grouped_pieces = grouped_pieces.repartition(
        min(n_groups, get_shuffle_partitions(pieces.sparkSession)), "group"
    )
    packed_pieces = grouped_pieces.groupBy("group").applyInArrow(pack_group, schema)
    return unnest_row(
        packed_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has its ``ids`` padded to ``sequence_length``, and the ``doc_ids`` and ``lengths`` of its pieces.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
