"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are distributed evenly across shards of a few thousand documents. Each shard is bin-packed
with best-fit decreasing, then refined by a swap-based local search (see ``bins``). Sharding wastes
about half a sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.bins import best_fit_decreasing, swap_search
from tallyhouse.llm.tokenizing import tokenize_into_pieces

SHARD_DOCUMENTS = 4096
SHARD_TEXT_BYTES = 2**24


def estimate_num_shards(documents: DataFrame) -> int:
    """Estimate the number of shards needed for each shard to fit in a task's memory."""
    num_rows, total_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return max(
        1,
        math.ceil(num_rows / SHARD_DOCUMENTS),
        math.ceil((total_bytes or 0) / SHARD_TEXT_BYTES),
    )


def _pack_shard(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    batch_list = list(batches)
    if not batch_list:
        return
    pieces = pa.Table.from_batches(batch_list)
    # Input order is nondeterministic, so sort to make task retries produce the same packing.
    sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "length")]
    order = pc.sort_indices(pieces, sort_keys).to_numpy()
    lengths = pieces["length"].to_numpy()[order].astype(np.int64)
    if not (0 < lengths.min() and lengths.max() <= capacity):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    bins = swap_search(lengths, best_fit_decreasing(lengths, capacity), capacity)

    bin_order = np.argsort(bins, kind="stable")
    starts = arrays.lengths_to_offsets(lengths[bin_order])[:-1]
    sequence_ids, offsets = np.zeros((2, len(pieces)), np.int64)
    sequence_ids[order] = (TaskContext.get().partitionId() << 32) + bins
    offsets[order[bin_order]] = (
        starts - starts[arrays.mark_run_starts(bins[bin_order])][bins[bin_order]]
    )
    packed = pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
    yield from packed.to_batches()


def pack_pieces(pieces: DataFrame, capacity: int, num_shards: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence are contiguous from offset 0 and share a partition. Other columns are
    passed through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return pieces.repartition(num_shards).mapInArrow(
        partial(_pack_shard, capacity=capacity), schema
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    Returns the columns of ``tokenize_into_pieces``, followed by ``sequence_id`` and ``offset``.
    Every row is packed, so documents repeated by a mix are packed once per copy and null ids are
    preserved. Null or empty text produces only ``end_id``. Pieces of equal length are placed in id
    order. Other columns are ignored. Empty input gives empty output.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity, end_id)
    return pack_pieces(pieces, capacity, estimate_num_shards(documents))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
