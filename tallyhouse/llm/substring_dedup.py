"""Remove long passages that occur in an earlier document, using one FM-index per shard.

``routing`` co-locates candidate duplicates with their possible sources. Each shard indexes its
sources and queries the index with the later documents. The matching statistics give, for every
word, the longest match starting there in an earlier document; matches of at least one window are
reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.frames import prepare_texts, total
from tallyhouse.llm.routing import MAX_DOCS_PER_ROUTING_KEY, route_windows
from tallyhouse.llm.words import Words

WORDS_PER_SHARD = 200_000

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start bigint, end bigint>>, text string"
)


class _ShardIndex:
    """FM-index over the source passages of one shard."""

    def __init__(self, passages: Iterable[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(passages)
        words = Words(table["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + 1
        self._index = FMIndex(symbols, words.counts, table["doc_id"].to_numpy())

    def repeats(self, passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
        """Return the maximal intervals of at least ``window`` words found in an earlier document."""
        words = Words(passages["text"])
        doc_ids = passages["doc_id"].to_numpy()
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        match_lengths = self._index.matching_statistics(symbols, words.counts, doc_ids)
        match_starts = np.flatnonzero(match_lengths >= window)
        match_starts = match_starts[
            arrays.mark_run_starts(match_starts + match_lengths[match_starts])
        ]
        rows = np.searchsorted(words.bounds, match_starts, "right") - 1
        starts = passages["start"].to_numpy()[rows] + match_starts - words.bounds[rows]
        ends = starts + match_lengths[match_starts]
        return pa.record_batch({"doc_id": doc_ids[rows], "start": starts, "end": ends})


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index the source passages, which must come first, then query with the rest chunk by chunk."""
    sources, shard_index = [], None
    for batch in batches:
        is_indexed = pc.equal(batch["role"], "indexed")
        if shard_index is None:
            sources.append(batch.filter(is_indexed))
        for chunk in arrays.chunks([batch.filter(pc.invert(is_indexed))], size=2**22):
            shard_index = shard_index or _ShardIndex(sources)
            yield shard_index.repeats(chunk, window)


def _find_repeated_intervals(
    passages: DataFrame, window: int, words_per_shard: int
) -> DataFrame:
    is_indexed = col("role") == "indexed"
    num_indexed_words = total(
        passages.where(is_indexed), col("n_words") * col("replicas")
    )
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_indexed_words / words_per_shard), parallelism)
    num_replicas = least("replicas", lit(num_shards))
    all_replicas = sequence(lit(0).cast("bigint"), num_replicas - 1)
    hashed_replica = array(pmod(xxhash64("doc_id"), num_replicas))
    replicated = passages.withColumn(
        "replica", explode(when(is_indexed, all_replicas).otherwise(hashed_replica))
    )
    shard_id = ((pmod("home", lit(num_shards)) + col("replica")) % num_shards).cast(
        "int"
    )
    return (
        replicated.select("doc_id", "start", "text", "role", shard_id.alias("shard"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("role")
        .mapInArrow(
            partial(_search_shard, window=window),
            "doc_id bigint, start bigint, end bigint",
        )
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        words, intervals = Words(chunk["text"]), chunk["intervals"]
        doc_offsets = np.repeat(
            words.bounds[:-1], intervals.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            doc_offsets + field.to_numpy() for field in intervals.flatten().flatten()
        )
        is_removed = arrays.interval_mask(starts, ends, len(words))

        doc_indices = arrays.lengths_to_segment_ids(words.counts)
        runs = arrays.run_offsets(arrays.mark_run_starts(doc_indices, is_removed))
        starts = runs[:-1][is_removed[runs[:-1]]]
        ends = runs[1:][is_removed[runs[:-1]]]
        doc_offsets = words.bounds[doc_indices[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices[is_removed], minlength=len(chunk)),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.bounds), spans
                ),
                "text": words.joined(~is_removed),
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    words_per_shard: int = WORDS_PER_SHARD,
    max_docs_per_routing_key: int = MAX_DOCS_PER_ROUTING_KEY,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (0-based,
    end-exclusive word spans) and ``text`` (the remaining words joined by single spaces). Windows
    are matched against the original input, so the first occurrence is kept, as are repeats within
    one document. Words are compared exactly. ``words_per_shard`` and ``max_docs_per_routing_key``
    control shard size and do not affect the result.

    A null text has no words. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns are ignored; empty input produces empty output.
    """
    if min(window, words_per_shard, max_docs_per_routing_key) < 1:
        raise ValueError("Windows, shards and homes must not be empty")
    texts = prepare_texts(documents)
    matches = _find_repeated_intervals(
        route_windows(texts, window, max_docs_per_routing_key), window, words_per_shard
    )
    intervals = collect_list(struct("start", "end")).alias("intervals")
    intervals_by_doc = matches.groupBy("doc_id").agg(intervals)
    return texts.join(intervals_by_doc, "doc_id", "left").mapInArrow(
        _remove_intervals, _RESULT_SCHEMA
    )
