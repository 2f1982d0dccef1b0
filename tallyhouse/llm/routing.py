"""Route spans of a corpus to shards so that any two identical word windows are co-located.

A window's minimizer (``anchor``) is the smallest hash of its n-grams, so identical windows have the
same minimizer. Consecutive windows with the same minimizer form a *passage*. A passage whose
minimizer occurs in no other document cannot be a duplicate and is filtered out. The rest are routed
by a key (``home``) derived from the minimizer's first occurrence, so a duplicate span is sent
unsplit to the same shard as its original.

Two skew mitigations bound the shard size. A minimizer that occurs in many documents has its routing
key replicated. A minimizer shared by many *distinct* passages is a hot key (``crowded``): those
passages are rerouted using full-window hashes as minimizers, so that only the first occurrence of
each window needs to be indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    log2,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import store
from tallyhouse.llm.words import Words, ngram_hashes, rolling_reduce
from tallyhouse.operators.skew import join_to_summary

MAX_DOCS_PER_ROUTING_KEY = 64

_WORDS_PER_ROUTING_KEY = 1024
_WINDOWS_PER_PIECE = 200
_WINDOWS_PER_REGION = 2**16
_REGION_KEYS = ["doc_id", "start"]
_PASSAGES_SCHEMA = (
    "doc_id bigint, start bigint, offset int, windows int, anchor bigint, content bigint, "
    "is_new boolean"
)
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, n_words bigint, text string, home bigint, replicas bigint, "
    "role string"
)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's position, minimizer, content hash and first-in-region flag."""
    grams_per_window = window - gram + 1
    for chunk in arrays.chunks(batches):
        words = Words(chunk["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts, region_ids = arrays.ranges(
            words.bounds[:-1], window_counts
        ), arrays.lengths_to_segment_ids(window_counts)
        word_hashes = words.hashes()
        minimizers = rolling_reduce(
            ngram_hashes(word_hashes, gram), grams_per_window, np.minimum
        )[window_starts]
        # A minimizer spans more than grams_per_window windows only in periodic text.
        run_lengths = np.diff(
            arrays.run_offsets(arrays.mark_run_starts(region_ids, minimizers))
        )
        passage_bounds = arrays.run_offsets(
            arrays.ranges(0, run_lengths) % grams_per_window == 0
        )
        passage_starts, region_ids = (
            passage_bounds[:-1],
            region_ids[passage_bounds[:-1]],
        )
        content_hashes = np.add.reduceat(
            ngram_hashes(word_hashes, window)[window_starts], passage_starts
        )
        is_new = np.zeros(len(passage_starts), bool)
        is_new[
            np.unique(content_hashes ^ arrays.mix64(region_ids), return_index=True)[1]
        ] = True
        yield pa.record_batch(
            {
                **{name: chunk[name].take(region_ids) for name in _REGION_KEYS},
                "offset": (
                    window_starts[passage_starts] - words.bounds[region_ids]
                ).astype(np.int32),
                "windows": np.diff(passage_bounds).astype(np.int32),
                "anchor": minimizers[passage_starts].view(np.int64),
                "content": content_hashes.view(np.int64),
                "is_new": is_new,
            }
        )


def _assign_routes(passages: DataFrame, max_docs_per_key: int) -> DataFrame:
    """Collect each region's candidate duplicate passages with their routing keys and roles."""
    doc_id = col("doc_id")
    content_hash = col("content")
    block_index = floor((col("start") + col("offset")) / _WORDS_PER_ROUTING_KEY)
    minimizer_stats = passages.groupBy("anchor").agg(
        F.min(doc_id).alias("first_doc"),
        F.max(doc_id).alias("last_doc"),
        count_if("is_new").alias("holders"),
        xxhash64(F.min(doc_id), min_by(block_index, doc_id)).alias("home"),
        min_by(content_hash, doc_id).alias("original"),
        (F.min(content_hash) != F.max(content_hash)).alias("varies"),
    )
    shared_minimizers = store(
        minimizer_stats.where(col("first_doc") < col("last_doc")), "anchors"
    )

    is_hot_key = col("varies") & (col("holders") > max_docs_per_key)
    is_duplicate = (doc_id > col("first_doc")) & (content_hash == col("original"))
    should_index = col("is_new") & ~is_duplicate
    # Round up to a power of two so adjacent passages usually match and can be merged.
    replicas = F.pow(2, ceil(log2(ceil(col("holders") / max_docs_per_key)))).cast(
        "bigint"
    )
    route = struct(
        "offset",
        "windows",
        when(is_hot_key, 0).otherwise(col("home")).alias("home"),
        when(is_hot_key, 0).otherwise(replicas).alias("replicas"),
        (~is_hot_key & should_index & (doc_id < col("last_doc"))).alias("indexed"),
        (~is_hot_key & (doc_id > col("first_doc"))).alias("streamed"),
        is_hot_key.alias("crowded"),
    )
    candidates = join_to_summary(
        passages, shared_minimizers, "anchor", "doc_id", "holders"
    )
    routed = candidates.select(*_REGION_KEYS, route.alias("route"))
    return routed.groupBy(*_REGION_KEYS).agg(
        sort_array(collect_list("route")).alias("routes")
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the routed text from each region, merging adjacent passages with the same route."""
    for chunk in arrays.chunks(batches):
        words = Words(chunk["text"])
        all_routes = chunk["routes"].flatten()
        all_region_ids = arrays.lengths_to_segment_ids(
            chunk["routes"].value_lengths().to_numpy()
        )
        for role in ("indexed", "streamed", "crowded"):
            role_indices = np.flatnonzero(
                all_routes.field(role).to_numpy(zero_copy_only=False)
            )
            offsets, window_counts, routing_keys, replicas = (
                all_routes.field(name).to_numpy()[role_indices]
                for name in ("offset", "windows", "home", "replicas")
            )
            region_ids = all_region_ids[role_indices]
            cumulative_windows = arrays.lengths_to_offsets(window_counts)
            cumulative_gaps = offsets - cumulative_windows[:-1]
            run_bounds = arrays.run_offsets(
                arrays.mark_run_starts(
                    region_ids, routing_keys, replicas, cumulative_gaps
                )
            )
            run_lengths = np.diff(cumulative_windows[run_bounds])
            max_windows = (
                _WINDOWS_PER_REGION if role == "crowded" else _WINDOWS_PER_PIECE
            )
            piece_counts = -(-run_lengths // max_windows)
            run_starts = np.repeat(run_bounds[:-1], piece_counts)
            piece_offsets = arrays.ranges(0, piece_counts) * max_windows
            region_ids = region_ids[run_starts]
            offsets = offsets[run_starts] + piece_offsets
            word_counts = (
                np.minimum(
                    np.repeat(run_lengths, piece_counts) - piece_offsets, max_windows
                )
                + window
                - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(region_ids),
                    "start": chunk["start"].to_numpy()[region_ids] + offsets,
                    "n_words": word_counts,
                    "text": words.excerpts(
                        words.bounds[region_ids] + offsets, word_counts
                    ),
                    "home": routing_keys[run_starts],
                    "replicas": replicas[run_starts],
                    "role": pa.repeat(role, len(run_starts)),
                }
            )


def _route_regions(
    regions: DataFrame, window: int, gram: int, max_docs_per_key: int
) -> DataFrame:
    passages = regions.mapInArrow(
        partial(_extract_passages, window=window, gram=gram), _PASSAGES_SCHEMA
    )
    routed = regions.join(
        _assign_routes(store(passages, "passages"), max_docs_per_key), _REGION_KEYS
    )
    return store(
        routed.mapInArrow(partial(_extract_pieces, window=window), _PIECES_SCHEMA),
        "pieces",
    )


def route_windows(texts: DataFrame, window: int, max_docs_per_key: int) -> DataFrame:
    """Return pieces (``doc_id, start, n_words, text``) with ``home``, ``replicas`` and ``role``.

    Every window that also occurs in an earlier document is covered by a ``streamed`` piece. At
    least one earlier occurrence is in an ``indexed`` piece with the same ``home`` and ``replicas``.
    """
    regions = texts.withColumn("start", lit(0).cast("bigint"))
    coarse_pieces = _route_regions(
        regions, window, max(1, window // 3), max_docs_per_key
    )
    is_hot_key = col("role") == "crowded"
    hot_key_regions = coarse_pieces.where(is_hot_key).select(*_REGION_KEYS, "text")
    fine_pieces = _route_regions(hot_key_regions, window, window, max_docs_per_key)
    return coarse_pieces.where(~is_hot_key).unionByName(fine_pieces)
