"""Count the distinct pages that contain each token run, aggregated across shards.

Each shard computes partial counts for its runs over a few page groups. Groups with different ids
are disjoint, so their counts can be summed; a group reported by several shards is counted once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import arrays

# ``runs`` holds packed 64-bit hashes, and ``pages`` the corresponding 32-bit page counts.
COUNTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "group": pa.int64(),
        "runs": pa.binary(),
        "pages": pa.binary(),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "runs": pa.binary(), "pages": pa.binary()}
)


def _pack_counts(
    keys: list[np.ndarray],
    run_hashes: np.ndarray,
    page_counts: np.ndarray,
    schema: pa.Schema,
) -> pa.RecordBatch:
    order = np.lexsort(keys)
    bounds = arrays.run_offsets(arrays.mark_run_starts(*(key[order] for key in keys)))
    blobs = [
        arrays.to_blobs(values[order], bounds)
        for values in (run_hashes, page_counts.astype(np.uint32))
    ]
    return pa.record_batch([*(key[order[bounds[:-1]]] for key in keys), *blobs], schema)


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return arrays.from_blobs(rows["runs"], np.uint64), arrays.from_blobs(
        rows["pages"], np.uint32
    )


def bucket_counts(
    shard: int,
    groups: np.ndarray,
    run_hashes: np.ndarray,
    page_counts: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Pack a shard's counts into ``COUNTS_SCHEMA`` rows, bucketed by run hash."""
    keys = [
        (run_hashes >> 32).astype(np.int64) % buckets,
        np.full(len(run_hashes), shard),
        groups,
    ]
    return _pack_counts(keys, run_hashes, page_counts, COUNTS_SCHEMA)


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    run_hashes, page_counts = _unpack_counts(rows)
    row_indices = arrays.lengths_to_segment_ids(
        pc.binary_length(rows["runs"]).to_numpy() // run_hashes.itemsize
    )
    groups = rows["group"].to_numpy()
    shards = rows["shard"].to_numpy()
    order = np.argsort(run_hashes)
    entries_per_run = np.diff(
        arrays.run_offsets(arrays.mark_run_starts(run_hashes[order]))
    )
    order = order[np.repeat(entries_per_run > 1, entries_per_run)]
    order = order[np.lexsort([groups[row_indices[order]], run_hashes[order]])]
    run_hashes = run_hashes[order]
    page_counts = page_counts[order]
    row_indices = row_indices[order]
    run_ids = np.cumsum(arrays.mark_run_starts(run_hashes)) - 1
    totals = np.bincount(
        run_ids, page_counts * arrays.mark_run_starts(run_hashes, groups[row_indices])
    )[run_ids]
    is_shared = totals > 1
    return pa.table(
        _pack_counts(
            [shards[row_indices[is_shared]]],
            run_hashes[is_shared],
            totals[is_shared],
            _TOTALS_SCHEMA,
        )
    )


def aggregate_counts(counts: DataFrame, buckets: int) -> DataFrame:
    """Return, for each ``shard``, the global totals of runs it may have undercounted locally."""
    partitioned = counts.repartition(buckets, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        _aggregate_bucket, from_arrow_schema(_TOTALS_SCHEMA)
    )


def lookup_totals(totals: pa.Table, run_hashes: np.ndarray) -> np.ndarray:
    """Look up each run's total in a shard's ``aggregate_counts`` output, defaulting to 0."""
    known_hashes, page_counts = _unpack_counts(totals)
    if not len(known_hashes):
        return np.zeros(len(run_hashes), np.int64)
    order = np.argsort(known_hashes)
    indices = order[
        np.searchsorted(known_hashes[order], run_hashes) % len(known_hashes)
    ]
    return np.where(known_hashes[indices] == run_hashes, page_counts[indices], 0)
