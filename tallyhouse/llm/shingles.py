"""Compute each document's word shingles and keep those shared with another document.

A shingle unique to one document cannot be in any intersection, so a similarity join only needs the
count of such shingles. Finding them takes one shuffle by shingle and a much smaller one by
document. Both shuffle postings packed into binary values rather than one Spark row per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import estimate_num_partitions
from tallyhouse.llm.words import Words, ngram_hashes

TEXT_BYTES_PER_BUCKET = 2**23

_PACKED_POSTINGS_SCHEMA = "bucket int, values binary, documents binary, kinds binary"
# Posting kinds: a shingle not yet known to be shared, a shared shingle, or a shingle set's size.
_UNKNOWN, _SHARED, _SIZE = map(np.uint8, range(3))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    padded_offsets = arrays.lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = ngram_hashes(padded_hashes, width)[
        arrays.ranges(padded_offsets[:-1], counts)
    ]
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_indices = arrays.lengths_to_segment_ids(counts)
    is_first = arrays.mark_run_starts(text_indices, shingles)
    return shingles[is_first], np.bincount(
        text_indices[is_first], minlength=len(counts)
    )


class _Postings(NamedTuple):
    values: np.ndarray
    documents: np.ndarray
    kinds: np.ndarray

    def take(self, rows: np.ndarray) -> _Postings:
        return self._make(column[rows] for column in self)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: all postings with a duplicated value, and all but one per value."""
        order = np.argsort(self.values)
        duplicate_positions = np.flatnonzero(
            ~arrays.mark_run_starts(self.values[order])
        )
        is_redundant = np.zeros(len(order), bool)
        is_redundant[order[duplicate_positions]] = True
        is_duplicated = is_redundant.copy()
        is_duplicated[order[duplicate_positions - 1]] = True
        return is_duplicated, is_redundant

    def pack(self, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
        """Hash-partition by ``keys`` into one ``_PACKED_POSTINGS_SCHEMA`` row per non-empty bucket."""
        bucket_ids = (arrays.mix64(keys) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = arrays.run_offsets(arrays.mark_run_starts(bucket_ids[order]))
        blobs = [arrays.to_blobs(column, offsets) for column in self.take(order)]
        distinct_bucket_ids = bucket_ids[order[offsets[:-1]]].astype(np.int32)
        return pa.record_batch(
            [distinct_bucket_ids, *blobs], names=["bucket", *self._fields]
        )


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> _Postings:
    all_batches = list(batches)
    return _Postings._make(
        arrays.from_blobs(
            (blob for batch in all_batches for blob in batch[name]), dtype
        )
        for name, dtype in zip(_Postings._fields, (np.uint64, np.int64, np.uint8))
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit postings, partitioning only one per distinct shingle in each chunk by shingle hash.

    The remaining postings are already known to be shared and are partitioned by document. This
    avoids skew from very frequent shingles.
    """
    for chunk in arrays.chunks(batches, size=2 * arrays.CHUNK_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        shingles, sizes = shingle_sets(chunk["text"], width)
        yield _Postings(
            sizes.astype(np.uint64), doc_ids, np.full(len(doc_ids), _SIZE)
        ).pack(doc_ids, buckets)
        postings = _Postings(
            shingles, np.repeat(doc_ids, sizes), np.full(len(shingles), _UNKNOWN)
        )
        is_duplicated, is_redundant = postings.repeats()
        postings.kinds[is_duplicated] = _SHARED
        partition_keys = np.where(
            is_redundant, postings.documents.view(np.uint64), shingles
        )
        yield postings.pack(partition_keys, buckets)


def _drop_unshared_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    postings = _unpack_postings(batches)
    filtered = postings.take(postings.repeats()[0] | (postings.kinds != _UNKNOWN))
    yield filtered.pack(filtered.documents, buckets)


def _collect_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    postings = _unpack_postings(batches)
    postings = postings.take(np.lexsort((postings.values, postings.documents)))
    sizes = postings.take(postings.kinds == _SIZE)
    shared = postings.take(postings.kinds != _SIZE)
    offsets = np.append(
        np.searchsorted(shared.documents, sizes.documents), len(shared.values)
    )
    columns = [
        sizes.documents,
        sizes.values.view(np.int64),
        arrays.to_blobs(shared.values, offsets),
    ]
    yield pa.record_batch(columns, names=["doc_id", "n_shingles", "shared"])


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``shared``, the sorted hashes also in other documents."""
    buckets = estimate_num_partitions(
        texts, octet_length("text") + 1, TEXT_BYTES_PER_BUCKET
    )
    # A posting's bucket depends on its chunk, so sort to keep chunks deterministic on task retry.
    return (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_emit_postings, width=width, buckets=buckets),
            _PACKED_POSTINGS_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_drop_unshared_shingles, buckets=buckets), _PACKED_POSTINGS_SCHEMA
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            _collect_by_document, "doc_id bigint, n_shingles bigint, shared binary"
        )
    )
