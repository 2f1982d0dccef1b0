"""Word embeddings by random indexing, and document features by pooling them.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of its
neighbours' index vectors across the corpus, so words that occur in similar contexts get similar
vectors. See Sahlgren, "An Introduction to Random Indexing".

Words are hashed into a fixed number of buckets, which limits the table to 8 MB for any corpus. A
run of punctuation counts as a word and case is preserved, as both are strong text quality signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.words import Words, byte_flags
from tallyhouse.operators.skew import sketch_merge_salt

NUM_HASH_BUCKETS = 2**15
EMBEDDING_DIM = 64
NUM_FEATURES = 2 * EMBEDDING_DIM + 3

_CONTEXT_WINDOW = 2
_PROJECTION_SIGNS = (1, -1, 1, -1)
_NUM_STRIPES = 256
_STRIPES_SCHEMA = "stripe int, sums binary"
_ALPHANUMERIC_BYTES = byte_flags(r"[0-9A-Za-z\x80-\xFF]")
_PUNCTUATION_BYTES = byte_flags(r"[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]")


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word and punctuation run, in order, and the count per text."""
    words = Words(texts, _ALPHANUMERIC_BYTES)
    punctuation = Words(texts, _PUNCTUATION_BYTES)
    hashes = np.insert(
        words.hashes(),
        np.searchsorted(words.starts, punctuation.starts),
        punctuation.hashes(),
    )
    return (hashes % NUM_HASH_BUCKETS).astype(
        np.int64
    ), words.counts + punctuation.counts


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's context vectors, split into stripes so they can merge in parallel."""
    random_dims = (
        arrays.mix64(np.arange(1, len(_PROJECTION_SIGNS) * NUM_HASH_BUCKETS + 1))
        % EMBEDDING_DIM
    )
    projection_dims = random_dims.astype(np.uint8).reshape(
        len(_PROJECTION_SIGNS), NUM_HASH_BUCKETS
    )
    sums = np.zeros(NUM_HASH_BUCKETS * EMBEDDING_DIM, np.int64)
    for chunk in arrays.chunks(batches):
        bucket_ids, counts = _slots(chunk["text"])
        text_indices = arrays.lengths_to_segment_ids(counts)
        for distance in range(1, _CONTEXT_WINDOW + 1):
            in_same_text = text_indices[:-distance] == text_indices[distance:]
            left = bucket_ids[:-distance][in_same_text]
            right = bucket_ids[distance:][in_same_text]
            for row_offsets, neighbours in (
                (left * EMBEDDING_DIM, right),
                (right * EMBEDDING_DIM, left),
            ):
                for dims, sign in zip(projection_dims, _PROJECTION_SIGNS):
                    np.add.at(sums, row_offsets + dims[neighbours], sign)
    if max_abs := np.abs(sums).max():
        sums = sums.astype(np.min_scalar_type(-max_abs - 1))
        stripes = arrays.to_blobs(
            sums, np.arange(_NUM_STRIPES + 1) * (len(sums) // _NUM_STRIPES)
        )
        yield pa.record_batch(
            {"stripe": np.arange(_NUM_STRIPES, dtype=np.int32), "sums": stripes}
        )


def _decode_stripe(blob: pa.BinaryScalar) -> np.ndarray:
    """Decode a stripe, inferring its integer width since sums may be downcast for the shuffle."""
    itemsize = (
        len(blob.as_buffer()) * _NUM_STRIPES // (NUM_HASH_BUCKETS * EMBEDDING_DIM)
    )
    return np.frombuffer(blob.as_buffer(), f"i{itemsize}")


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, blob in zip(batch["stripe"].to_pylist(), batch["sums"]):
            sums[stripe] = sums.get(stripe, np.int64(0)) + _decode_stripe(blob)
    blobs = pa.array([values.tobytes() for values in sums.values()], pa.binary())
    yield pa.record_batch({"stripe": pa.array(list(sums), pa.int32()), "sums": blobs})


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Return the L2-normalized context vector of each hash bucket, trained on all of ``text``.

    The sums are integers, so the vectors do not depend on how the corpus is partitioned.
    """
    stripes = (
        documents.select(sanitize_text())
        .mapInArrow(_sum_contexts, _STRIPES_SCHEMA)
        .withColumn("part", sketch_merge_salt(documents.sparkSession))
        .repartition(xxhash64("stripe", "part"))
        .mapInArrow(_sum_stripes, _STRIPES_SCHEMA)
        .repartition("stripe")
        .mapInArrow(_sum_stripes, _STRIPES_SCHEMA)
        .toArrow()
    )
    sums = np.zeros((_NUM_STRIPES, NUM_HASH_BUCKETS * EMBEDDING_DIM // _NUM_STRIPES))
    for stripe, blob in zip(stripes["stripe"].to_pylist(), stripes["sums"]):
        sums[stripe] = _decode_stripe(blob)
    contexts = sums.reshape(NUM_HASH_BUCKETS, EMBEDDING_DIM)
    return (
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    ).astype("f4")


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus three statistics.

    These capture what pooling loses: the log word count, the fraction of distinct words, and the
    fraction that repeat one of the previous two words. A text without words gets all zeros.
    """
    pooled = [np.zeros((0, NUM_FEATURES), np.float32)]
    for chunk in arrays.chunks([pa.record_batch({"text": texts})]):
        bucket_ids, counts = _slots(chunk["text"])
        keys = arrays.lengths_to_segment_ids(counts) * NUM_HASH_BUCKETS + bucket_ids
        repeat_text_indices = (
            keys[2:][(keys[2:] == keys[1:-1]) | (keys[2:] == keys[:-2])]
            // NUM_HASH_BUCKETS
        )
        keys, term_counts = np.unique(keys, return_counts=True)
        text_indices, bucket_ids = np.divmod(keys, NUM_HASH_BUCKETS)
        weights = (term_counts / counts[text_indices]).astype(np.float32)
        offsets = np.searchsorted(text_indices, np.arange(len(counts) + 1))
        means, mean_squares = np.zeros((2, len(counts), EMBEDDING_DIM), np.float32)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            embeddings = vectors[bucket_ids[start:end]]
            means[row], mean_squares[row] = weights[start:end] @ embeddings, weights[
                start:end
            ] @ (embeddings * embeddings)
        stddevs = np.sqrt(np.maximum(mean_squares - means * means, 0))
        distinct_and_repeat_counts = np.array(
            [np.diff(offsets), np.bincount(repeat_text_indices, minlength=len(counts))]
        )
        rates = distinct_and_repeat_counts / np.maximum(counts, 1)
        pooled.append(
            np.column_stack([means, stddevs, np.log1p(counts), *rates]).astype("f4")
        )
    return np.concatenate(pooled)
