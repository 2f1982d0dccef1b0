"""Tokenize whole documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.words import Words

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 24 * 2**20
_UNITS = pa.schema({"unit": pa.string(), "ids": pa.binary()})
# Letters that remain letters under case conversion and normalization, then any ASCII punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
# Limit the input per call, since the tokenizer's output uses many times the memory of its input.
_BYTES_PER_CALL = 2**13
_PROBE = " It's  A\tTest,\r\n\n12 \u0301e ΟΔΟΣ. Of\x0bthe\x0cUnbelievablewords?! (so) "


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in order, in batches sized for one tokenizer call."""
    for chunk in arrays.chunks(
        [pa.record_batch({"text": texts})], size=_BYTES_PER_CALL
    ):
        yield chunk["text"].to_numpy(zero_copy_only=False).tolist()


def _scatter(values: pa.Array, places: np.ndarray) -> pa.Array:
    """Move ``values[i]`` to index ``places[i]``. ``places`` must be a permutation."""
    return values.take(np.argsort(places))


def _concat_blobs(blobs: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, blobs), b"")


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of recent words when it is safe to do so.

    Caching requires a tokenizer that marks word ends, ignores case and whitespace, and splits words
    from their punctuation, which is checked with a probe string. Any other tokenizer encodes whole
    texts. The cache is limited to ``_REMEMBERED_BYTES``, regardless of word count or length.
    """

    def __init__(self, definition: str) -> None:
        # Spark tasks already use all cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: list[pa.RecordBatch] = []
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix or ())
            ]
        ] = 1
        probe = pa.array([_PROBE])
        self._allows_words = bool(suffix) and self._by_word(probe).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value."""
        return self._by_word(texts) if self._allows_words else self._whole(texts)

    def _each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return arrays.to_blobs(
            ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
        )

    def _each_stem(self, stems: list[str]) -> pa.Array:
        """Encode alphabetic stems as one text and split the ids at end-of-word tokens.

        Falls back to encoding each stem separately unless there is one such token per stem.
        """
        ids = arrays.from_blobs(self._each([" ".join(stems)]), ID_TYPE)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return (
            arrays.to_blobs(ids, offsets)
            if len(offsets) - 1 == len(stems)
            else self._each(stems)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(self._each, _batch_texts(texts)), pa.binary()
        ).combine_chunks()

    def _learn(self, units: pa.Array) -> pa.Array:
        is_stem = np.fromiter(
            (unit.isalpha() for batch in _batch_texts(units) for unit in batch), bool
        )
        non_stems = units.filter(~is_stem)
        stems = units.filter(is_stem)
        ids = pa.concat_arrays(
            [self._whole(non_stems), *map(self._each_stem, _batch_texts(stems))]
        )
        return _scatter(ids, np.argsort(is_stem, kind="stable"))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Add entries to the cache, which holds a few batches and evicts the oldest batch first."""
        if self._known and self._known[-1].nbytes < _REMEMBERED_BYTES // 32:
            entries = pa.concat_batches([self._known.pop(), entries])
        self._known.append(entries)
        while sum(batch.nbytes for batch in self._known) > _REMEMBERED_BYTES:
            del self._known[0]

    def _recall(self, units: pa.Array) -> pa.Array:
        encoded = units.dictionary_encode()
        cache = pa.Table.from_batches(self._known, _UNITS)
        dictionary_indices = pc.index_in(cache["unit"], encoded.dictionary)
        hit_indices = dictionary_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        uncached_units = encoded.dictionary.take(miss_indices)
        new_ids = self._learn(uncached_units)
        self._remember(pa.record_batch([uncached_units, new_ids], _UNITS))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(dictionary_indices.is_valid()).chunks, new_ids]
        )
        return _scatter(ids, np.append(hit_indices, miss_indices)).take(encoded.indices)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word through the cache.

        A plain word is cached as two units, its stem and its punctuation; any other word as one.
        """
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary
        stems = pc.ascii_rtrim(distinct_words, string.punctuation)
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD)
        normalized = pc.if_else(
            is_plain, pc.ascii_lower(distinct_words), distinct_words
        )
        prefix_lengths = pc.binary_length(
            pc.if_else(is_plain, stems, distinct_words)
        ).to_numpy()
        unit_lengths = np.column_stack(
            [
                prefix_lengths,
                pc.binary_length(distinct_words).to_numpy() - prefix_lengths,
            ]
        ).ravel()
        utf8_bytes = np.frombuffer(normalized.buffers()[2] or b"", np.uint8)
        unit_ids = self._recall(
            arrays.to_blobs(utf8_bytes, arrays.lengths_to_offsets(unit_lengths)).view(
                pa.string()
            )
        )
        ids_by_word = _concat_blobs(unit_ids, np.arange(0, len(unit_ids) + 1, 2))
        return _concat_blobs(ids_by_word.take(encoded.indices), words.bounds)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
    arrays.release_memory()
    encoder = shared.value["encoder"]
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    for chunk in arrays.chunks(batches):
        blobs_with_eos = pc.binary_join_element_wise(
            encoder.encode(chunk["text"]), eos_bytes, b""
        )
        ids = arrays.from_blobs(blobs_with_eos, ID_TYPE)
        token_counts = (
            pc.binary_length(blobs_with_eos).to_numpy().astype(np.int64)
            // ID_TYPE.itemsize
        )
        piece_counts = -(-token_counts // capacity)
        rows = arrays.lengths_to_segment_ids(piece_counts)
        piece_indices = arrays.ranges(0, piece_counts)
        lengths = np.minimum(token_counts[rows] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": arrays.to_blobs(ids, arrays.lengths_to_offsets(lengths)),
            }
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each whole ``text``, append ``end_id``, and split every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). ``tokenizer_path`` is a local JSON
    file in the ``tokenizers`` library's format; it is a few megabytes and is broadcast.

    Every row is treated as a document, even with a null or duplicate id. A null text produces only
    ``end_id``.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    return documents.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        partial(
            _tokenize_and_split,
            shared=tokenizer_broadcast,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
