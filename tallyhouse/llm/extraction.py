"""Extract the main text of web pages, using suffix arrays over each host's pages.

A host's pages are concatenated into one token stream, with each block's words wrapped in marker
tokens for its slot (its position in the markup). The stream's suffix array shows which long n-grams
occur on several distinct pages. Blocks covered by those n-grams are site boilerplate and are
removed; text unique to a page is kept. Duplicate pages share an edition (a hash of the host and
main content) and are counted once.

Only one shard of the stream is in memory at a time. Counts are aggregated across shards before any
block is classified, so each page is compared with its whole host regardless of shard boundaries.

Markup covers the cases that repetition cannot: blocks marked up as boilerplate are removed even
from a host's only page, and text marked up as the article needs stronger evidence to be removed.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import estimate_num_partitions, store, sanitize_text
from tallyhouse.llm.html_blocks import (
    ARTICLE,
    UNMARKED,
    main_content_mask,
    parse_blocks,
    stable_hash,
)
from tallyhouse.llm.run_counts import (
    COUNTS_SCHEMA,
    aggregate_counts,
    bucket_counts,
    lookup_totals,
)
from tallyhouse.llm.suffixes import suffix_array
from tallyhouse.llm.words import Words, ngram_hashes, rolling_reduce
from tallyhouse.operators.skew import join_to_summary
from tallyhouse.session import get_shuffle_partitions

# A shard is flushed when it reaches either limit. The limits bound memory and do not affect results.
SHARD_PAGES = 128
SHARD_CHARACTERS = 2**22

# The n-gram hashes are larger than the pages, so they are shuffled in several passes, and each
# pass's shuffle data is freed when it finishes.
_TURNS = 3
_BUCKET_RUNS = 2**20
# Pages sampled per range partition to choose the boundaries. Only affects partition balance.
_DRAWN_PER_RANGE = 50

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Minimum fraction of a block's words that repeated n-grams must cover.
_COVERED = 0.8
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "host": pa.int64(),
    "edition": pa.int64(),
    "slots": pa.list_(pa.int64()),
    "zones": pa.list_(pa.int8()),
    "is_own": pa.list_(pa.bool_()),
}
_PAGES = pa.schema(_PAGE_FIELDS | {"texts": pa.list_(pa.string())})
_PARSED = pa.schema(
    _PAGE_FIELDS
    | {"packed": pa.binary(), "text_bytes": pa.int64(), "characters": pa.int64()}
    | {"salt": pa.int64(), "range": pa.int32()}
)
_SHARDS = pa.schema({"tokens": pa.int64(), "content": pa.binary()})
_SLOT_USE = pa.struct(
    dict.fromkeys(["slot", "edition", "words", "repeated"], pa.int64())
)
_MEASURED = pa.schema(
    {"shard": pa.int64(), "support": pa.binary(), "uses": pa.list_(_SLOT_USE)}
)
_RESULT = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_repeated_words": pa.int64(),
        "n_marked_words": pa.int64(),
    }
)


class _BoilerplateThresholds(NamedTuple):
    """Thresholds for classifying a repeated block as boilerplate.

    Either the block occurs on at least ``pages`` pages and on more than ``share`` of the host's
    pages, or its slot occurs on at least ``pages`` pages and more than ``share`` of the slot's
    words are repeated.
    """

    pages: int
    share: float


_UNDECLARED = _BoilerplateThresholds(pages=2, share=0.5)
_DECLARED = _BoilerplateThresholds(pages=5, share=0.8)


def _index_ngrams(
    tokens: np.ndarray, pages: np.ndarray, run: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram starting at each token, and the ids deduplicated per page."""
    order, lcp = suffix_array(tokens, run)
    ngram_ids = np.empty(len(tokens), np.int64)
    ngram_ids[order] = np.cumsum(lcp < run)
    pairs = np.sort(ngram_ids << 32 | pages)
    pairs = pairs[arrays.mark_run_starts(pairs)]
    return ngram_ids, pairs >> 32


def count_pages_sharing_ngrams(
    tokens: np.ndarray, pages: np.ndarray, run: int, totals: np.ndarray | int = 0
) -> np.ndarray:
    """Return, for each token, the highest distinct page count of any n-gram that contains it.

    ``run`` is the n-gram length. ``totals`` holds the global counts of n-grams that also occur on
    pages outside this input, at the position of each n-gram's first token.
    """
    ngram_ids, page_ngram_ids = _index_ngrams(tokens, pages, run)
    counts = np.maximum(np.bincount(page_ngram_ids)[ngram_ids], totals)
    return rolling_reduce(np.pad(counts, (run - 1, 0)), run, np.maximum)


class _Shard:
    """The concatenated blocks of a batch of pages, sorted by host and edition."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.number = row["shard"][0].as_py()
        content = row["content"][0].as_py()
        options = pa.ipc.IpcReadOptions(use_threads=False)
        self.rows = pa.ipc.open_stream(content, options=options).read_next_batch()
        self.bounds = self.rows["texts"].offsets.to_numpy()
        self.zones = self.rows["zones"].flatten().to_numpy()
        self.is_own = self.rows["is_own"].flatten().to_numpy(zero_copy_only=False)
        self._words = Words(self.rows["texts"].flatten())
        self.sizes = self._words.counts
        self._pages = arrays.lengths_to_segment_ids(np.diff(self.bounds))
        self._hosts, self._editions = (
            self.rows["host"].to_numpy(),
            self.rows["edition"].to_numpy(),
        )
        # Slot and word hashes are salted with the host hash so they never match across hosts.
        slots = self.rows["slots"].flatten().to_numpy() ^ self._hosts[self._pages]
        self._slots = arrays.mix64(slots).view(np.int64)

    def _stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token stream, each token's edition index, and the word token positions."""
        starts = arrays.lengths_to_offsets(self.sizes + 2)
        page_ends = starts[self.bounds[1:]] + np.arange(len(self._editions))
        starts = starts[:-1] + self._pages
        tokens = np.empty(page_ends[-1] + 1, np.uint64)
        tokens[starts], tokens[starts + self.sizes + 1] = self._slots, ~self._slots
        word_positions = arrays.ranges(starts + 1, self.sizes)
        hosts = np.repeat(self._hosts[self._pages], self.sizes).view(np.uint64)
        tokens[word_positions] = self._words.hashes() ^ hosts
        # End each page with a sentinel token that is unique across all shards.
        tokens[page_ends] = np.array(
            [stable_hash(self.number, end) for end in page_ends.tolist()]
        )
        editions = np.cumsum(arrays.mark_run_starts(self._editions)) - 1
        return (
            tokens,
            np.repeat(editions, np.diff(page_ends, prepend=-1)),
            word_positions,
        )

    def count_runs(self, run: int, turn: int, buckets: int) -> pa.RecordBatch:
        """Count the editions in this shard that contain each n-gram assigned to pass ``turn``.

        Only the first and last editions can span other shards, so each gets its own group. All
        editions in between form a single group, keyed by the first of them.
        """
        tokens, editions, _ = self._stream()
        hashes = ngram_hashes(np.pad(tokens, (0, run - 1)), run)
        selected = np.flatnonzero(hashes % _TURNS == turn)
        selected = selected[np.argsort(hashes[selected], kind="stable")]
        selected = selected[
            arrays.mark_run_starts(hashes[selected], editions[selected])
        ]
        ngrams = hashes[selected]
        edition_idx = editions[selected]
        edition_ids = self._editions[arrays.mark_run_starts(self._editions)]
        groups = edition_ids[
            np.where(
                edition_idx == editions[-1], edition_idx, np.minimum(edition_idx, 1)
            )
        ]
        offsets = arrays.run_offsets(arrays.mark_run_starts(ngrams, groups))
        groups = groups[offsets[:-1]]
        ngrams = ngrams[offsets[:-1]]
        return bucket_counts(self.number, groups, ngrams, np.diff(offsets), buckets)

    def support(self, run: int, totals: pa.Table) -> np.ndarray:
        """Return, for each block, the number of distinct pages on which most of its words recur."""
        tokens, editions, word_positions = self._stream()
        hashes = ngram_hashes(np.pad(tokens, (0, run - 1)), run)
        counts = count_pages_sharing_ngrams(
            tokens, editions, run, lookup_totals(totals, hashes)
        )[word_positions]
        sorted_counts = (
            np.sort(arrays.lengths_to_segment_ids(self.sizes) << 32 | counts)
            & 0xFFFFFFFF
        )
        return sorted_counts[
            self._words.bounds[1:] - np.ceil(_COVERED * self.sizes).astype(np.int64)
        ]

    def slot_uses(self, support: np.ndarray) -> pa.StructArray:
        """Aggregate total and repeated word counts by slot and edition.

        Each host is included as a pseudo-slot that occurs on all of its pages.
        """
        padding = (0, len(self._hosts))
        columns = [
            np.concatenate([self._slots, self._hosts]),
            np.concatenate([self._editions[self._pages], self._editions]),
            np.pad(self.sizes, padding),
            np.pad(self.sizes * (support > 1), padding),
        ]
        order = np.lexsort(columns[:2])
        slots, editions, *word_counts = (column[order] for column in columns)
        group_starts = np.flatnonzero(arrays.mark_run_starts(slots, editions))
        sums = (np.add.reduceat(counts, group_starts) for counts in word_counts)
        return pa.StructArray.from_arrays(
            [slots[group_starts], editions[group_starts], *sums], type=_SLOT_USE
        )

    def template(self, support: np.ndarray, slot_totals: pa.StructArray) -> np.ndarray:
        """Return a mask of the blocks that repeat often enough to be site boilerplate."""
        slot_ids, page_counts, words, repeated_words = (
            field.to_numpy() for field in slot_totals.flatten()
        )
        slot_idx = slot_ids.searchsorted(self._slots)
        host_page_counts = page_counts[slot_ids.searchsorted(self._hosts[self._pages])]
        repeated_share = repeated_words[slot_idx] / words[slot_idx]
        min_pages, min_share = np.where(
            (self.zones > UNMARKED)[:, None], _DECLARED, _UNDECLARED
        ).T
        is_sitewide = (support >= min_pages) & (support > min_share * host_page_counts)
        return is_sitewide | (
            (support > 1)
            & (page_counts[slot_idx] >= min_pages)
            & (repeated_share > min_share)
        )


def _parse(
    batches: Iterator[pa.RecordBatch], borders: Sequence[tuple] = ()
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "html"):
        rows = chunk.to_pylist()
        for row, blocks in zip(rows, parse_blocks([row["html"] for row in rows])):
            texts = [block.text for block in blocks]
            is_main_content = main_content_mask(blocks)
            encoded_text = "\n".join(texts).encode()
            row |= {
                # Count duplicate pages once, or a mirrored article would look like boilerplate.
                "edition": stable_hash(row["host"], *compress(texts, is_main_content)),
                "slots": [block.slot for block in blocks],
                "zones": [block.zone for block in blocks],
                "is_own": is_main_content,
                "packed": pa.compress(encoded_text, "zstd", asbytes=True),
                "text_bytes": len(encoded_text),
                "characters": len(row["html"]),
            }
            row["range"] = bisect(borders, (row["host"], row["edition"], row["salt"]))
        yield pa.RecordBatch.from_pylist(rows, _PARSED)


def _parse_and_range_partition(df: DataFrame, shard_pages: int) -> DataFrame:
    """Parse pages and range-partition them by host, edition and salt.

    Range partitioning keeps duplicate pages adjacent while still splitting a large host or edition.
    The boundaries come from a small sample, because letting Spark choose them would parse every
    page twice.
    """
    df, num_pages = (
        df.withColumn("salt", xxhash64("page_id", "url", "html")),
        df.count() or 1,
    )
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), math.ceil(num_pages / shard_pages)
    )
    schema = from_arrow_schema(_PARSED)
    boundaries = []
    if num_partitions > 1:
        sampled = df.sample(
            min(1.0, num_partitions * _DRAWN_PER_RANGE / num_pages), seed=0
        )
        keys = sorted(
            sampled.mapInArrow(_parse, schema)
            .select("host", "edition", "salt")
            .collect()
        )
        boundaries = [
            tuple(keys[len(keys) * i // num_partitions])
            for i in range(1, num_partitions)
            if keys
        ]
    parsed = df.mapInArrow(partial(_parse, borders=boundaries), schema)
    return parsed.drop("salt").repartitionById(num_partitions, "range")


def _pack_pages(rows: list[dict]) -> pa.RecordBatch:
    """Serialize parsed pages into a single row, since they compress better together."""
    num_tokens = 0
    for row in rows:
        encoded_text = pa.decompress(
            row["packed"], row["text_bytes"], "zstd", asbytes=True
        )
        row["texts"] = encoded_text.splitlines()
        num_tokens += encoded_text.count(b" ") + 3 * len(row["texts"]) + 1
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9), use_threads=False)
    with pa.ipc.new_stream(sink, _PAGES, options=options) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, _PAGES))
    return pa.record_batch([[num_tokens], [sink.getvalue().to_pybytes()]], _SHARDS)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_pages: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted pages into shards, flushing at the page limit or the character limit."""
    buffer, buffer_size = [], 0
    for chunk in arrays.chunks(batches, "packed"):
        for row in chunk.to_pylist():
            if len(buffer) >= shard_pages or buffer_size >= SHARD_CHARACTERS:
                yield _pack_pages(buffer)
                buffer, buffer_size = [], 0
            buffer.append(row)
            buffer_size += row["characters"] + 100
    if buffer:
        yield _pack_pages(buffer)


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], run: int, turn: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_rows(batches):
        yield _Shard(row).count_runs(run, turn, buckets)


def _compute_shard_stats(shards: DataFrame, run: int) -> DataFrame:
    """Compute each shard's host-wide block support and its slot usage."""
    num_buckets = estimate_num_partitions(shards, col("tokens"), _TURNS * _BUCKET_RUNS)

    def compute_pass_totals(turn: int) -> DataFrame:
        count_ngrams = partial(_count_ngrams, run=run, turn=turn, buckets=num_buckets)
        counts = shards.mapInArrow(count_ngrams, from_arrow_schema(COUNTS_SCHEMA))
        return store(aggregate_counts(counts, num_buckets), "run-totals")

    def compute_stats(row: pa.Table, totals: pa.Table) -> pa.Table:
        shard = _Shard(row)
        support = shard.support(run, totals)
        slot_usage = shard.slot_uses(support)
        usage_list = pa.ListArray.from_arrays([0, len(slot_usage)], slot_usage)
        return pa.table(
            [[shard.number], [support.tobytes()], usage_list], schema=_MEASURED
        )

    totals = reduce(DataFrame.unionByName, map(compute_pass_totals, range(_TURNS)))
    cogrouped = shards.groupBy("shard").cogroup(totals.groupBy("shard"))
    return store(
        cogrouped.applyInArrow(compute_stats, from_arrow_schema(_MEASURED)),
        "block-support",
    )


def _aggregate_slot_totals(shard_stats: DataFrame) -> DataFrame:
    """Return each shard's sorted slots with their host-wide page and word counts."""
    slot_usage = shard_stats.select("shard", inline("uses"))
    totals = slot_usage.groupBy("slot").agg(
        count_distinct("edition").alias("pages"),
        F.sum("words").alias("words"),
        F.sum("repeated").alias("repeated"),
        count("*").alias("uses"),
    )
    shard_slots = slot_usage.select("shard", "slot").distinct()
    joined = join_to_summary(
        shard_slots, store(totals, "slot-totals"), "slot", "shard", "uses"
    )
    sorted_totals = sort_array(
        collect_list(struct("slot", "pages", "words", "repeated"))
    )
    return joined.groupBy("shard").agg(sorted_totals.alias("slot_totals"))


def _extract_page_texts(shard: _Shard, boilerplate_mask: np.ndarray) -> Iterator[dict]:
    rows = shard.rows.select(["page_id", "url", "texts"]).to_pylist()
    for row, (start, end) in zip(rows, pairwise(shard.bounds)):
        word_counts = shard.sizes[start:end]
        is_main = shard.is_own[start:end]
        is_boilerplate = boilerplate_mask[start:end]
        is_article = ARTICLE in shard.zones[start:end]
        # An article that is mostly repeated text has been republished and is not boilerplate.
        if word_counts[is_main & ~is_boilerplate].sum() <= (
            word_counts[is_main & is_boilerplate].sum() if is_article else 0
        ):
            is_boilerplate = is_boilerplate & ~is_main
        text = " ".join(compress(row["texts"], is_main & ~is_boilerplate))
        yield row | {
            "text": text,
            "n_chars": len(text),
            "n_repeated_words": word_counts[is_boilerplate].sum(),
            "n_marked_words": word_counts[~is_main & ~is_boilerplate].sum(),
        }


def _remove_boilerplate(row: pa.Table, evidence: pa.Table) -> pa.Table:
    shard = _Shard(row)
    support = arrays.from_blobs(evidence["support"], np.int64)
    boilerplate_mask = shard.template(support, evidence["slot_totals"][0].values)
    return pa.Table.from_pylist(
        list(_extract_page_texts(shard, boilerplate_mask)), _RESULT
    )


def extract_main_text(
    pages: DataFrame, min_run: int = 8, shard_pages: int = SHARD_PAGES
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``, removing boilerplate.

    Returns ``page_id``, ``url``, ``text`` (the kept blocks joined by a single space), ``n_chars``,
    ``n_repeated_words`` (words dropped as repeated boilerplate) and ``n_marked_words`` (words
    dropped based on markup alone). Repetition is detected with n-grams of ``min_run`` tokens,
    counted across all pages of a host. ``shard_pages`` limits the number of pages per suffix array
    and does not affect the result.

    Each input row produces one output row, even if its id is null or duplicated. Null HTML yields
    empty text, and malformed HTML is parsed on a best-effort basis. Pages without a URL are treated
    as one host. Other columns are ignored. Empty input produces empty output.
    """
    if min_run < 1 or shard_pages < 1:
        raise ValueError("Runs and shards must not be empty")
    url = make_valid_utf8(col("url").cast("string"))
    host = xxhash64(lower(regexp_extract(sanitize_text("url"), _HOST, 1)))
    cleaned = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        sanitize_text("html"),
        host.alias("host"),
    )
    sharded = (
        _parse_and_range_partition(cleaned, shard_pages)
        .sortWithinPartitions("host", "edition")
        .mapInArrow(
            partial(_split_into_shards, shard_pages=shard_pages),
            from_arrow_schema(_SHARDS),
        )
    )
    shards = store(
        sharded.withColumn("shard", monotonically_increasing_id()), "page-shards"
    )
    shard_stats = _compute_shard_stats(shards, min_run)
    evidence = shard_stats.drop("uses").join(
        _aggregate_slot_totals(shard_stats).hint("merge"), "shard"
    )
    cogrouped = shards.groupBy("shard").cogroup(evidence.groupBy("shard"))
    return cogrouped.applyInArrow(_remove_boilerplate, from_arrow_schema(_RESULT))
