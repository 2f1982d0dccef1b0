"""Exact top-k item co-occurrence, computed as the largest entries in each row of A^T A.

A is the sparse binary basket-by-item matrix. Items are encoded as integers and hashed into g
groups, which partition A^T A into g(g + 1)/2 tiles. Each tile receives every basket's items from
its two groups, counts co-occurrences in numpy, and returns only the top k cells of each row.

An entry of A is shuffled once per group represented in its basket. That is at most g times (about
the square root of twice the tile count) and at most the basket size. With many tiles, a small
basket therefore shuffles about as many codes as it has item pairs, packed into arrays. This is
unavoidable, since an exact count has to colocate every pair.

Enumerating pairs is quadratic in basket size, so large baskets are handled separately. Within a
tile, each item's large-basket membership is stored as a variable-length bitmask, and the number of
large baskets two items share is the popcount of their masks' intersection. Ties go to the lower
item, so among items with the same mask only the lowest few can reach a top k through large baskets
alone. Only those candidates are paired with the items of a large basket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.folders import materialize, materialize_all
from tallyhouse.operators.keys import top_per_key
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions

# Baskets with more items than this are counted with bitmasks.
LARGE_BASKET = 1000
# Multiplications per tile, which limits a tile's memory use to a few hundred megabytes.
PRODUCTS_PER_TILE = 4_000_000

# Intermediate arrays are many times larger than their input. To bound memory, a tile is read in
# chunks, its counts are bucketed by item, and its top k cells are selected in multiple passes.
_ENTRIES_AT_ONCE = 250_000
_LANES = 16
_MASK_BYTES_AT_ONCE = 2**25
_WORKING_BYTES_PER_CELL = 128
_CELLS = pa.schema(dict.fromkeys(["item", "other", "shared"], pa.int64()))


def _hash_to_group(codes: np.ndarray, groups: int) -> np.ndarray:
    return (codes.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 33).astype(
        np.int64
    ) % groups


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _find_equal_ranges(
    keys: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and number of matches for each key in a sorted array."""
    starts = np.searchsorted(sorted_values, keys)
    return starts, np.searchsorted(sorted_values, keys, "right") - starts


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose element sizes each sum to about ``_ENTRIES_AT_ONCE``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _ENTRIES_AT_ONCE)) + 1
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(sizes)]))


class _Entries(NamedTuple):
    """Non-zero entries of A, sorted by basket."""

    baskets: np.ndarray
    items: np.ndarray

    def where(self, selector: np.ndarray | slice) -> _Entries:
        return _Entries(self.baskets[selector], self.items[selector])

    def cells(self, right: _Entries, shared: int) -> pa.Table:
        """Join with ``right`` on basket, returning one cell with count ``shared`` per match."""
        starts, counts = _find_equal_ranges(self.baskets, right.baskets)
        columns = (
            np.repeat(self.items, counts),
            right.items[_concat_ranges(starts, counts)],
        )
        return pa.table([*columns, np.full(counts.sum(), shared)], schema=_CELLS)


def _pack_baskets_by_tile(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Pack baskets and large-basket shards into one row per tile. Large baskets have negative IDs."""
    for batch in batches:
        all_rows = pc.list_parent_indices(batch["items"]).to_numpy()
        all_items = batch["items"].flatten().to_numpy()
        large_ids = batch["giant"].to_numpy()
        sizes = np.bincount(all_rows, minlength=len(batch))
        cumulative_size = np.cumsum(
            sizes * np.where(large_ids < 0, groups, np.minimum(sizes, groups))
        )
        boundaries = (
            np.flatnonzero(np.diff(cumulative_size[all_rows] // _ENTRIES_AT_ONCE)) + 1
        )
        for rows, items in zip(
            np.split(all_rows, boundaries), np.split(all_items, boundaries)
        ):
            item_groups = _hash_to_group(items, groups)
            shard_rows = np.unique(rows[large_ids[rows] < 0])
            # A shard cannot tell which groups the rest of its basket has, so pair it with all groups.
            shard_keys = _concat_ranges(
                shard_rows * groups, np.full(len(shard_rows), groups)
            )
            row_group_keys = np.unique(
                np.concatenate([rows * groups + item_groups, shard_keys])
            )
            starts, counts = _find_equal_ranges(rows, row_group_keys // groups)
            indices = np.repeat(np.arange(len(rows)), counts)
            other_groups = row_group_keys[_concat_ranges(starts, counts)] % groups
            tiles = np.minimum(
                item_groups[indices], other_groups
            ) * groups + np.maximum(item_groups[indices], other_groups)
            order = np.argsort(tiles, kind="stable")
            tiles, offsets = np.unique(tiles[order], return_index=True)
            to_lists = partial(pa.ListArray.from_arrays, np.append(offsets, len(order)))
            baskets = np.where(large_ids[rows] < 0, large_ids[rows], rows)
            indices = indices[order]
            yield pa.record_batch(
                {
                    "tile": tiles,
                    "baskets": to_lists(baskets[indices]),
                    "items": to_lists(items[indices]),
                }
            )


def _sum_cells(*cells: pa.Table) -> pa.Table:
    grouped = pa.concat_tables(cells).group_by(["item", "other"], use_threads=False)
    sums = grouped.aggregate([("shared", "sum")])
    return pa.table([sums["item"], sums["other"], sums["shared_sum"]], schema=_CELLS)


def _partition_by_item(cells: pa.Table, num_partitions: int) -> Iterator[pa.Table]:
    """Lazily partition cells by ``item % num_partitions``, in partition order."""
    partition_ids = (cells["item"].to_numpy() % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    return (
        cells.filter(partition_ids == partition_id)
        for partition_id in range(num_partitions)
    )


class _CellAccumulator:
    """Running cell counts, bucketed by item and aggregated one bucket at a time to bound memory."""

    def __init__(self) -> None:
        self._lanes = [[_CELLS.empty_table()] for _ in range(_LANES)]

    def add(self, cells: pa.Table) -> None:
        for bucket, bucket_cells in zip(self._lanes, _partition_by_item(cells, _LANES)):
            bucket.append(bucket_cells)
            if sum(map(len, bucket[1:])) > max(len(bucket[0]), _ENTRIES_AT_ONCE // 4):
                bucket[:] = [_sum_cells(*bucket)]

    def cells(self) -> pa.Table:
        for bucket in self._lanes:
            bucket[:] = [_sum_cells(*bucket)]
        return pa.concat_tables(bucket[0] for bucket in self._lanes)


class _LargeBasketMasks:
    """Per-item bitmasks recording which of ``large_baskets`` contain the item."""

    def __init__(self, entries: _Entries, large_baskets: np.ndarray) -> None:
        self._items, rows = np.unique(entries.items, return_inverse=True)
        # The last row stays all zeros and is the mask for items that are in no large basket.
        self._bits = np.zeros(
            (len(self._items) + 1, len(large_baskets) // 8 + 1), np.uint8
        )
        byte, bit = np.divmod(np.searchsorted(large_baskets, entries.baskets), 8)
        np.bitwise_or.at(self._bits, (rows, byte), (1 << bit).astype(np.uint8))

    def of(self, items: pa.ChunkedArray) -> np.ndarray:
        return self._bits[
            pc.index_in(items, pa.array(self._items)).fill_null(-1).to_numpy()
        ]

    def leaders(self, limit: int) -> np.ndarray:
        """Return the lowest ``limit`` item codes for each distinct mask."""
        mask_ids = np.unique(self._bits[:-1], axis=0, return_inverse=True)[1]
        order = np.argsort(mask_ids, kind="stable")
        return self._items[order[_positions_within_runs(mask_ids[order]) < limit]]


def _top_k_cells(
    cells: pa.Table, left: _Entries, right: _Entries, k: int
) -> Iterator[pa.RecordBatch]:
    """Add the large-basket counts from ``left`` and ``right``, and yield each item's top k cells."""
    large_baskets = np.intersect1d(left.baskets, right.baskets)
    left, right = (
        side.where(np.isin(side.baskets, large_baskets)) for side in (left, right)
    )
    left_masks = _LargeBasketMasks(left, large_baskets)
    right_masks = _LargeBasketMasks(right, large_baskets)
    # Keep k + 1 candidates per mask, since one of them may be the item itself.
    candidates = right.where(np.isin(right.items, right_masks.leaders(k + 1)))
    max_cells = (
        len(cells) + _find_equal_ranges(left.baskets, candidates.baskets)[1].sum()
    )
    num_passes = (
        max_cells
        * (len(large_baskets) // 8 + _WORKING_BYTES_PER_CELL)
        // _MASK_BYTES_AT_ONCE
        + 1
    )
    for pass_index, chunk in enumerate(_partition_by_item(cells, num_passes)):
        if len(large_baskets):
            chunk = _sum_cells(
                chunk,
                left.where(left.items % num_passes == pass_index).cells(candidates, 0),
            )
        chunk = chunk.filter(pc.not_equal(chunk["item"], chunk["other"]))
        item, other, shared = (column.to_numpy() for column in chunk.columns)
        shared_bits = left_masks.of(chunk["item"]) & right_masks.of(chunk["other"])
        shared = shared + np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        order = np.lexsort((other, -shared, item))
        top_k = order[_positions_within_runs(item[order]) < k]
        yield pa.record_batch([item[top_k], other[top_k], shared[top_k]], schema=_CELLS)


def _multiply_tile(
    tile: int, batches: Iterator[pa.RecordBatch], groups: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top k cells per item, counting incrementally so frequent items add no memory."""

    def split_by_group(baskets: np.ndarray, items: np.ndarray) -> list[_Entries]:
        entries = _Entries(baskets, items).where(np.argsort(baskets, kind="stable"))
        return [
            entries.where(_hash_to_group(entries.items, groups) == n)
            for n in divmod(tile, groups)
        ]

    accumulator = _CellAccumulator()
    large_entries = []
    for batch in batches:
        for row_slice in _chunk_slices(pc.list_value_length(batch["items"]).to_numpy()):
            chunk = batch[row_slice]
            baskets, items = (
                chunk[name].flatten().to_numpy() for name in ("baskets", "items")
            )
            large_entries.append(np.array([baskets, items])[:, baskets < 0])
            basket_ids = baskets + (
                pc.list_parent_indices(chunk["items"]).to_numpy() << 32
            )
            left, right = split_by_group(basket_ids[baskets >= 0], items[baskets >= 0])
            for entry_slice in _chunk_slices(
                _find_equal_ranges(left.baskets, right.baskets)[1]
            ):
                accumulator.add(left.where(entry_slice).cells(right, 1))
    cells, (left, right) = accumulator.cells(), split_by_group(
        *np.hstack(large_entries)
    )
    pa.default_memory_pool().release_unused()
    yield from _top_k_cells(cells, left, right, k)
    if tile // groups != tile % groups:
        transposed = pa.table(
            [cells["other"], cells["item"], cells["shared"]], schema=_CELLS
        )
        yield from _top_k_cells(transposed, right, left, k)


def partition_into_tiles(
    links: DataFrame, large_basket: int, products_per_tile: int
) -> tuple[DataFrame, DataFrame, int]:
    """Assign distinct (``basket``, ``item``) rows to tiles.

    Returns the packed rows to shuffle, the item-to-code mapping, and the number of groups g.
    """
    size = col("count")
    unique_id = monotonically_increasing_id()
    codes, sizes = materialize_all(
        codes=links.select("item")
        .distinct()
        .orderBy("item")
        .withColumn("code", unique_id),
        sizes=links.groupBy("basket").count().withColumn("giant", -1 - unique_id),
    )
    num_products = sizes.agg(
        F.sum(size.cast("double") * least(size, lit(large_basket)))
    ).first()[0]
    cores = links.sparkSession.sparkContext.defaultParallelism
    groups = math.ceil(math.sqrt(max(cores, (num_products or 0) / products_per_tile)))

    encoded = lookup_join(links, codes, "item", spread_by="basket")
    large_baskets = sizes.where(size > large_basket)
    flagged = lookup_join(
        encoded, large_baskets, "basket", spread_by="code", how="left", count_on=links
    )
    shard_id = pmod(xxhash64("code"), ceil(size / large_basket))
    shards = flagged.groupBy(
        "basket", coalesce("giant", lit(0)).alias("giant"), shard_id
    )
    item_lists = shards.agg(collect_list("code").alias("items")).select(
        "giant", "items"
    )
    schema = "tile bigint, baskets array<bigint>, items array<bigint>"
    return (
        item_lists.mapInArrow(partial(_pack_baskets_by_tile, groups=groups), schema),
        codes,
        groups,
    )


def top_cooccurring_items(
    entries: DataFrame,
    basket: str,
    item: str,
    k: int,
    large_basket: int = LARGE_BASKET,
    products_per_tile: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return, for each ``item``, the ``k`` ``other`` items with the most ``shared`` baskets.

    ``position`` is the 1-based rank, with ties going to the lower item. Duplicates are ignored.
    """
    spark = entries.sparkSession
    pairs = entries.select(col(basket).alias("basket"), col(item).alias("item"))
    links = materialize(pairs.dropna().distinct(), "links")
    tile_rows, codes, groups = partition_into_tiles(
        links, large_basket, products_per_tile
    )

    def multiply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _multiply_tile(key[0].as_py(), batches, groups, k)

    # Tiles are compute-heavy relative to their size, so Spark must not coalesce the partitions.
    num_tasks = min(
        groups**2,
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    tiles = tile_rows.repartition(num_tasks, "tile").groupBy("tile")
    top_k_per_tile = tiles.applyInArrow(
        multiply, "item bigint, other bigint, shared bigint"
    )
    top_k = top_per_key(top_k_per_tile, ["item"], [desc("shared"), "other"], k)
    encoded = top_k.withColumnsRenamed({"item": "code", "other": "other_code"})
    decoded = encoded.join(codes.hint("merge"), "code")
    decoded = decoded.join(
        codes.toDF("other", "other_code").hint("merge"), "other_code"
    )
    return decoded.select("item", "position", "other", "shared")
