"""Run user-defined map and reduce functions on Spark.

Both are plain Python functions that yield zero or more output rows as tuples::

    def mapper(doc_id, text):       # the columns of one record
        for word in text.split():
            yield word, doc_id

    def reducer(word, doc_ids):     # one key and all its values
        yield word, len(doc_ids)

Single-column keys and values are passed as is; multi-column ones are passed as tuples.

A reducer receives all values for a key in one call, as a memory-bounded ``GroupedValues``
collection. Arrays are converted to lists, and maps and structs to dicts. Duplicate values are
pre-aggregated in parallel and shuffled as one row with a count. If a key can have too many
*distinct* values for one task, use a ``Combiner`` to partially aggregate them first.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from tallyhouse.operators.ordering import get_block_id
from tallyhouse.operators.values import GroupedValues
from tallyhouse.session import as_struct_type, to_record_batch, get_shuffle_partitions

ROWS_PER_BATCH = 10_000
ROWS_PER_COUNT_BATCH = 50_000
ROWS_PER_MAP_SIDE_COMBINE = 1_000_000

_COUNT_COL = "_copies"
_RUN_START_COL = "_start"
_PART_COL = "_part"

Mapper = Callable[..., Iterable[Sequence]]
Reducer = Callable[[Any, GroupedValues], Iterable[Sequence]]


class Combiner(NamedTuple):
    """Aggregates one bucket of a key's values into partial results that match ``schema``.

    ``function`` is called like a reducer, on many buckets in parallel, and the reducer then
    receives the partial results. Equal values always share a bucket. With an order column, a bucket
    is instead a range of consecutive rows, and the partial results reach the reducer in order.

    In ``map_reduce``, setting ``map_side`` runs the combiner in the map task, which saves a
    shuffle. A bucket then holds the mapper output for a batch of whole records, in emission order;
    equal values from different records may end up in different buckets.
    """

    function: Reducer
    schema: StructType | str
    map_side: bool = False


def _has_mutable_fields(fields: Iterable[StructField]) -> bool:
    return any(
        isinstance(field.dataType, (ArrayType, MapType, StructType)) for field in fields
    )


def _is_orderable(data_type: DataType) -> bool:
    """Check whether Spark can sort and group by a type, i.e. it contains no map."""
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType)


def _to_python(column: pa.Array) -> list:
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist(maps_as_pydicts="strict")


def _key_to_python(column: pa.Array) -> list:
    """Convert like ``_to_python``, normalizing NaNs to a single object so they group together."""
    values = _to_python(column)
    if pa.types.is_floating(column.type):
        return [value if value == value else math.nan for value in values]
    return values


def _zip_columns(columns: Sequence[list], num_rows: int) -> Iterable:
    if not columns:
        return repeat((), num_rows)
    return columns[0] if len(columns) == 1 else zip(*columns)


def _map_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``partition_func`` to each partition and emit the rows it yields as Arrow batches."""
    schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = partition_func(batches)
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield to_record_batch(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*map(_to_python, batch.columns)) for batch in batches
    )


def _iter_mapped_rows(
    mapper: Mapper, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    # Inside a generator, a StopIteration from the mapper is an error and not the end of the input.
    return chain.from_iterable(mapper(*record) for record in _iter_records(batches))


def flat_map(records: DataFrame, mapper: Mapper, schema: StructType | str) -> DataFrame:
    """Call ``mapper`` with the columns of each record. Any exception it raises fails the job."""
    return _map_partitions(records, partial(_iter_mapped_rows, mapper), schema)


def _count_equal_rows(records: DataFrame) -> DataFrame:
    if not _is_orderable(records.schema):
        return records.withColumn(_COUNT_COL, lit(1))
    return records.groupBy(records.columns).agg(F.count("*").alias(_COUNT_COL))


def _map_and_count(records: DataFrame, mapper: Mapper, schema: StructType) -> DataFrame:
    """Map records and count duplicate rows, avoiding a shuffle if they are hashable in Python."""
    if _has_mutable_fields(schema):
        return _count_equal_rows(flat_map(records, mapper, schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = map(tuple, _iter_mapped_rows(mapper, batches))
        while counts := Counter(islice(rows, ROWS_PER_COUNT_BATCH)):
            yield from ((*row, count) for row, count in counts.items())

    return _map_partitions(
        records, map_partition, StructType([*schema]).add(_COUNT_COL, "long")
    )


def _map_and_combine(
    records: DataFrame, mapper: Mapper, schema: StructType, combiner: Combiner
) -> DataFrame:
    """Map records and combine each key's values in the same task, using a bounded buffer."""
    key_field, *value_fields = schema
    if _has_mutable_fields([key_field]):
        raise ValueError("A combiner on the map side needs a key that is not nested")
    is_mutable = _has_mutable_fields(value_fields)
    get_value = itemgetter(1) if len(value_fields) == 1 else lambda row: tuple(row[1:])

    def combine_buffer(buffer: dict[Any, list]) -> Iterator[tuple]:
        for key, values in buffer.items():
            runs = zip(values, repeat(1), repeat(None))
            for value in combiner.function(key, GroupedValues(runs, is_mutable)):
                yield key, *value, 1

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer, num_buffered = defaultdict(list), 0
        for record in _iter_records(batches):
            for row in mapper(*record):
                buffer[row[0]].append(get_value(row))
                num_buffered += 1
            if num_buffered >= ROWS_PER_MAP_SIDE_COMBINE:
                yield from combine_buffer(buffer)
                buffer, num_buffered = defaultdict(list), 0
        yield from combine_buffer(buffer)

    partial_schema = StructType([key_field, *as_struct_type(combiner.schema)]).add(
        _COUNT_COL, "long"
    )
    return _map_partitions(records, map_partition, partial_schema)


def _run_length_encode(
    records: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Run-length encode each key's values within each block of an integer order column."""
    df = records.withColumnRenamed(order_by, _RUN_START_COL)
    if not (
        isinstance(df.schema[_RUN_START_COL].dataType, IntegralType)
        and _is_orderable(df.schema)
    ):
        return df.withColumn(_COUNT_COL, lit(1))
    window = Window.partitionBy(*keys, "_block").orderBy(_RUN_START_COL)
    value = struct(*df.drop(_RUN_START_COL).columns)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumn("_block", get_block_id(_RUN_START_COL)).withColumns(
        {
            "_row": row_number().over(window),
            "_end": F.count("*").over(unbounded_window) + 1,
            "_repeats": lag(value).over(window).eqNullSafe(value),
        }
    )
    run_length = coalesce(lead("_row").over(window), "_end") - col("_row")
    return numbered.where(~col("_repeats")).select(
        *df.columns, run_length.alias(_COUNT_COL)
    )


def _get_value_columns(runs: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in runs.columns if name not in (*keys, _COUNT_COL, _RUN_START_COL)
    ]


def _reduce(
    runs: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reduce runs of ``_COUNT_COL`` records each, ordered by ``_RUN_START_COL`` if present."""
    value_cols = _get_value_columns(runs, keys)
    is_ordered = _RUN_START_COL in runs.columns
    value_schema = runs.select(value_cols).schema
    is_mutable = _has_mutable_fields(value_schema)

    def iter_keyed_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        batch_keys = _zip_columns(
            [_key_to_python(batch[name]) for name in keys], len(batch)
        )
        batch_values = _zip_columns(
            [_to_python(batch[name]) for name in value_cols], len(batch)
        )
        run_starts = _to_python(batch[_RUN_START_COL]) if is_ordered else repeat(None)
        return zip(
            batch_keys, zip(batch_values, _to_python(batch[_COUNT_COL]), run_starts)
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for key, group in groupby(
            chain.from_iterable(map(iter_keyed_runs, batches)), itemgetter(0)
        ):
            yield from reducer(
                key, GroupedValues(map(itemgetter(1), group), is_mutable)
            )

    partitioning = keys if num_partitions is None else [num_partitions, *keys]
    sortable_cols = value_cols if _is_orderable(value_schema) else []
    sort_cols = [*keys, _RUN_START_COL] if is_ordered else [*keys, *sortable_cols]
    return _map_partitions(
        runs.repartition(*partitioning).sortWithinPartitions(sort_cols),
        reduce_partition,
        schema,
    )


def _combine(
    runs: DataFrame, keys: Sequence[str], combiner: Combiner | None
) -> DataFrame:
    """Split each key's values into buckets and partially aggregate each with the combiner."""
    if combiner is None:
        return runs
    if combiner.map_side:
        raise ValueError("Only map_reduce has a map side")
    is_ordered = _RUN_START_COL in runs.columns
    schema = StructType([*runs.select(*keys).schema, *as_struct_type(combiner.schema)])
    if is_ordered:
        bucket = get_block_id(_RUN_START_COL)
        schema.add(
            _RUN_START_COL, StructType().add("part", "long").add("index", "long")
        )
    else:
        num_buckets = get_shuffle_partitions(runs.sparkSession)
        row = struct(*keys, *_get_value_columns(runs, keys))
        hash_input = row if _is_orderable(runs.schema) else row.cast("string")
        bucket = pmod(xxhash64(hash_input), lit(num_buckets))

    def combine_bucket(key_and_bucket: tuple, values: GroupedValues) -> Iterator[tuple]:
        *key, bucket_id = key_and_bucket
        combined = combiner.function(key[0] if len(key) == 1 else tuple(key), values)
        for index, value in enumerate(combined):
            yield (*key, *value, (bucket_id, index)) if is_ordered else (*key, *value)

    partials = _reduce(
        runs.withColumn(_PART_COL, bucket), [*keys, _PART_COL], combine_bucket, schema
    )
    return partials.withColumn(_COUNT_COL, lit(1))


def reduce_groups(
    records: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    schema: StructType | str,
    order_by: str | None = None,
    num_partitions: int | None = None,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Call ``reducer`` once per key with all its values. The reducer need not be associative.

    The values are all columns other than ``keys`` and ``order_by``, and may be of any type. They
    are sorted ascending by ``order_by`` if given, otherwise by value; without ``order_by``, values
    that contain a map have no defined order. Null keys form their own group. ``num_partitions``
    does not affect the result.
    """
    if not keys:
        raise ValueError("Name at least one key column")
    if order_by is None:
        runs = _count_equal_rows(records)
    else:
        runs = _run_length_encode(records, keys, order_by)
    return _reduce(
        _combine(runs, keys, combiner), keys, reducer, schema, num_partitions
    )


def map_reduce(
    records: DataFrame,
    mapper: Mapper,
    mapped_schema: StructType | str,
    reducer: Reducer,
    output_schema: StructType | str,
    num_partitions: int | None = None,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Map every record, then reduce by the first column of ``mapped_schema``."""
    schema = as_struct_type(mapped_schema)
    keys = schema.names[:1]
    if combiner is not None and combiner.map_side:
        runs = _map_and_combine(records, mapper, schema, combiner)
    else:
        runs = _combine(_map_and_count(records, mapper, schema), keys, combiner)
    return _reduce(runs, keys, reducer, output_schema, num_partitions)
