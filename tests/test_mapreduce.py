from __future__ import annotations

import copy
import math
import random
import statistics
from datetime import datetime
from decimal import Decimal
from itertools import groupby, islice

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import split_words
from tallyhouse.operators.mapreduce import Combiner, flat_map, map_reduce, reduce_groups
from tallyhouse.operators.values import MAX_RUNS_IN_MEMORY, GroupedValues
from tallyhouse.operators.words import word_count
from tallyhouse.queries.user_functions import compute_document_frequencies
from tallyhouse.session import create_local_df
from tests.support import create_lines_df, rows, count_shuffles, sort_rows


@pytest.fixture(autouse=True)
def tiny_batches(configure):
    """Use small Arrow batches so that groups span batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(scope="module")
def visits():
    """Return (key, position, value) rows sorted by position and spanning many blocks."""
    rng = random.Random(2)
    return [
        (
            rng.choice([None, 1, 1, 2]),
            i * 100_000,
            rng.choice(["a", "a", "a", "b", None]),
        )
        for i in range(400)
    ]


def create_visits_df(spark, visits):
    shuffled = random.Random(0).sample(visits, len(visits))
    return create_local_df(spark, shuffled, "key int, at bigint, value string")


def values_by_key(visits):
    return {
        key: [value for row_key, _, value in visits if row_key == key]
        for key in (None, 1, 2)
    }


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_map_reduce_word_count_matches_builtin_operator(spark, partitions):
    lines_df = create_lines_df(
        spark, ["The cat, the Hat", "to  be,\tor not TO be", " , 1,000 the. t,o"]
    )
    counts_df = map_reduce(
        lines_df,
        lambda _, line: [(word, 1) for word in split_words(line)],
        "word string, one int",
        lambda word, counts: [(word, sum(counts))],
        "word string, occurrences bigint",
        partitions,
    )
    assert rows(counts_df) == rows(word_count(lines_df))


def test_mapper_can_emit_array_values(spark):
    reduced_df = map_reduce(
        spark.range(6),
        lambda n: [(n % 2, [n // 4, 9])],
        "key long, pair array<long>",
        lambda key, pairs: [(key, list(pairs))],
        "key long, pairs array<array<long>>",
    )
    assert rows(reduced_df) == [(key, [[0, 9], [0, 9], [1, 9]]) for key in range(2)]


def test_combiner_preserves_result_and_adds_one_shuffle(spark):
    def build_job(combiner):
        return map_reduce(
            spark.range(500),
            lambda n: [(n % 3 == 0, n % 40)],
            "key boolean, value long",
            lambda key, values: [(key, sum(values))],
            "key boolean, total long",
            combiner=combiner,
        )

    baseline_df = build_job(None)
    combined_df = build_job(Combiner(lambda _, values: [(sum(values),)], "total long"))
    assert (count_shuffles(baseline_df), count_shuffles(combined_df)) == (1, 2)
    assert rows(baseline_df) == rows(combined_df)
    assert sum(total for _, total in rows(baseline_df)) == sum(
        n % 40 for n in range(500)
    )


def test_mapper_round_trips_native_python_values(spark):
    schema = (
        "n bigint, x double, s string, m decimal(5,2), t timestamp_ntz, a array<int>"
    )
    data = [
        (2**62 + 1, 0.5, "é", Decimal("1.25"), datetime(2024, 3, 1), [1, None]),
        (None,) * 6,
    ]
    duplicated_df = flat_map(
        create_local_df(spark, data, schema).coalesce(1), lambda *r: [r, r], schema
    )
    assert rows(duplicated_df) == sort_rows(data * 2)


@pytest.mark.parametrize(
    ("mapper", "complaint"),
    [
        (lambda n: [(1 // n,)], "ZeroDivisionError"),
        (lambda _: [next(iter([]))], "StopIteration"),
        (lambda _: [(1, 2)], "ValueError"),
    ],
    ids=["raises", "exhausts an iterator", "wrong width"],
)
def test_mapper_error_fails_job(spark, mapper, complaint):
    with pytest.raises(PythonException, match=complaint):
        flat_map(spark.range(3), mapper, "value long").collect()


def test_non_associative_reducer_receives_all_values(spark):
    df = spark.range(1000).select(
        (col("id") % 2).alias("a"),
        (col("id") % 3).alias("b"),
        (col("id") % 17).alias("v"),
    )

    def compute_median(key, values):
        group = list(values)
        yield *key, statistics.median(group), len(group)

    groups = {(a, b): [] for a in range(2) for b in range(3)}
    for n in range(1000):
        groups[n % 2, n % 3].append(n % 17)
    reduced_df = reduce_groups(
        df, ["a", "b"], compute_median, "a long, b long, median double, n long"
    )
    assert rows(reduced_df) == [
        row for key, group in groups.items() for row in compute_median(key, group)
    ]


def test_nan_keys_form_one_group_and_reducer_can_stop_early(spark):
    data = [(key, value) for key in (math.nan, 1.0, None) for value in range(20)]
    df = create_local_df(spark, data, "key double, value int")
    reduced_df = reduce_groups(
        df, ["key"], lambda _, values: [(list(islice(values, 2)),)], "lowest array<int>"
    )
    assert rows(reduced_df) == [([0, 1],)] * 3


@pytest.mark.parametrize("order_type", ["bigint", "double"])
def test_reducer_receives_values_and_runs_in_order(spark, visits, order_type):
    df = create_visits_df(spark, visits).withColumn("at", col("at").cast(order_type))

    def apply_reducer(reducer, schema):
        return rows(
            reduce_groups(df, ["key"], reducer, f"key int, {schema}", order_by="at")
        )

    value_lists = apply_reducer(
        lambda key, values: [(key, list(values))], "seen array<string>"
    )
    assert dict(value_lists) == values_by_key(visits)

    expected = []
    for key in (None, 1, 2):
        for value, group in groupby([v for v in visits if v[0] == key], lambda v: v[2]):
            run = list(group)
            expected.append((key, value, len(run), run[0][1]))
    runs = apply_reducer(
        lambda key, values: [(key, *run) for run in values.runs()],
        f"value string, copies int, start {order_type}",
    )
    assert runs == sort_rows(expected)


def test_combiner_pre_aggregates_hot_key(spark):
    df = spark.range(6000).select(
        lit("hot").alias("key"), (col("id") % 2000).alias("v")
    )
    distinct_combiner = Combiner(
        lambda _, values: [(sum(1 for _ in values.runs()),)], "distinct long"
    )

    def sum_partials(key, partials):
        counts = list(partials)
        yield key, sum(counts), len(counts)

    schema = "key string, distinct long, parts long"
    assert rows(
        reduce_groups(df, ["key"], sum_partials, schema, combiner=distinct_combiner)
    ) == [("hot", 2000, 8)]


def test_combiner_output_preserves_row_order(spark, visits):
    reduced_df = reduce_groups(
        create_visits_df(spark, visits),
        ["key"],
        lambda key, values: [(key, list(values))],
        "key int, seen array<string>",
        order_by="at",
        combiner=Combiner(lambda _, values: zip(values), "value string"),
    )
    assert dict(rows(reduced_df)) == values_by_key(visits)


def sum_then_count(key, values):
    yield key, str((sum(values), sum(1 for _ in values), len(values), 4 in values))


def sum_into_first_value(key, values):
    total, *rest = values
    for value in rest:
        total[0] += value[0]
    yield key, str((total, list(values)))


def drain_each_map(key, values):
    popped = sorted(value.popitem() for value in values)
    yield key, str((popped, sum(map(len, values))))


@pytest.mark.parametrize("order_by", [None, "at"])
@pytest.mark.parametrize(
    ("reducer", "kind", "values"),
    [
        (sum_then_count, "int", [2, 4, 4, 9]),
        (sum_into_first_value, "array<double>", [[1.0], [1.0], [1.0]]),
        (drain_each_map, "map<string, int>", [{"a": 1}, {"a": 1}, {"b": 2}]),
    ],
)
def test_values_support_len_repeated_iteration_and_mutation(
    spark, reducer, kind, values, order_by
):
    class DeepCopyIterable:
        def __len__(self):
            return len(values)

        def __iter__(self):
            return map(copy.deepcopy, values)

    data = [(1, position, value) for position, value in enumerate(values)]
    df = create_local_df(spark, data, f"key int, at long, value {kind}")
    df = df if order_by else df.drop("at")
    reduced_df = reduce_groups(df, ["key"], reducer, "key int, seen string", order_by)
    assert rows(reduced_df) == list(reducer(1, DeepCopyIterable()))


def test_spilled_values_support_interleaved_iterators():
    num_runs = 3 * MAX_RUNS_IN_MEMORY + 5
    values = GroupedValues(((n, 2, None) for n in range(num_runs)), is_mutable=False)
    assert len(values) == 2 * num_runs
    lookahead = islice(values, 2 * MAX_RUNS_IN_MEMORY, None)
    assert {later - earlier for earlier, later in zip(values, lookahead)} == {
        MAX_RUNS_IN_MEMORY
    }


@pytest.mark.parametrize("map_side", [False, True])
def test_mapper_and_combiner_support_map_type_values(spark, map_side):
    reduced_df = map_reduce(
        spark.range(100),
        lambda n: [("all", {"n": n % 10})],
        "key string, value map<string, long>",
        lambda key, sums: [(sum(sums), len(sums) > 1)],
        "total long, was_spread boolean",
        combiner=Combiner(
            lambda _, maps: [(sum(m["n"] for m in maps),)], "sum long", map_side
        ),
    )
    assert rows(reduced_df) == [(450, True)]


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_document_frequencies_with_hot_key_are_independent_of_partition_count(
    spark, partitions
):
    data = [(50 - i, f"hot w{i % 2} Hot") for i in range(40)] + [(99, None)]
    documents_df = create_local_df(spark, data, "doc_id long, text string")
    assert rows(compute_document_frequencies(documents_df, partitions)) == [
        ("hot", 80, 40, 11),
        ("w0", 20, 20, 12),
        ("w1", 20, 20, 11),
    ]
