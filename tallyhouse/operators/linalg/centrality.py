"""Power iteration on a sparse binary matrix, for score vectors too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit

from tallyhouse.folders import materialize
from tallyhouse.operators.skew import PART, ROWS_PER_PART, SkewedKeys
from tallyhouse.session import (
    cached,
    bind_to_session,
    clone_session,
    get_shuffle_partitions,
)

# Normalization commutes with multiplication, so it is deferred to the next checkpoint. Scores grow
# by at most a factor of the link count per iteration, so they cannot overflow within this interval.
# Each task reports to the driver on every step since the last checkpoint, so keep it short.
CHECKPOINT_INTERVAL = 2
# Tasks shrink to MIN_LINKS_PER_TASK to make use of idle cores, and otherwise target LINKS_PER_TASK.
MIN_LINKS_PER_TASK = 25_000
LINKS_PER_TASK = 500_000

# Every iteration has the same plan, sized and balanced up front, so replanning and recompiling each
# stage is pure overhead. These settings are applied to a separate session used for the iterations.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
}


def estimate_num_tasks(spark: SparkSession, links: int) -> int:
    """Return the number of tasks to use for each stage of the power iteration."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, links // MIN_LINKS_PER_TASK + 1
    )
    return min(
        get_shuffle_partitions(spark), max(usable_cores, links // LINKS_PER_TASK + 1)
    )


@contextmanager
def _cached_matvec(
    links: DataFrame, source: str, target: str, links_per_list: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sums, for each target, the ``score`` of its linked sources.

    The links are cached once as adjacency lists partitioned by the join key, so each multiplication
    shuffles only the score vectors. The lists of skewed keys are split across several tasks.
    """
    skewed_keys = SkewedKeys(links, [source], links_per_list)
    join_keys = [source, PART] if skewed_keys else [source]
    salted = skewed_keys.split(links, target)

    with cached(
        salted.groupBy(join_keys).agg(collect_list(target).alias("targets"))
    ) as adjacency:

        def multiply(scores: DataFrame) -> DataFrame:
            scores = skewed_keys.copy(scores) if skewed_keys else scores
            joined = adjacency.join(scores.hint("shuffle_hash"), join_keys)
            contributions = joined.select(explode("targets").alias(target), "score")
            return contributions.groupBy(target).agg(F.sum("score").alias("score"))

        yield multiply


def column_centrality(
    entries: DataFrame,
    row: str,
    column: str,
    iterations: int = 10,
    links_per_list: int = ROWS_PER_PART,
) -> DataFrame:
    """Score the columns of the binary matrix A that has a 1 for each distinct (row, column) entry.

    Scores start at 1. Each iteration computes A^T (A * scores) and normalizes it to sum to 1.
    Returns each ``column`` with its number of ``links`` and its final ``score``.
    """
    spark = entries.sparkSession
    links = materialize(entries.select(row, column).dropna().distinct(), "links")
    degrees = links.groupBy(column).agg(count("*").alias("links"))
    conf = _ITERATION_CONF | {
        "spark.sql.shuffle.partitions": estimate_num_tasks(spark, links.count())
    }
    links = bind_to_session(links, clone_session(spark, conf))
    scores = links.select(column).distinct().withColumn("score", lit(1.0))
    with (
        _cached_matvec(links, column, row, links_per_list) as propagate_to_rows,
        _cached_matvec(links, row, column, links_per_list) as propagate_to_columns,
    ):
        for iteration in range(1, iterations + 1):
            scores = propagate_to_columns(propagate_to_rows(scores))
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
                total = scores.agg(F.sum("score")).first()[0]
                scores = scores.withColumn("score", col("score") / (total or 1.0))
    return degrees.join(scores, column)
