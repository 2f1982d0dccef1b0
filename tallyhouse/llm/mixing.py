"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time is
the cumulative word count of its source divided by the source's weight. The mix is all queues sorted
by finish time and truncated at the budget. When a source is exhausted, its share is redistributed
to the remaining sources by weight. Based on Demers, Keshav and Shenker, "Analysis and Simulation of
a Fair Queueing Algorithm".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import deduplicate_by_key, store, sanitize_text
from tallyhouse.llm.ordered import with_running_totals
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.skew import join_to_summary

Weights = Mapping[str | None, float] | Sequence[float]


class Mix(NamedTuple):
    """The training order (``schedule``) and per-document sampling statistics (``documents``).

    ``schedule``: ``doc_id``, ``epoch`` (zero-based pass over the source), ``size``, ``finish``
    (virtual finish time) and ``position`` (word offset in the mix).

    ``documents``: ``doc_id``, ``size``, ``source_size``, ``target`` (the source's target word
    count), ``taken`` (words sampled, including repeats), ``copies`` and ``source``.
    """

    schedule: DataFrame
    documents: DataFrame


def _weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return get(weight_array, ((col("queue") - 1) % len(weights)).cast("int"))
    weight_expr = when(col("source").isNull(), float(weights.get(None, 0)))
    for source, weight in weights.items():
        weight_expr = weight_expr.when(col("source") == source, float(weight))
    return weight_expr.otherwise(0.0)


def _compute_source_stats(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, document count, weight and 1-based rank by name (``queue``)."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    rank_input = source_sizes.withColumns(
        {"unnamed": col("source").isNull(), "one": lit(1)}
    )
    ranked = with_running_totals(rank_input, ["unnamed", "source"], {"queue": "one"})
    return ranked.select(
        *source_sizes.columns, "queue", _weight(weights).alias("weight")
    )


def _join_source_stats(doc_sizes: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Join documents to their source's stats. Wrapping the key in an array makes it null-safe."""
    join_key = array("source")
    keyed_stats = source_stats.withColumn("name", join_key).drop("source")
    joined = join_to_summary(
        doc_sizes.withColumn("name", join_key), keyed_stats, "name", "doc_id", "members"
    )
    return joined.drop("name", "members")


def _compute_cutoff_time(
    source_stats: DataFrame, budget: float, total_weight: float, epochs: int
) -> float:
    """Return the virtual time at which the budget would be exhausted if documents were divisible.

    Sources are ordered by exhaustion time. Each gives a candidate cutoff, assuming that all earlier
    sources are fully consumed and the rest share the remaining budget. Every candidate is a lower
    bound and one is exact, so the result is their maximum.
    """
    with_supply = source_stats.withColumn("supply", epochs * col("source_size"))
    with_exhaustion_time = with_supply.withColumn(
        "runs_out", col("supply") / col("weight")
    )
    totals = {"given": "supply", "gone": "weight"}
    cumulative = with_running_totals(
        with_exhaustion_time, ["runs_out", "queue"], totals
    )
    remaining_budget = budget - (col("given") - col("supply"))
    active_weight = greatest(total_weight - col("gone"), lit(0.0)) + col("weight")
    return cumulative.agg(F.max(remaining_budget / active_weight)).first()[0] or 0.0


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample sources by ``weights``, up to ``budget_share`` times the corpus word count.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0) or a list
    assigned round-robin to the sources, sorted by code point with nulls last. Each document is
    sampled at most ``max_epochs`` times. Documents are never split, so each source ends within
    about one document of its target, and the mix never exceeds the budget. The shuffle depends only
    on the ids and ``seed``; ties are broken by shuffle order.

    Null text has size 0, and a null source is treated as its own source. Rows with a null id are
    dropped, and duplicate ids keep the longest document. Other columns are ignored. Empty input
    gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "Give weights and a budget that are not negative, and at least one epoch"
        )
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    raw_sizes = documents.select(
        col("doc_id").cast("bigint"), word_count, col("source").cast("string")
    )
    doc_sizes = deduplicate_by_key(store(raw_sizes, "sizes"), "doc_id")
    source_stats = store(_compute_source_stats(doc_sizes, weights), "sources")
    total_words, total_weight = source_stats.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (total_words or 0)
    has_weight = col("weight") > 0
    cutoff_time = _compute_cutoff_time(
        source_stats.where(has_weight), budget, total_weight or 0.0, max_epochs
    )

    doc_stats = store(_join_source_stats(doc_sizes, source_stats), "queues")
    doc_epochs = doc_stats.where(has_weight).select(
        "doc_id",
        "size",
        "queue",
        "weight",
        explode(lit([*range(max_epochs)])).alias("epoch"),
    )
    shuffle_keys = ["epoch", "lot", "doc_id"]
    hashed = doc_epochs.withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    queued = with_running_totals(
        hashed, shuffle_keys, {"sent": "size"}, within=["queue"]
    )
    finish_times = queued.select(
        *shuffle_keys, "size", (col("sent") / col("weight")).alias("finish")
    )
    merged = with_running_totals(
        finish_times, ["finish", *shuffle_keys], {"spent": "size"}
    )
    schedule = merged.where(col("spent") <= budget).select(
        "doc_id",
        "epoch",
        "size",
        "finish",
        (col("spent") - col("size")).alias("position"),
    )

    copies = coalesce("count", lit(0))
    target = least(
        max_epochs * col("source_size").cast("double"), cutoff_time * col("weight")
    )
    report = doc_stats.join(
        schedule.groupBy("doc_id").count(), "doc_id", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        target.alias("target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )
    return Mix(schedule, report)
