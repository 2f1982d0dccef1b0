"""Streaming aggregations over text, readings, request timings and labelled samples.

Each job reuses the batch operators to keep batch and streaming results consistent. Late data is
always included, so there are no watermarks. The state holds one small row per key rather than the
raw input, and each micro-batch writes only the keys it changed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import ArrayType

from tallyhouse.operators.latency import aggregate_by_minute
from tallyhouse.operators.linalg.factors import QRFactor, merge_factors
from tallyhouse.operators.linalg.regression import factorize_samples
from tallyhouse.operators.measurements import MONTH_KEYS, filter_by_quality
from tallyhouse.operators.words import word_count
from tallyhouse.schemas import DOUBLE, INT, LONG, TIMESTAMP_NTZ, STRING, define_table
from tallyhouse.session import cached, create_local_df
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.quarantine import (
    malformed,
    malformed_origin_columns,
    filter_well_formed,
)
from tallyhouse.sources.records import parse_measurements
from tallyhouse.sources.versions import append_version_once
from tallyhouse.streaming.sink import (
    StreamingJob,
    add_stored_totals,
    start_table_sink,
    make_idempotent_writer,
)

WORD_COUNTS = define_table("word_counts", ("word",), word=STRING, occurrences=LONG)
MONTHLY_TEMPERATURES = define_table(
    "monthly_temperatures",
    MONTH_KEYS,
    year=INT,
    month=INT,
    readings=LONG,
    average_temperature=DOUBLE,
    temperature_sum=DOUBLE,
)
MALFORMED_READINGS = "malformed_readings"
LATENCY_WINDOWS = define_table(
    "latency_windows",
    ("window_start", "system_name", "instance_name"),
    window_start=TIMESTAMP_NTZ,
    system_name=STRING,
    instance_name=STRING,
    requests=LONG,
    mean_ms=DOUBLE,
    max_ms=DOUBLE,
)
LINEAR_MODEL = define_table(
    "linear_model",
    ("feature_index",),
    feature_index=INT,
    coefficient=DOUBLE,
    samples=LONG,
    factor_row=ArrayType(DOUBLE),
)


def maintain_word_counts(
    texts: DataFrame, store: str, interval: str | None = None, column: str = "line"
) -> StreamingJob:
    """Incrementally update ``word_counts`` from a text stream."""
    return start_table_sink(word_count(texts, column), store, WORD_COUNTS, interval)


def maintain_monthly_temperatures(
    lines: DataFrame, store: str, minimum_quality: float, interval: str | None = None
) -> StreamingJob:
    """Incrementally update ``monthly_temperatures``, reading and parsing each line once.

    Each micro-batch appends its malformed lines to ``malformed_readings`` (readable with
    ``read_all_versions``), then adds its counts and sums to the totals stored with the averages.
    Both steps are idempotent across restarts.
    """
    quarantine_path = f"{store.rstrip('/')}/{MALFORMED_READINGS}"
    average = col("temperature_sum") / col("readings")

    def merge_batch(target: KeyedTable, batch: DataFrame, label: str) -> None:
        with cached(batch):
            append_version_once(
                malformed(batch).hint("rebalance"), quarantine_path, label
            )
            batch_totals = (
                filter_by_quality(filter_well_formed(batch), minimum_quality)
                .groupBy(*MONTH_KEYS)
                .agg(
                    count("*").alias("readings"),
                    F.sum("temperature").alias("temperature_sum"),
                )
            )
            with cached(add_stored_totals(target, batch_totals)) as updated_totals:
                target.upsert(
                    updated_totals.withColumn("average_temperature", average),
                    label=label,
                )

    parsed = parse_measurements(lines)
    temperature = col("temperature").cast(DOUBLE)
    readings = parsed.select(
        *MONTH_KEYS, temperature, "quality", *malformed_origin_columns(parsed)
    )
    job = start_table_sink(
        readings,
        store,
        MONTHLY_TEMPERATURES,
        interval,
        make_idempotent_writer(merge_batch),
    )
    return job._replace(read=lambda: job.read().drop("temperature_sum"))


def maintain_latency_windows(
    timings: DataFrame, store: str, interval: str | None = None
) -> StreamingJob:
    """Incrementally update ``latency_windows`` while a load test runs."""
    return start_table_sink(
        aggregate_by_minute(timings), store, LATENCY_WINDOWS, interval
    )


def maintain_linear_model(
    samples: DataFrame, store: str, width: int, interval: str | None = None
) -> StreamingJob:
    """Incrementally update ``linear_model`` without rereading earlier samples.

    Each micro-batch's triangular QR factor is merged into the factor stored with the model. The
    coefficients are null until the accumulated samples have a unique least-squares solution.
    """

    def write_model(
        target: KeyedTable, factor: QRFactor, label: str | None = None
    ) -> None:
        feature_terms = enumerate(
            zip(factor.solve() or [None] * width, factor.triangle)
        )
        model_rows = [
            (index, coefficient, factor.samples, row)
            for index, (coefficient, row) in feature_terms
        ]
        target.replace(
            create_local_df(target.spark, model_rows, LINEAR_MODEL.schema), label
        )

    def refit(target: KeyedTable, batch: DataFrame, label: str) -> None:
        model_rows = target.read().collect()
        previous_factor = QRFactor(
            model_rows[0].samples,
            np.array([feature.factor_row for feature in model_rows]),
        )
        write_model(
            target,
            merge_factors([previous_factor, factorize_samples(batch, width)], width),
            label,
        )

    model_table = KeyedTable(samples.sparkSession, store, LINEAR_MODEL)
    if not model_table.exists():
        write_model(model_table, merge_factors([], width))
    job = start_table_sink(
        samples, store, LINEAR_MODEL, interval, make_idempotent_writer(refit)
    )
    return job._replace(read=lambda: model_table.read().drop("factor_row"))
