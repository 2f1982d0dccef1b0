from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tallyhouse.folders import materialize
from tallyhouse.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import column, rows


def run_all_stages(spark, docs_df, data_dir):
    """Run the stages in order and return the input followed by each stage's output."""

    def run_stage(df, named_stage):
        name, stage = named_stage
        return materialize(stage(spark, df, data_dir), name)

    stage_dfs = list(accumulate(corpus_pipeline.STAGES, run_stage, initial=docs_df))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_applies_its_transformation(spark, larger_data_dir):
    source_df = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    labels = dict(
        rows(spark.read.parquet(f"{larger_data_dir}/labels.parquet").drop("toxic"))
    )
    good_row = next(
        row for row in rows(source_df) if labels.get(row[0]) and row[-1] > 2000
    )
    edge_cases = [
        (2000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases += [
        good_row,
        (None, *good_row[1:]),
        (3000, f"{good_row[1]} and more", None, None, None),
    ]
    docs_df = add_conflicting_columns(
        source_df.union(create_local_df(spark, edge_cases, source_df.schema))
    )

    _, filtered_df, deduped_df, redacted_df, mixed_df, packed_df = run_all_stages(
        spark, docs_df, larger_data_dir
    )

    retained_ids = set(column(filtered_df, "doc_id"))
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)
    texts = dict(rows(deduped_df.select("doc_id", "text")))
    assert 3000 in retained_ids and 3000 not in texts
    assert deduped_df.count() == len(set(texts.values())) > 0.7 * len(retained_ids)
    redacted_rows = rows(redacted_df.select("doc_id", "text", "n_chars"))
    ids_with_secrets = {
        doc_id for doc_id, text in texts.items() if 'token = "' in (text or "")
    }
    assert (
        {doc_id for doc_id, text, _ in redacted_rows if text != texts[doc_id]}
        == ids_with_secrets
        != set()
    )
    assert all(
        text is None or n_chars == len(text) for _, text, n_chars in redacted_rows
    )
    id_counts = Counter(column(mixed_df, "doc_id"))
    assert {id_counts[doc_id] for doc_id in texts} == {0, 1, 2}
    assert Counter(column(packed_df.where("piece = 0"), "doc_id")) == id_counts


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, stage):
    records = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = add_conflicting_columns(
        create_local_df(spark, [*records, *records, (None,) * 5], schema)
    )
    id_counts = Counter(column(stage(spark, docs_df, data_dir), "doc_id"))
    assert id_counts[0] == {"near_duplicates": 1}.get(name, 2) or name in (
        "quality",
        "mixing",
    )
    assert id_counts.keys() <= {None, *range(len(EDGE_CASE_TEXTS))}


def test_every_stage_handles_empty_input(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    assert all(df.isEmpty() for df in run_all_stages(spark, docs_df, data_dir))


def test_run_returns_packed_pieces(spark, data_dir):
    lengths_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("sequence_id").sum("length")
    )
    *other_lengths, min_length = sorted(
        (length for _, length in rows(lengths_df)), reverse=True
    )
    assert all(4000 < length <= 4096 for length in other_lengths) and min_length > 0
