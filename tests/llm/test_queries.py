"""Check the predefined queries on the sample tables against reference SQL or plain Python."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.production import get_tokenizer_path
from tests.support import connect_duckdb, rows

QUERIES_WITH_SQL = [
    name for name in vars(queries) if hasattr(queries, f"{name.upper()}_SQL")
]


def table(data_dir, name, *columns):
    return dict(
        rows(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, larger_data_dir, name):
    with connect_duckdb(larger_data_dir) as connection:
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    result_df = getattr(queries, name)(spark, larger_data_dir)
    assert rows(result_df.select(expected.column_names)) == rows(expected)


def test_page_texts_extracts_article_from_every_page(spark, larger_data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = table(larger_data_dir, "pages", "page_id", "html")
    result_df = queries.page_texts(spark, larger_data_dir).select("page_id", "text")
    assert dict(rows(result_df)) == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }


def test_quality_scores_predict_held_out_labels(spark, larger_data_dir):
    labels = table(larger_data_dir, "labels", "doc_id", "quality")
    actual = rows(queries.quality_scores(spark, larger_data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in actual
    )
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    assert len(actual) == 1000 and np.mean(correct) >= 0.95


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, larger_data_dir
):
    tokenizer, expected = Tokenizer.from_file(get_tokenizer_path()), []
    for doc_id, text in table(larger_data_dir, "documents", "doc_id", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, len(piece), zlib.crc32(piece)) for n, piece in enumerate(pieces)
        ]
    actual = queries.packed_pieces(spark, larger_data_dir).toArrow()
    assert rows(actual.select(["doc_id", "piece", "length", "ids_crc32"])) == expected
    assert (
        len(actual["sequence_id"].unique()) < sum(row[2] for row in expected) / 4096 + 2
    )


def test_each_source_is_within_one_document_of_its_target(spark, larger_data_dir):
    mix_df = queries.source_mix(spark, larger_data_dir)
    max_doc_words, total_words = mix_df.agg(F.max("size"), F.sum("size")).first()
    source_totals = rows(mix_df.groupBy("source", "target").sum("taken"))
    assert sum(target for _, target, _ in source_totals) == pytest.approx(
        1.5 * total_words
    )
    assert all(
        abs(sampled - target) <= max_doc_words for _, target, sampled in source_totals
    )
    assert mix_df.where("taken > 2 * size").isEmpty()
