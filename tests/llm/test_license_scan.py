from __future__ import annotations

import random

import pytest

from tallyhouse.llm.license_scan import align_hits, scan_licenses
from tallyhouse.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import rows

LICENSE_WORDS = [f"n{i}" for i in range(40)]


def find_match_spans(spark, texts, templates):
    actual = rows(scan_licenses(documents(spark, enumerate(texts)), templates))
    assert [doc_id for doc_id, *_ in actual] == list(range(len(texts)))
    return [
        [(m["start"], m["end"], m["label"]) for m in matches] for *_, matches in actual
    ]


def test_finds_every_contiguous_occurrence_of_base_phrases(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2"}
    phrases = {
        label: text.split()
        for label, text in (phrases | {"cc-by-nc": "cc by nc"}).items()
    }
    fragments = [
        words[offset:][:n]
        for words in phrases.values()
        for offset in (0, 1)
        for n in (2, 3, 4)
    ]
    rng = random.Random(1)
    word_lists = [
        sum(rng.choices([*fragments, ["é"]], k=length), [])
        for length in [*range(60), 3000]
    ]
    texts = [
        rng.choice([" ", "-", "_\n"]).join(words).replace("c", "C")
        for words in word_lists
    ]
    assert find_match_spans(spark, texts, BASE_PHRASES) == [
        [
            (start, start + len(phrase), label)
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        ]
        for words in word_lists
    ]


def test_merging_nearby_diagonals_matches_edited_but_not_reordered_notice(spark):
    edited = [
        "intro",
        *LICENSE_WORDS[:10],
        "two",
        "more",
        *LICENSE_WORDS[10:20],
        *LICENSE_WORDS[23:],
    ]
    swapped = [
        LICENSE_WORDS[i + 4 : i + 8] + LICENSE_WORDS[i : i + 4] for i in range(0, 40, 8)
    ]
    texts = map(
        " ".join, [edited, LICENSE_WORDS * 2, LICENSE_WORDS[:20], sum(swapped, [])]
    )
    spans = find_match_spans(
        spark, [*texts], [Template("own", " ".join(LICENSE_WORDS))]
    )
    assert spans == [[(1, 40, "own")], [(0, 40, "own"), (40, 80, "own")], [], []]


def test_alignment_excludes_out_of_order_hits():
    assert align_hits([(10, 0), (11, 1), (12, 9), (15, 4), (16, 5)]) == (10, 19, 8)


def test_detects_every_notice_with_correct_label(spark):
    spans = find_match_spans(
        spark, [f"// {notice.text.upper()} */" for notice in NOTICES], NOTICES
    )
    assert [[label for *_, label in matches] for matches in spans] == [
        [n.label] for n in NOTICES
    ]


def test_handles_edge_cases_and_duplicate_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "CC BY-NC"),
        (9, "CC BY-NC"),
        (None, "cc by nc"),
    ]
    actual = rows(scan_licenses(documents(spark, records)))
    assert [(n_words, len(matches)) for _, n_words, matches in actual] == [
        *[(n_words, 0) for n_words in (0, 0, 0, 1, 4, 1)],
        (3, 1),
    ]
    assert rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="fewer than 3"):
        scan_licenses(documents(spark, []), [Template("short", "too short")])
