import random

import pytest

from stockloom.llm import licenses, queries
from stockloom.llm.definitions import LICENSE_PHRASES_SQL
from stockloom.llm.license_templates import Template
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_block_search_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_text(length):
        return " ".join(rng.choices(vocabulary, weights=range(25, 0, -1), k=length))

    templates = [
        Template(f"t{n}", "family", sample_text(n % 10 + 1)) for n in range(20)
    ]
    docs = [(n, sample_text(rng.randint(0, 70))) for n in range(60)]
    expected = [
        (doc_id, start, template_index, template.label, containment)
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in docs)
        for start in range(0, len(words), 10)
        for template_index, template in enumerate(templates)
        for template_words in [set(template.text.split())]
        if (
            containment := len(template_words & set(words[start : start + 20]))
            / len(template_words)
        )
        >= threshold
    ]
    assert (
        rows(
            licenses.find_matching_blocks(documents(spark, docs), templates, threshold)
        )
        == expected
        != []
    )


def test_locates_phrases_and_adds_best_template_label(spark):
    wrapped_notice = "Permission is hereby granted, free of\n * charge, to anyone obtaining a copy of this\n * software and"
    docs = [
        (1, "The GNU General\nPublic_License, or MIT-license; mit license."),
        (2, f"{generate_text(2, 27)} Licensed under CC BY-NC 4.0."),
        (
            3,
            f"{generate_text(3, 50)} {wrapped_notice} associated documentation files {generate_text(4, 50)}",
        ),
        (4, "apache licenses, MİT license, écc by"),
    ]
    assert rows(licenses.scan_licenses(documents(spark, docs))) == [
        (1, 10, 3, 1, 8, ("gpl", "mit"), ("gpl", "mit"), 1.0),
        (2, 34, 1, 29, 29, ("cc-by",), ("cc-by", "cc-by-nc"), 1.0),
        (3, 119, 0, None, None, (), ("mit",), 17 / 19),
        (4, 6, 0, None, None, (), (), 0.0),
    ]


def test_unrelated_word_does_not_change_license_variant_at_any_block_offset(spark):
    notices = {
        "Licensed under CC BY 4.0. Lani nc sa": ("cc-by",),
        "nd lani. Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by-nc"),
        "sa. Licensed under CC BY-NC-ND 4.0.": ("cc-by", "cc-by-nc-nd"),
    }
    cases = [
        (f"{generate_text(n, n)} {text} {generate_text(n, 70)}", labels)
        for text, labels in notices.items()
        for n in range(100)
    ]
    result = licenses.scan_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert rows(result, "doc_id", "labels") == list(
        enumerate(labels for _, labels in cases)
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    actual = rows(
        licenses.scan_licenses(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    word_counts = sorted(
        (doc_id, len(licenses.split_words(text)))
        for doc_id, text in with_ids(make_edge_case_rows())
    )
    assert actual == [(*row, 0, None, None, (), (), 0.0) for row in word_counts]
    assert rows(licenses.scan_licenses(documents(spark, []))) == []
    assert rows(
        licenses.scan_licenses(
            documents(spark, [(1, "mit license")]), templates=[], phrases={}
        ),
        "score",
    ) == [(0.0,)]


def test_query_matches_reference_sql(spark, sample_dir):
    actual = [row[:6] for row in rows(queries.license_scan(spark, sample_dir))]
    assert actual == run_duckdb_query(LICENSE_PHRASES_SQL, sample_dir, "documents")
