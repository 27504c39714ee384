import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import queries, toxicity
from stockloom.llm.block_max import DECIMALS, BlockMaxIndex
from stockloom.llm.calibration import fit_sigmoid
from tests.llm.corpora import (
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows

# Made-up placeholders for toxic terms.
INSULTS = ["grobbler", "snurfing", "wazzock"]


def labels(spark, records):
    return make_dataframe(spark, records, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_returns_exact_top_k_with_ties_broken_by_id(k):
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(1, 3, (3050, 40))
        * (rng.random((3050, 40)) < 0.08)
        * rng.random(40)
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    example_ids, term_ids = np.nonzero(vectors[:3000])
    index = BlockMaxIndex(example_ids, term_ids, vectors[example_ids, term_ids], 40)
    for query in vectors[3000:]:
        cosines = (vectors[:3000] @ query).round(DECIMALS)
        expected = [
            n for n in np.argsort(-cosines, kind="stable")[:k] if cosines[n] > 0
        ]
        neighbor_ids, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (neighbor_ids.tolist(), similarities.tolist()) == (
            expected,
            pytest.approx(cosines[expected].tolist()),
        )


def test_fit_sigmoid_recovers_parameters_and_handles_degenerate_scores():
    positive_counts = [
        (x, round(1e5 / (1 + np.exp(1 - 2 * x)))) for x in np.linspace(-2, 2, 9)
    ]
    assert fit_sigmoid(
        (x, n_positive, 100_000 - n_positive) for x, n_positive in positive_counts
    )[:2] == pytest.approx((2, -1), abs=0.01)
    assert 0 < fit_sigmoid([(0, 0, 50), (1, 50, 0)]).slope < 10
    assert fit_sigmoid([(0, 50, 0), (1, 0, 50)])[:2] == fit_sigmoid([])[:2] == (0, 0)


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_sample_dir):
    true_labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    scored = rows(
        queries.toxicity_scores(spark, larger_sample_dir).where("held_out"),
        "doc_id",
        "score",
        "predicted",
    )
    toxic, score, predicted = np.array(
        [
            (true_labels[doc_id], *rest)
            for doc_id, *rest in scored
            if doc_id in true_labels
        ]
    ).T
    assert (toxic == predicted).mean() > max(0.93, 1 - toxic.mean())
    assert ((score - toxic) ** 2).mean() < 0.6 * toxic.var()


def test_single_toxic_term_in_long_document_is_flagged_with_evidence(spark):
    labeled_docs = [
        (n, f"{generate_text(n, 80)} {INSULTS[n % 3] * (n < 30)}") for n in range(120)
    ]
    unlabeled_docs = [
        (200, f"{generate_text(200, 20_000)} WAZZOCK!"),
        (201, f"snurfed {generate_text(201, 80)}"),
        (202, generate_text(202, 80)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*labeled_docs, *unlabeled_docs, *make_edge_case_rows()])
    )
    edge_case_labels = [(0, 0), (202, None), (None, 1), (906, 0), (5000, 1)]
    labels_df = labels(
        spark, [*((n, int(n < 30)) for n in range(120)), *edge_case_labels]
    )

    scored = (
        toxicity.score(docs_df, with_conflicting_columns(labels_df))
        .where("doc_id NOT BETWEEN 0 AND 119")
        .collect()
    )
    assert sorted(row.doc_id for row in scored) == sorted(
        doc_id for doc_id, _ in with_ids(unlabeled_docs + make_edge_case_rows())
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == {200, 201}
    [long_doc] = (row for row in scored if row.doc_id == 200)
    assert "wazzock" in long_doc.terms
    assert {(example.doc_id % 3, example.toxic) for example in long_doc.evidence} == {
        (2, 1)
    }

    non_toxic_df = toxicity.drop_toxic(docs_df, labels_df)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (
        docs_df.dtypes,
        90 + 1 + len(with_ids(make_edge_case_rows())),
    )


def test_scores_are_zero_without_toxic_examples(spark):
    assert rows(
        toxicity.score(documents(spark, [(1, "a"), (2, None)]), labels(spark, [])),
        "score",
    ) == [(0.0,), (0.0,)]
    assert rows(toxicity.score(documents(spark, []), labels(spark, [(1, 1)]))) == []
