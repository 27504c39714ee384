import numpy as np
import pyarrow as pa

from stockloom.llm import corpus, decontamination, queries
from stockloom.llm.alignment import GAP, MATCH, MISMATCH, align
from tests.llm.corpora import (
    documents,
    replace_every_nth_word,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    with_ids,
)
from tests.support import rows


def benchmark(spark, pairs):
    return make_dataframe(spark, pairs, item_id=pa.int64(), text=pa.string())


def best_score(item, passage):
    prev_row, max_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if item_word == word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        prev_row, max_score = row, max(max_score, *row)
    return max_score


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for item in (rng.integers(1, 5, size) for size in (1, 4, 15)):
        passages = rng.integers(1, 6, (60, 25))
        for passage, score, start, end in zip(passages, *align(item, passages)):
            assert (
                score
                == best_score(item, passage)
                == best_score(item, passage[start:end])
            )


def test_detects_exact_and_edited_copies_but_not_fragments(spark):
    item = generate_text("item", 40)
    words = item.split()
    variants = {
        1: item,
        2: "“" + "”, ".join(words).replace("a", "A").replace("é", "É"),
        3: replace_every_nth_word(item, 4),
        4: " ".join(
            [*words[:12], *words[15:30], generate_text("inserted", 6), *words[30:]]
        ),
        5: " ".join(words[:10]),
        6: " ".join(reversed(words)),
    }
    docs = [
        (n, f"{generate_text(n, 100)} {variant} {generate_text(50 + n, 100)}")
        for n, variant in variants.items()
    ]
    docs += [
        (7, " ".join(words[:15])),
        (8, " ".join(words[15:30])),
        (9, f"{generate_text(9, 30_000)} {item}"),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, docs),
        benchmark(spark, [(70, item), (71, generate_text("unused", 40))]),
    )
    assert rows(leaks.drop("text_key")) == [
        (1, 70, 1.0, 100, 140),
        (2, 70, 1.0, 100, 140),
        (3, 70, (2 * 30 - 9) / 80, 100, 139),
        (4, 70, (2 * 37 - 9) / 80, 100, 143),
        (9, 70, 1.0, 30_000, 30_040),
    ]


def test_retains_seeds_for_widely_leaked_and_common_word_items(spark):
    leaked_item = generate_text("leaked", 20)
    common_word_item = "to be or not to be or to be not"
    docs = [
        (n, f"{generate_text(n, 5)} {replace_every_nth_word(leaked_item, 7)}")
        for n in range(3000)
    ]
    docs += [
        (5000, "not or be to " * 20_000),
        (5001, f"{generate_text(1, 9)} {common_word_item}"),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, docs),
        benchmark(spark, [(1, leaked_item), (2, common_word_item)]),
    )
    assert rows(leaks, "doc_id", "item_id") == [
        *((n, 1) for n in range(3000)),
        (5001, 2),
    ]


def test_shuffles_only_documents_with_seed_matches_when_passages_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    item = generate_text("item", 40)
    join_input_counts = []

    def spy_join(docs, findings, how):
        join_input_counts.append(docs.count())
        return corpus.join_by_document(docs, findings, how)

    monkeypatch.setattr(corpus, "FINDINGS_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "join_by_document", spy_join)
    docs = documents(
        spark, [(n, f"{generate_text(n, 500)} {item * (n < 3)}") for n in range(300)]
    )
    assert rows(
        decontamination.find_leaks(docs, benchmark(spark, [(1, item)])), "doc_id"
    ) == [(0,), (1,), (2,)]
    assert join_input_counts == [3]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    items = [
        (1, None),
        (2, ""),
        (3, "byte"),
        (None, generate_text("long", 30)),
        (5, generate_text("one", 60)),
        (4, generate_text("one", 60)),
    ]
    items = with_conflicting_columns(benchmark(spark, items + items))
    flags = rows(decontamination.flag_contaminated(docs, items))
    assert [row[0] for row in flags] == sorted(
        doc_id for doc_id, _ in with_ids(make_edge_case_rows())
    )
    assert [row for row in flags if row[1]] == [(906, True, 2, 4, 1.0, 0, 60)]
    clean_docs = decontamination.decontaminate(docs, items)
    assert (clean_docs.dtypes, clean_docs.count()) == (docs.dtypes, len(flags) - 1)
    assert decontamination.find_leaks(docs, benchmark(spark, [])).isEmpty()
    assert decontamination.flag_contaminated(documents(spark, []), items).isEmpty()


def test_query_flags_all_sample_documents_containing_a_benchmark_item(
    spark, larger_sample_dir
):
    items = [
        text for (text,) in read_table_rows(larger_sample_dir, "benchmark", "text")
    ]
    docs = with_ids(read_table_rows(larger_sample_dir, "documents", "doc_id", "text"))
    exact_matches = {
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    }
    flagged = set(
        rows(
            queries.benchmark_leaks(spark, larger_sample_dir).where("contaminated"),
            "doc_id",
        )
    )
    assert set() < exact_matches <= flagged and len(flagged) < len(docs) / 10
