import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from stockloom.llm.corpus import stored
from tests.llm.corpora import (
    documents,
    replace_every_nth_word,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"doc_id": range(80), "toxic": [1] * 20 + [0] * 60}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def make_documents_table(spark, docs):
    return documents(spark, docs).withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    # "wazzock" is a made-up placeholder for a toxic term.
    docs = [
        (n, generate_text(n, 60) + " wazzock" * (n < 20 or n == 80)) for n in range(81)
    ]
    docs += [(81, generate_text(30, 60).replace(" ", "\n"))]
    docs += [
        (82, f"{generate_text(82, 90)}\n{PASSAGE}"),
        (83, f"{PASSAGE}|{generate_text(83, 90)}"),
    ]
    docs = with_conflicting_columns(
        make_documents_table(
            spark,
            [
                *docs,
                (84, f"{generate_text(84, 90)} {replace_every_nth_word(ITEM, 8)}"),
                *make_edge_case_rows(),
            ],
        )
    )

    current_df, dropped_ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, current_df, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    current_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        current_df = output_df
    assert dropped_ids == [[*range(20), 80, None], [81, 901, 902, 905], [], [84]]
    remaining_text = f"|{generate_text(83, 90)}"
    assert rows(current_df.exceptAll(docs), "doc_id", "text", "n_chars") == [
        (83, remaining_text, len(remaining_text))
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, current_df, folder)
    assert rows(pieces_df.where("start = 0"), "doc_id") == rows(current_df, "doc_id")


def test_empty_corpus_produces_empty_output(spark, folder):
    make_documents_table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
