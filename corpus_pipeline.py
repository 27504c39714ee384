"""Preprocessing pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. Null and empty texts pass the filters,
count as duplicates of each other, and are packed as a single end token ID. Rows without an ID are dropped, repeated
rows are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stockloom.llm import (
    decontamination,
    queries,
    simhash,
    suffix_array_dedup,
    toxicity,
)
from stockloom.llm.corpus import read_table, stored
from stockloom.sources.scratch import scratch_path, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not, based on their nearest labelled neighbours."""
    return toxicity.drop_toxic(docs, queries.training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of similar SimHash fingerprints."""
    return simhash.deduplicate(docs, shingle_words=4, max_distance=4)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in an earlier document, and drop documents this empties."""
    return suffix_array_dedup.deduplicate(docs, min_bytes=50)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows with an even mix of sources, and return the packing manifest."""
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    A stage's intermediate data is deleted as soon as its result has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with temporary_scratch(spark):
            docs = stored(stage(spark, docs, sf_dir), output_path)
    return docs
