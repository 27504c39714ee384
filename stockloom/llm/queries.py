"""Named queries that run each corpus operator on a full table in the source directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, get, lower, lpad, sha2, size

from stockloom.llm import (
    decontamination,
    embedding_dedup,
    licenses,
    packing,
    simhash,
    substring_dedup,
    suffix_array_dedup,
    toxicity,
    urls,
)
from stockloom.llm.corpus import read_table
from stockloom.llm.repeats import count_removed_units
from stockloom.llm.token_counts import count_tokens

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
WINDOW_TOKENS = 2048


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the license phrase matches and notice template matches for each document."""
    scanned = licenses.scan_licenses(read_table(spark, source_dir, "documents"))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence. 20% of the labels are held out for evaluation."""
    scored = toxicity.score(
        read_table(spark, source_dir, "documents"), training_labels(spark, source_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
        get("evidence", 0)["cosine"].alias("nearest_cosine"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, falling back to the character models if no rule matches."""
    return urls.classify_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def repeated_word_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of every duplicated 35-word sequence."""
    deduplicated = substring_dedup.remove_repeats(
        read_table(spark, source_dir, "documents"), min_words=35
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        count_removed_units().alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and report the closest match."""
    return decontamination.flag_contaminated(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash.near_duplicates(
        read_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_byte_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document after removing every 50-byte substring that occurs in an earlier document."""
    return suffix_array_dedup.cut_repeats(
        read_table(spark, source_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        count_removed_units().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its duplicate group, and whether to keep it."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, source_dir, "embeddings"), min_cosine=0.95
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token windows that preserve the corpus's source mix."""
    return packing_manifest(read_table(spark, source_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return the pieces, with a checksum in place of their token ids."""
    pieces = packing.pack(docs, PACKING_TOKENIZER, END_ID, WINDOW_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return read_table(spark, source_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
