"""Helpers for generating small synthetic corpora, loading them into Spark and reading results."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = "ba be bo da de do fa fi ka ko la li lo ma mi na no pa pe ra ri sa so ta tu va zé ñu ßa".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row words text_key slab shard score document fields node bucket _place _block _salt length spans".split()


def generate_text(seed, n_words):
    """Generate random words with few repeats, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_every_nth_word(text, n, seed=0):
    """Replace every nth word of the text with a generated word."""
    words = text.split()
    words[n - 1 :: n] = generate_text(f"edit {seed}", len(words) // n).split()
    return " ".join(words)


def make_dataframe(spark, rows, **column_types):
    """Create a DataFrame from tuples, given an Arrow type for each column name."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return rows covering nulls, blank and very long texts, a duplicate row, and one id with two texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, generate_text("long", 30_000)),
        (904, "x" * 70_000),
        (905, generate_text("twice", 60)),
        (905, generate_text("twice", 60)),
        (906, generate_text("one", 60)),
        (906, generate_text("other", 60)),
        (-7, "nul \0 byte, 日本語のテキスト and 🙂"),
        (None, generate_text("no id", 60)),
    ]


def with_ids(rows):
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def read_table_rows(source_dir, table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(query, source_dir, table):
    """Run a DuckDB query against one sample table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall())


def label_connected_components(ids, edges):
    """Label each row with the smallest id in its connected component. Edges are pairs of row indices."""
    labels = list(ids)
    while pending := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
