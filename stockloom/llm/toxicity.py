"""Toxicity scoring with a k-nearest-neighbours classifier over TF-IDF vectors.

A few words can make a long text toxic, so with the full vocabulary the nearest neighbours would only share its topic.
Features are therefore limited to terms associated with the toxic label. A term is a word or a prefix stem, which lets
a small training set generalize to unseen inflected forms.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockloom.llm.arrays import flatten_lists, list_array, runs, struct_array
from stockloom.llm.block_max import BlockMaxIndex
from stockloom.llm.calibration import Sigmoid, fit_sigmoid
from stockloom.llm.corpus import (
    repartition_if_small,
    stored,
    text_key,
    select_texts,
    exclude_documents,
)
from stockloom.operators.dedup import first_per_key

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "-"

FOLDS = 5

# Pseudo-counts that smooth a term's toxic rate towards the base rate. Cross-validation picks one.
SMOOTHING_CANDIDATES = (1, 2, 4, 8, 16, 32)

EVIDENCE_SCHEMA = "evidence array<struct<doc_id: long, toxic: int, cosine: double>>"


class _Counts(NamedTuple):
    """Sparse document-term count matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> "_Counts":
        return _Counts(*(values[mask] for values in self))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.count)) * idf[self.term]
        return weights / np.sqrt(np.bincount(self.row, weights**2))[self.row]


class _KnnModel:
    """A k-NN classifier backed by an index of the training examples."""

    def __init__(self, examples: _Counts, toxic: np.ndarray, idf: np.ndarray, k: int):
        self.toxic, self.idf, self.k = toxic, idf, k
        self.index = BlockMaxIndex(
            examples.row, examples.term, examples.unit_weights(idf), len(idf)
        )

    def vote(self, queries: _Counts, n_rows: int) -> tuple[np.ndarray, ...]:
        """Return per-row votes and neighbour counts, then the flattened neighbour indices and cosine similarities."""
        weights = queries.unit_weights(self.idf)
        sizes = np.zeros(n_rows, np.int64)
        matches = [(np.empty(0, np.int32), np.empty(0))]
        for start, length in zip(*runs(queries.row)):
            row_slice = slice(start, start + length)
            matches.append(
                self.index.nearest(queries.term[row_slice], weights[row_slice], self.k)
            )
            sizes[queries.row[start]] = len(matches[-1][0])
        neighbours, cosines = map(np.concatenate, zip(*matches))
        signed_cosines = np.where(self.toxic[neighbours], cosines, -cosines)
        margin = (
            np.bincount(np.arange(n_rows).repeat(sizes), signed_cosines, n_rows)
            / self.k
        )

        # The square root gives diminishing weight to each additional agreeing neighbour.
        return np.sign(margin) * np.sqrt(np.abs(margin)), sizes, neighbours, cosines


def score(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 50,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> DataFrame:
    """Predict the probability that each document is toxic, training on `labels` (`doc_id`, `toxic` 0 or 1).

    The model is fitted on a hash-based sample of at most `max_examples` labelled documents and uses at most
    `max_terms` terms; their product bounds the size of the broadcast index. Document frequencies are computed over
    all documents. The k nearest examples cast votes weighted by cosine similarity, and a sigmoid fitted to
    cross-validated votes converts the sum to a probability.

    Returns `doc_id`, `text_key`, `score`, `vote` (-1 to 1) and two explanation columns: the matched `terms` and the
    neighbours in `evidence`. Identical texts get the same score. A text with no matching terms, such as a null or
    empty one, has no neighbours and a vote of 0. Null labels are ignored, an id with conflicting labels counts as
    toxic, and training examples are deduplicated by text, keeping the smallest id. If there are no toxic examples,
    every score is 0. Rows with a null id are dropped.
    """
    sample = _sample_examples(docs, labels, max_examples)
    vocabulary = _select_candidate_terms(sample, max_terms)
    doc_terms = repartition_if_small(select_texts(docs)).select(
        "doc_id", text_key(), _extract_vocabulary_terms(vocabulary).alias("terms")
    )
    doc_terms = stored(doc_terms)
    idf = _compute_idf(doc_terms, vocabulary)

    examples = _collect_term_counts(doc_terms, sample)
    toxic = examples["toxic"].to_numpy()
    terms, sizes = flatten_lists(examples["terms"])
    term_ids = _term_indices(terms.field("term"), vocabulary)
    counts = _Counts(
        np.arange(len(toxic)).repeat(sizes), term_ids, terms.field("count").to_numpy()
    )
    calibrators = {
        smoothing: _cross_validate(counts, toxic, idf, k, smoothing)
        for smoothing in SMOOTHING_CANDIDATES
    }
    smoothing = min(calibrators, key=lambda value: calibrators[value].loss)
    is_informative = _select_informative_terms(counts, toxic, len(idf), smoothing)

    knn = _KnnModel(counts.where(is_informative[counts.term]), toxic, idf, k)
    model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((knn, examples["doc_id"].to_numpy()))
    )
    selected_terms = [
        term for term, is_selected in zip(vocabulary, is_informative) if is_selected
    ]
    predictions = doc_terms.withColumn(
        "terms", F.filter("terms", lambda term: term.isin(selected_terms))
    ).mapInArrow(
        partial(_predict_batches, vocabulary, model),
        f"doc_id long, text_key long, terms array<string>, vote double, {EVIDENCE_SCHEMA}",
    )
    probability = (
        calibrators[smoothing].probability(col("vote")) if toxic.any() else lit(0.0)
    )
    matched_terms = sort_array(array_distinct("terms")).alias("terms")
    return predictions.select(
        "doc_id",
        "text_key",
        probability.alias("score"),
        "vote",
        matched_terms,
        "evidence",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop documents whose `score` is at or above the threshold, preserving all columns."""
    return exclude_documents(docs, score(docs, labels).where(col("score") >= threshold))


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _extract_terms(words: Column) -> Column:
    def with_stems(word: Column) -> Column:
        stems = (
            when(F.length(word) >= n, concat(word.substr(1, n), lit(STEM_MARK)))
            for n in STEM_LENGTHS
        )
        return array(word, *stems)

    return array_compact(flatten(transform(words, with_stems)))


def _extract_vocabulary_terms(vocabulary: Sequence[str]) -> Column:
    """Extract all occurrences of vocabulary terms from the text. A prefix filter discards most words early."""
    prefixes = sorted({term[: min(STEM_LENGTHS)] for term in vocabulary})
    candidates = F.filter(
        _extract_words(), lambda word: word.substr(1, min(STEM_LENGTHS)).isin(prefixes)
    )
    return F.filter(
        _extract_terms(candidates), lambda term: term.isin(list(vocabulary))
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.where(col("toxic").isNotNull()).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(
        F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    )
    matched_labels = doc_labels.join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = select_texts(docs, text_key()).join(broadcast(sampled_labels), "doc_id")
    return stored(
        first_per_key(
            first_per_key(labelled, ["doc_id"], ["text_key"]), ["text_key"], ["doc_id"]
        )
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms with the highest support among those whose unsmoothed toxic rate exceeds the threshold."""
    base_rate = sample.agg(avg("toxic")).first()[0] or 0.0
    doc_terms = repartition_if_small(sample).select(
        "toxic",
        explode(array_distinct(_extract_terms(array_distinct(_extract_words())))),
    )
    counts = doc_terms.groupBy(col("col").alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    support = col("toxic") - col("all") * _toxic_share_threshold(base_rate)
    top_terms = (
        counts.where((col("toxic") > 1) & (support > 0))
        .orderBy(support.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _toxic_share_threshold(base_rate: float) -> float:
    """Return the toxic rate a term must exceed to be informative: the midpoint between the base rate and 1."""
    return (1 + base_rate) / 2


def _select_informative_terms(
    examples: _Counts, toxic: np.ndarray, n_terms: int, smoothing: int
) -> np.ndarray:
    base_rate = toxic.sum() / max(len(toxic), 1)
    toxic_counts = (
        np.bincount(examples.term, toxic[examples.row], n_terms) + smoothing * base_rate
    )
    return toxic_counts > (
        np.bincount(examples.term, minlength=n_terms) + smoothing
    ) * _toxic_share_threshold(base_rate)


def _compute_idf(doc_terms: DataFrame, vocabulary: Sequence[str]) -> np.ndarray:
    doc_freqs = dict(
        doc_terms.select(explode(array_distinct("terms")))
        .groupBy("col")
        .count()
        .collect()
    )
    return 1 + np.log(
        (1 + doc_terms.count())
        / np.array([1 + doc_freqs.get(term, 0) for term in vocabulary])
    )


def _collect_term_counts(doc_terms: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the term counts of each example, sorted by text key to give a pseudo-random order."""
    key = ["doc_id", "text_key", "toxic"]
    labelled = doc_terms.join(broadcast(sample.select(key)), key[:2]).dropDuplicates(
        key
    )
    term_counts = (
        labelled.select(*key, explode_outer("terms").alias("term"))
        .groupBy(*key, "term")
        .count()
    )
    terms = sort_array(
        collect_list(when(col("term").isNotNull(), struct("term", "count")))
    )
    return (
        term_counts.groupBy(*key)
        .agg(terms.alias("terms"))
        .toArrow()
        .sort_by("text_key")
    )


def _term_indices(terms: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    return pc.index_in(terms, pa.array(vocabulary, pa.string())).to_numpy()


def _cross_validate(
    examples: _Counts, toxic: np.ndarray, idf: np.ndarray, k: int, smoothing: int
) -> Sigmoid:
    """Fit a calibration sigmoid to out-of-fold votes. Term selection also excludes the held-out fold."""
    votes = np.zeros(len(toxic))
    for fold in range(FOLDS):
        held_out = examples.row % FOLDS == fold
        is_informative = _select_informative_terms(
            examples.where(~held_out), toxic, len(idf), smoothing
        )[examples.term]
        knn = _KnnModel(examples.where(~held_out & is_informative), toxic, idf, k)
        votes += knn.vote(examples.where(held_out & is_informative), len(toxic))[0]
    bins, bin_ids = np.unique(votes.round(2), return_inverse=True)
    return fit_sigmoid(
        zip(
            bins.tolist(),
            np.bincount(bin_ids, toxic).tolist(),
            np.bincount(bin_ids, 1 - toxic).tolist(),
        )
    )


def _predict_batches(
    vocabulary: Sequence[str], model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    knn, example_ids = cloudpickle.loads(model.value)
    for batch in batches:
        terms, sizes = flatten_lists(batch["terms"])
        pairs = np.arange(len(batch)).repeat(sizes) << 32 | _term_indices(
            terms, vocabulary
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        votes, sizes, neighbours, cosines = knn.vote(
            _Counts(pairs >> 32, pairs & 0xFFFFFFFF, counts), len(batch)
        )
        evidence = struct_array(
            doc_id=example_ids[neighbours], toxic=knn.toxic[neighbours], cosine=cosines
        )
        yield batch.append_column("vote", pa.array(votes)).append_column(
            "evidence", list_array(evidence, sizes)
        )
