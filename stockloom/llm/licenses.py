"""Detect license notices with an exact set-containment join, using only DataFrame operations.

Each text is split into blocks twice as long as the longest template, with 50% overlap, so every notice falls entirely
within a block regardless of line wrapping. A block matches a template if it contains at least `threshold` of the
template's distinct words. Candidates are generated with the prefix, length and positional filters of PPJoin (Xiao et
al., 2008), with words ordered by the number of blocks in the corpus that contain them.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockloom.llm.corpus import (
    ascii_lower,
    index_range,
    literal_table,
    repartition_if_small,
    stored,
    select_texts,
)
from stockloom.llm.license_templates import PHRASES, TEMPLATES, Template
from stockloom.operators.joins import FIXED_TABLE_BYTES, lookup

# Matches a run of digits, letters and non-ASCII characters in lowercased text.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Label each document by its exact phrase matches and its block-level template matches.

    Returns `doc_id`, `n_words`, the phrase match count `n_base`, the `first_word` and `last_word` positions at which
    a phrase starts (null if none), the phrases' `base_labels`, all `labels`, and a `score`: 1 for a phrase match, else
    the highest containment of a matched template, else 0. Labels are sorted arrays. When several templates in a family
    match a block, the closest match in word order provides the label, so an unrelated nearby word cannot select the
    wrong license variant. Ties are broken by higher containment, then larger overlap, then earlier template.

    Null or empty texts have no words and no labels. Duplicate rows each get a result; rows with a null id are dropped.
    """
    scanned = _scan_texts(docs, templates, phrases)
    match_quality = struct("in_order", "containment", "overlap", -col("template"))
    best_matches = _match_templates(scanned, templates, threshold).groupBy(
        "row", "first_word", "family"
    )
    best_matches = best_matches.agg(
        max_by("label", match_quality).alias("label"),
        F.max("containment").alias("containment"),
    )
    doc_matches = best_matches.groupBy("row").agg(
        collect_set("label").alias("matched"), F.max("containment").alias("containment")
    )

    phrase_matches = col("places")
    base_labels = array_sort(array_distinct(phrase_matches["label"]))
    return scanned.join(doc_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["word"]).cast("long").alias("first_word"),
        array_max(phrase_matches["word"]).cast("long").alias("last_word"),
        base_labels.alias("base_labels"),
        array_sort(array_union(base_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        when(size(phrase_matches) > 0, 1.0)
        .otherwise(coalesce("containment", lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return all block-template matches: `doc_id`, the block's `first_word`, `template`, `label`, `containment`."""
    matches = _match_templates(_scan_texts(docs, templates, {}), templates, threshold)
    return matches.select("doc_id", "first_word", "template", "label", "containment")


def split_words(text: str) -> list[str]:
    """Split a phrase or template into words, using the same tokenization as the document scan."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def block_stride(templates: Sequence[Template]) -> int:
    """Return the number of words between the starts of consecutive blocks."""
    return max([1, *(len(split_words(template.text)) for template in templates)])


def _distinct_bigrams(text: str) -> list[str]:
    """Return the distinct word bigrams of a template."""
    return sorted({" ".join(bigram) for bigram in pairwise(split_words(text))})


def _scan_texts(
    docs: DataFrame, templates: Sequence[Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Scan the texts in a single pass. Each block keeps only the words and bigrams that occur in some template."""
    words = col("words")
    vocab_words = col("known")
    stride = block_stride(templates)
    vocabulary = sorted(
        {word for template in templates for word in split_words(template.text)}
    )
    template_bigrams = sorted(
        {
            bigram
            for template in templates
            for bigram in _distinct_bigrams(template.text)
        }
    )

    def build_block(index: Column) -> Column:
        block_words = array_compact(
            F.slice(vocab_words, index * stride + 1, 2 * stride)
        )
        bigrams = F.filter(
            F.slice("pairs", index * stride + 1, 2 * stride - 1),
            lambda bigram: bigram.isin(template_bigrams),
        )
        return struct(
            array_distinct(block_words).alias("words"), bigrams.alias("pairs")
        )

    tokenized = (
        repartition_if_small(select_texts(docs))
        .withColumn(
            "words", regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
        )
        .withColumn(
            "known", transform(words, lambda word: when(word.isin(vocabulary), word))
        )
        .withColumn(
            "pairs",
            transform(
                vocab_words,
                lambda word, pos: concat(word, lit(" "), get(vocab_words, pos + 1)),
            ),
        )
    )

    # Referencing `pairs` a second time stops Spark from inlining it, which would recompute it for every block.
    n_blocks = F.ceil(size("pairs") / stride).cast("int")
    return stored(
        tokenized.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            transform(index_range(n_blocks), build_block).alias("blocks"),
        )
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized = [
        (split_words(phrase), label)
        for phrase, label in phrases.items()
        if split_words(phrase)
    ]

    def match_phrases_at(pos: Column) -> Column:
        labels = (
            when(F.slice(words, pos + 1, len(phrase)) == lit(phrase), label)
            for phrase, label in tokenized
        )
        matched_labels = array_compact(array(*labels).cast("array<string>"))
        return transform(
            matched_labels,
            lambda label: struct(pos.alias("word"), label.alias("label")),
        )

    candidate_starts = F.filter(
        index_range(size(words)),
        lambda pos: words[pos].isin([phrase[0] for phrase, _ in tokenized]),
    )
    return flatten(transform(candidate_starts, match_phrases_at))


def _match_templates(
    scanned: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a share above 0 and up to 1")
    blocks = scanned.select(
        "row", "doc_id", posexplode("blocks").alias("block", "content")
    )
    blocks = blocks.select("row", "doc_id", "block", "content.*")

    # Safe to collect: at most one row per template word, regardless of corpus size.
    block_counts = dict(
        blocks.select(explode("words")).groupBy("col").count().collect()
    )
    word_sets = [set(split_words(template.text)) for template in templates]
    words_by_frequency = sorted(
        set().union(*word_sets), key=lambda word: (block_counts.get(word, 0), word)
    )
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, start=1)}
    template_rows = [
        template._asdict()
        | {
            "template": index,
            "wanted": sorted(map(word_ranks.get, words)),
            "needed": ceil(round(threshold * len(words), 9)),
        }
        | {"wanted_pairs": _distinct_bigrams(template.text)}
        for index, (template, words) in enumerate(zip(templates, word_sets))
        if words
    ]
    min_overlap = min((template["needed"] for template in template_rows), default=1)

    block_ranks = col("held")
    template_ranks = col("wanted")
    required_overlap = col("needed")
    schema = "template int, label string, family string, wanted array<long>, needed int, wanted_pairs array<string>"
    postings = literal_table(scanned.sparkSession, template_rows, schema).select(
        "*", _explode_prefix_tokens(template_ranks, required_overlap, "wanted_at")
    )
    global_order = lit(words_by_frequency).cast("array<string>")

    # Most blocks contain only common words that are in no template's prefix, so filter them out before sorting.
    prefix_ranks = {
        rank
        for row in template_rows
        for rank in row["wanted"][: len(row["wanted"]) - row["needed"] + 1]
    }
    prefix_words = [
        word for word in words_by_frequency if word_ranks[word] in prefix_ranks
    ]
    probes = (
        blocks.where(
            (size("words") >= min_overlap)
            & exists("words", lambda word: word.isin(prefix_words))
        )
        .withColumn(
            "held",
            sort_array(
                transform("words", lambda word: array_position(global_order, word))
            ),
        )
        .select(
            "row",
            "doc_id",
            "block",
            "held",
            "pairs",
            _explode_prefix_tokens(block_ranks, lit(min_overlap), "held_at"),
        )
    )
    length_filter = size(block_ranks) >= required_overlap
    positional_filter = (
        least(
            size(block_ranks) - col("held_at"), size(template_ranks) - col("wanted_at")
        )
        >= required_overlap
    )
    candidates = lookup(
        probes, postings, ["rank"], "inner", max_bytes=FIXED_TABLE_BYTES
    )

    # The join emits a candidate pair once per shared prefix word. Deduplicate by verifying it only on the rarest one.
    shared_ranks = array_intersect(block_ranks, template_ranks)
    is_verified = (array_min(shared_ranks) == col("rank")) & (
        size(shared_ranks) >= required_overlap
    )
    n_missing_bigrams = size(array_except("wanted_pairs", "pairs"))
    n_matched_bigrams = size("wanted_pairs") - n_missing_bigrams
    return candidates.where(length_filter & positional_filter & is_verified).select(
        "row",
        "doc_id",
        (col("block").cast("long") * block_stride(templates)).alias("first_word"),
        "template",
        "label",
        "family",
        size(shared_ranks).alias("overlap"),
        (size(shared_ranks) / size(template_ranks)).alias("containment"),
        (n_matched_bigrams - n_missing_bigrams).alias("in_order"),
    )


def _explode_prefix_tokens(
    ranks: Column, min_overlap: Column, position_col: str
) -> Column:
    """Emit a row per word in a set's rarest-first prefix. Any set sharing `min_overlap` words must contain one."""
    return posexplode(F.slice(ranks, 1, size(ranks) - min_overlap + 1)).alias(
        position_col, "rank"
    )
