"""Rule-based URL classification with a character language model fallback, using only DataFrame operations.

One model is trained on the URLs that the rules allow and another on those they block. Both are variable-order Markov
models with Witten-Bell smoothing: a context is weighted by how often it was observed, and an unseen context backs off
to shorter ones. A URL's log ratio is its mean log-likelihood difference per character.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from stockloom.llm.calibration import Sigmoid, fit_sigmoid
from stockloom.llm.corpus import ascii_lower, stored
from stockloom.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
START, STOP = "\x02", "\x03"

# An unseen character gets this fraction of the probability mass reserved by smoothing.
UNSEEN_CHAR_PROBABILITY = 1 / 256

# One in this many normalized URLs is held out from training for calibration.
CALIBRATION_SHARE = 5

# Log-likelihoods are summed as fixed-point integers so the result does not depend on summation order.
FIXED_POINT_SCALE = 1_000_000

MODEL_BROADCAST_BYTES = 8 << 20


class Rule(NamedTuple):
    """A verdict for URLs that match a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the longest matching `rule` and its verdict in `ruled`.

    `rule` and `ruled` are null if no rule matches, and ties go to the first rule. A URL that is null or has no `://`
    gets an empty host and path.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = col("host")
    path = col("path")
    url_pattern = "://([^/?#]*)([^?#]*)"
    parsed = pages.where(col("page_id").isNotNull()).select(
        "page_id",
        url.alias("url"),
        ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("ruled"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, ruled: string>"),
    )
    return parsed.withColumn("best", best_match).select(*parsed.columns, "best.*")


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Allow or block each page by rule. Block unmatched pages whose calibrated probability exceeds the threshold.

    `order` is the maximum context length. Returns `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` (higher
    means more similar to the blocked URLs) and `block_probability`. A null URL is treated as empty. If the rules match
    too few URLs for calibration, the probability is their base rate; with no matches it is 0.5, which is allowed by
    default. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    labelled = stored(
        apply_rules(pages, rules).withColumn("shape", _normalize_url("url")).drop("url")
    )
    verdict_counts = (
        count_if(col("ruled") == verdict).alias(verdict) for verdict in (ALLOW, BLOCK)
    )
    urls = (
        labelled.groupBy("shape")
        .agg(*verdict_counts)
        .withColumn("shape_no", monotonically_increasing_id())
    )
    urls = stored(
        urls.withColumn(
            "held_out", pmod(xxhash64("shape"), lit(CALIBRATION_SHARE)) == 0
        )
    )

    padded = concat(lit(START * order), "shape", lit(STOP))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = urls.select(
        "shape_no", "held_out", ALLOW, BLOCK, explode(ngram_array).alias("gram")
    )
    ngram_ratios = _join_model_table(
        ngrams.select("shape_no", "gram"), _ngram_log_ratios(ngrams, order), "gram"
    )
    ratios = ngram_ratios.groupBy("shape_no").agg(
        (F.sum("ratio") / count("*") / FIXED_POINT_SCALE).alias("log_ratio")
    )
    scored = stored(urls.join(ratios, "shape_no"))

    probability = _calibrate(scored).probability(col("log_ratio"))
    verdict = coalesce("ruled", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return _join_model_table(
        labelled, scored.select("shape", "log_ratio"), "shape"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _normalize_url(url: str) -> Column:
    """Normalize a URL for the models: lowercase it, strip the scheme and replace every digit with 0."""
    return translate(
        regexp_replace(ascii_lower(url), "^[a-z]+://", ""), "123456789", "0" * 9
    )


def _join_model_table(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return lookup(df, table, [key], "inner", max_bytes=MODEL_BROADCAST_BYTES)


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the log-likelihood ratio of each distinct n-gram's last character given its context."""
    models = ALLOW, BLOCK
    train_counts = (
        F.sum(when(col("held_out"), 0).otherwise(col(model))).alias(model)
        for model in models
    )
    ngram_counts = stored(ngrams.groupBy("gram").agg(*train_counts))
    suffixes = ngram_counts.withColumn(
        "size", explode(sequence(lit(1), lit(order + 1)))
    )
    suffixes = suffixes.withColumn("ending", right("gram", "size"))

    counts = suffixes.groupBy("ending").agg(
        *(F.sum(model).alias(model) for model in models)
    )
    counts = stored(counts.withColumn("context", left("ending", length("ending") - 1)))
    contexts = counts.groupBy("context").agg(
        *(F.sum(model).alias(f"{model}_total") for model in models),
        *(count_if(col(model) > 0).alias(f"{model}_kinds") for model in models),
    )
    statistics = _join_model_table(counts, contexts, "context").drop("context")
    levels = _join_model_table(
        suffixes.select("gram", "size", "ending"), statistics, "ending"
    ).groupBy("gram")
    levels = levels.agg(
        sort_array(collect_list(struct("size", *statistics.columns))).alias("levels")
    )

    def likelihood(model: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            total = level[f"{model}_total"]
            n_distinct = level[f"{model}_kinds"]
            return when(
                total > 0, (level[model] + n_distinct * backoff) / (total + n_distinct)
            ).otherwise(backoff)

        return aggregate("levels", lit(UNSEEN_CHAR_PROBABILITY), interpolate)

    ratio = F.round(
        log(likelihood(BLOCK) / likelihood(ALLOW)) * FIXED_POINT_SCALE
    ).cast("long")
    return levels.select("gram", ratio.alias("ratio"))


def _calibrate(scored: DataFrame) -> Sigmoid:
    """Fit a sigmoid to a histogram of held-out log ratios. Smoothing bounds the ratios, and hence the bin count."""
    held_out = scored.where(col("held_out") & (col(ALLOW) + col(BLOCK) > 0))
    return fit_sigmoid(
        held_out.groupBy(F.round("log_ratio", 2))
        .agg(F.sum(BLOCK), F.sum(ALLOW))
        .collect()
    )
