import re
from collections import Counter, defaultdict
from math import log

import pyarrow as pa
import pytest
import xxhash

from stockloom.llm import queries, urls
from stockloom.llm.definitions import URL_RULES_SQL
from tests.llm.corpora import (
    make_dataframe,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import rows


def pages(spark, records):
    return make_dataframe(spark, list(records), page_id=pa.int64(), url=pa.string())


class WittenBell:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, character in self.steps(text):
                for start in range(order + 1):
                    self.after[context[start:]][character] += 1

    def steps(self, text):
        padded = urls.START * self.order + text + urls.STOP
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context, character):
        lower_order_prob = (
            self.probability(context[1:], character)
            if context
            else urls.UNSEEN_CHAR_PROBABILITY
        )
        counts = self.after[context]
        return (
            (counts[character] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    def mean_log_likelihood(self, text):
        return sum(log(self.probability(*ngram)) for ngram in self.steps(text)) / (
            len(text) + 1
        )


def test_rules_use_longest_match_on_whole_domain_labels(spark):
    cases = {
        "HTTP://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?next=http://a.net/es/": ("example.com", "", None, None),
        "ftp://net/fr/x": ("net", "/fr/x", "net/fr/", "block"),
        "https://intranet/fr/": ("intranet", "/fr/", None, None),
        "https://É.com:80/": ("É.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(pages(spark, enumerate(cases)), queries.URL_RULES)
    assert [row[2:] for row in rows(result_df)] == list(cases.values())


def test_log_ratios_match_reference_models_and_generalize_to_unmatched_urls(spark):
    def make_address(n, domain):
        return f"{generate_text(n, 1)}.{domain}/{'casino-bonus-🎰' if n % 2 else 'articles/history'}/{n}"

    labeled_addresses = [
        make_address(n, "bad" if n % 2 else "good") for n in range(200)
    ]
    addresses = labeled_addresses + [make_address(n, "org") for n in range(200, 240)]
    rules = [urls.Rule("allow", "good", "/"), urls.Rule("block", "bad", "/")]
    classified_df = urls.classify_urls(
        pages(spark, enumerate(f"https://{address}" for address in addresses)),
        rules,
        order=3,
    )
    _, verdicts, log_ratios = zip(
        *rows(classified_df, "page_id", "verdict", "log_ratio")
    )

    def is_in_training_split(pattern):
        return (
            int.from_bytes(xxhash.xxh64_digest(pattern.encode(), 42), signed=True)
            % urls.CALIBRATION_SHARE
            != 0
        )

    patterns = [re.sub("[0-9]", "0", address) for address in addresses]
    allow_model, block_model = (
        WittenBell(filter(is_in_training_split, patterns[label:200:2]), 3)
        for label in (0, 1)
    )
    expected = [
        block_model.mean_log_likelihood(pattern)
        - allow_model.mean_log_likelihood(pattern)
        for pattern in patterns
    ]
    assert log_ratios == pytest.approx(expected, abs=1e-5)
    assert verdicts == ("allow", "block") * 120


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_urls_are_allowed_without_training_examples(spark, monkeypatch):
    monkeypatch.setattr(urls, "MODEL_BROADCAST_BYTES", 0)
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, "x://" + "é\n" * 20_000),
        (4, "http://a.org/"),
        (4, "http://a.org/"),
        (None, "x"),
    ]
    classified_df = urls.classify_urls(
        with_conflicting_columns(pages(spark, edge_case_rows)), queries.URL_RULES
    )
    assert rows(classified_df, "page_id", "verdict", "block_probability") == [
        (n, "allow", 0.5) for n in (1, 2, 3, 4, 4)
    ]
    assert rows(urls.classify_urls(pages(spark, []), [])) == []


def test_url_verdicts_match_sql_rules(spark, larger_sample_dir):
    actual = [
        (*row[:4], row[3] and row[4])
        for row in rows(queries.url_verdicts(spark, larger_sample_dir))
    ]
    assert actual == run_duckdb_query(URL_RULES_SQL, larger_sample_dir, "pages")
