from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tallyhouse.llm.queries import document_quality, score_quality
from tallyhouse.llm.site_quality import SitePriors, parse_url_site
from tallyhouse.llm.text_classifier import TextClassifier
from tallyhouse.sources.dataset import Dataset
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
HIGH_CONFIDENCE_LOGIT = 20.0


def test_accuracy_on_held_out_labels(spark, small_data):
    documents, labels = map(Dataset(spark, small_data).table, ("documents", "labels"))
    is_held_out = pmod(xxhash64("doc_id"), lit(3)) == 0
    classifier = TextClassifier.fit(documents, labels.where(~is_held_out))
    scored_df = score_quality(documents, classifier.evidence("text"), classifier).join(
        labels.where(is_held_out), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.25


def test_site_priors_adjust_borderline_scores_by_sample_size(frame, hot_keys):
    rng = np.random.default_rng(0)
    rows = [
        (
            f"https://host{host}.example/path{path}/page",
            HIGH_CONFIDENCE_LOGIT if is_good else -HIGH_CONFIDENCE_LOGIT,
        )
        for host, host_rate in enumerate(rng.beta(2, 2, 80))
        for path, path_rate in enumerate(
            rng.beta(10 * host_rate, 10 * (1 - host_rate), 10)
        )
        for is_good in rng.random(20) < path_rate
    ]
    rows += [("https://large.example/news/1", HIGH_CONFIDENCE_LOGIT)] * 200 + [
        ("https://large.example/ads/1", -HIGH_CONFIDENCE_LOGIT)
    ] * 60
    rows += [
        ("https://sparse.example/news/1", HIGH_CONFIDENCE_LOGIT),
        ("https://large.example/ads/fine", HIGH_CONFIDENCE_LOGIT),
    ]
    test_sites = "large.example/news/ large.example/ads/ LARGE.example/new/ sparse.example/news/ new.example/".split()
    rows += [(f"https://{site}?", 0.0) for site in test_sites] + [
        (None, 0.0),
        ("https://new.example/empty", None),
    ]
    pages = frame(rows, "url string, evidence double")
    site_cols = parse_url_site("url")

    priors = SitePriors.fit(pages, *site_cols, col("evidence"), base_log_odds=0.0)
    scored_by_url = {
        row.url: row
        for row in priors.judge(pages, *site_cols, col("evidence")).collect()
    }
    news, ads, new_path, sparse, new_host = (
        scored_by_url[f"https://{site}?"].quality_score for site in test_sites
    )
    assert 2.5 < priors.host_strength < 6 and 6 < priors.path_strength < 14
    assert news > 0.95 and ads < 0.2
    assert (
        news
        > new_path
        > sparse
        > new_host
        == pytest.approx(priors.global_rate)
        == scored_by_url[None].site_prior
    )
    assert (
        scored_by_url["https://large.example/ads/fine"].keep
        and not scored_by_url["https://new.example/empty"].keep
    )


def verdicts(frame, data_dir, rows, labels):
    documents = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("x") for name in ("evidence", "keep", "label")}
    )
    documents.write.parquet(str(data_dir / "documents.parquet"))
    frame(labels, LABEL_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return [
        (row.doc_id, row.keep)
        for row in document_quality(documents.sparkSession, data_dir)
        .sort("doc_id")
        .collect()
    ]


def test_document_quality_handles_edge_case_rows(frame, tmp_path):
    # The spam text is synthetic test data.
    rows = [
        (
            n,
            generate_text(60 + n, n) if n % 4 else "BUY!! NOW!! " * (30 + n),
            f"s{n % 3}",
            "en",
        )
        for n in range(60)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (100, 1),
        (999, 0),
    ]
    rows += [
        (100, None, "s0", "en"),
        (101, " \n", None, None),
        *[(102, generate_text(100_000, 1), None, "en")] * 2,
    ]
    rows += [(None, generate_text(80, 7), "s1", None)]
    expected = [
        (None, True),
        *((n, n % 4 > 0) for n in range(60)),
        (100, False),
        (101, False),
    ] + [(102, True)] * 2
    assert verdicts(frame, tmp_path, rows, labels) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, "Some words.", "s", "en"), (2, "!!!", "s", "en")]]
)
def test_keeps_all_documents_when_labels_are_empty(frame, tmp_path, rows):
    assert verdicts(frame, tmp_path, rows, []) == [(row[0], True) for row in rows]
