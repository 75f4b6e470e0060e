"""Test the named corpus queries against their reference SQL, and the pipeline end to end."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.registry import load_reference_sql, get_module_queries
from tallyhouse.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.corpus import apply_random_edits, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
QUERIES_WITH_SQL = {
    name: query
    for name, query in get_module_queries(queries).items()
    if load_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, small_data),
        load_reference_sql(QUERIES_WITH_SQL[name]),
        small_data,
    )


def test_each_pipeline_stage_produces_expected_output(spark, frame, tmp_path):
    # The spam text is synthetic test data.
    clean = [
        (n, generate_text(150, n), "en", "large" if n < 40 else None) for n in range(50)
    ]
    clean += [(50, generate_text(3000, 50), None, "x")]
    duplicates = [
        (100 + n, apply_random_edits(clean[n][1], n % 2, n), "en", "x")
        for n in range(10)
    ]
    duplicates += [clean[20], (None, *clean[21][1:])]
    low_quality = [
        (200 + n, "BUY!! NOW!! " * (70 + n), "en", "large") for n in range(12)
    ] + [(300, None, None, None)]
    labels = [(row[0], 1) for row in clean[::2]] + [
        (row[0], 0) for row in low_quality[:8]
    ]
    frame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    conflicting_cols = {
        name: lit("x") for name in ("keep", "document", "size", "row", "length")
    }
    results = [
        frame(clean + duplicates + low_quality, DOCUMENT_SCHEMA).withColumns(
            conflicting_cols
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))

    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    results[-1] = results[-1].where("piece = 0")
    filtered, deduplicated, mixed, packed = (
        Counter(row.doc_id for row in result.collect()) for result in results[1:]
    )
    assert filtered == Counter(row[0] for row in clean + duplicates)
    assert deduplicated == Counter(row[0] for row in clean)
    # The 10,500-word budget is split 1:2:3, but the last source is capped at three epochs of its 1,500 words.
    assert [sum(mixed[n] for n in ids) for ids in (range(40), [50], range(40, 50))] == [
        13,
        1,
        30,
    ]
    assert packed == mixed


def test_pipeline_handles_empty_tables(spark, frame, tmp_path):
    frame([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
