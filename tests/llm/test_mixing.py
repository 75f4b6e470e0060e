from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, size, split

from tallyhouse.llm.mixing import SourceMixer, assign_cyclic_weights
from tallyhouse.operators.frames import local_frame
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = "doc_id long, source string, text string"

# In code point order, the source weights are B 1, a 2, tiny 3, void 1, é 2 and null 3. The budget is 4,000 words.
# "tiny" is capped at 30 and "void" at 0, which leaves 3,970 words for the remaining total weight of 8.
TARGETS = {"B": 496.25, "a": 992.5, "tiny": 30, "void": 0, "é": 992.5, None: 1488.75}
ROWS = [
    *((doc_id, "B", generate_text(25, doc_id)) for doc_id in range(40)),
    (40, "B", generate_text(1000, 40)),
    *((100 + i, "a", generate_text(10, i)) for i in range(40)),
    (None, "tiny", generate_text(10, 1)),
    (201, "void", None),
    (202, "void", " \t\n"),
    *[(300, "é", generate_text(33, 2))] * 30,
    *((400 + i, None, generate_text(20, i)) for i in range(30)),
]


@pytest.fixture(scope="module")
def documents(spark):
    return local_frame(spark, ROWS, DOCUMENT_SCHEMA).withColumns(
        {name: lit("x") for name in ("size", "document", "copies")}
    )


@pytest.fixture(scope="module")
def mix(documents):
    return SourceMixer(blocks_per_shard=500).plan(
        documents, assign_cyclic_weights(documents, [1.0, 2.0, 3.0])
    )


def sum_by_key(rows, key_col: str, value_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key_col]] += row[value_col]
    return totals


def test_sources_reach_targets_with_balanced_epochs(mix):
    rows = mix.documents().collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _, _ in ROWS
    )
    assert {row.source: row.target for row in rows} == TARGETS
    assert dict(sum_by_key(rows, "source", "taken")) == pytest.approx(TARGETS, abs=1)
    for row in rows:
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    allocated, expected = Counter(), Counter()
    for block in range(4000):
        next_source = max(
            TARGETS, key=lambda source: TARGETS[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // 500, next_source] += 1
    assert mix.block_words == 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == expected


def test_spans_fill_shards_and_match_sampled_word_counts(mix):
    spans = mix.spans().collect()
    assert sum_by_key(spans, "shard", "n_words") == dict.fromkeys(range(8), 500)
    assert sum_by_key(spans, "doc_id", "n_words") == +sum_by_key(
        mix.documents().collect(), "doc_id", "taken"
    )


def test_apply_upsamples_and_downsamples_whole_rows(mix, documents):
    mixed_df = mix.apply(documents)
    rows = mixed_df.withColumn("words", size(split("text", " "))).collect()
    assert mixed_df.dtypes == documents.dtypes
    assert {tuple(row[:3]) for row in rows} <= set(ROWS)
    word_counts = sum_by_key(rows, "source", "words")
    for source, max_doc_words in {
        "B": 1000,
        "a": 10,
        "tiny": 0,
        "void": 0,
        "é": 33,
        None: 20,
    }.items():
        assert word_counts[source] == pytest.approx(
            TARGETS[source], abs=max_doc_words / 2 + 1
        )


def test_apply_shuffles_document_text_once(mix, documents, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    mix.apply(documents).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1


def test_block_sampling_depends_on_seed_not_partitioning(frame):
    documents = frame(
        [(doc_id, f"s{doc_id % 3}", "word " * 300) for doc_id in range(90)],
        DOCUMENT_SCHEMA,
    )
    weights = frame(
        [("s0", 1.0), ("s1", 4.0), ("absent", 9.0)], "source string, weight double"
    )

    def collect_plan(df, seed):
        return sorted(
            SourceMixer(budget_share=0.5, seed=seed)
            .plan(df, weights)
            .documents()
            .collect()
        )

    baseline = collect_plan(documents, seed=1)
    assert (
        baseline
        == collect_plan(documents.repartition(5), seed=1)
        != collect_plan(documents, seed=2)
    )
    assert dict(sum_by_key(baseline, "source", "taken")) == {
        "s0": 2700,
        "s1": 10_800,
        "s2": 0,
    }


def test_empty_input_produces_empty_mix(frame):
    documents = frame([], DOCUMENT_SCHEMA)
    mix = SourceMixer().plan(documents, assign_cyclic_weights(documents, [1.0]))
    assert mix.documents().collect() == mix.apply(documents).collect() == []
