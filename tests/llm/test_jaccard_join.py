from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.words import shingle_sets, word_hashes
from tests.compare import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    apply_random_edits,
    generate_text,
    words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(
    rows, threshold=Fraction(4, 5), width=5
) -> tuple[Counter, Counter]:
    """Compute the expected ``groups`` and ``link_counts`` from all pairs. Duplicate rows count as one document."""
    doc_ids = [doc_id for doc_id, _ in rows]
    doc_shingles = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    neighbors = [{row} for row in rows]
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        overlap = len(left & right)
        if overlap and overlap * threshold.denominator >= threshold.numerator * (
            len(left) + len(right) - overlap
        ):
            neighbors[i].add(rows[j])
            neighbors[j].add(rows[i])
            for member in (
                merged := set() if j in groups[i] else groups[i] | groups[j]
            ):
                groups[member] = merged
    group_ids = [
        min({doc_ids[member] for member in group} - {None}, default=None)
        for group in groups
    ]
    link_counts = [len(documents) - 1 for documents in neighbors]
    return Counter(
        zip(doc_ids, map(len, doc_shingles), group_ids, strict=True)
    ), Counter(zip(doc_ids, link_counts, strict=True))


def collect_join_results(join: JaccardJoin) -> tuple[Counter, Counter]:
    return to_multiset(join.groups()), to_multiset(join.link_counts())


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x00\x1c", max_size=40), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(row)
        for row in shingle_sets(
            word_hashes(RaggedArray.from_binary(pa.array(texts))), width
        )
    ]
    exact = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.dictionaries(st.integers(0, 11), st.integers(1, 4), min_size=1),
    st.integers(1, 15),
    st.integers(1, 3),
)
def test_divide_skip_matches_brute_force(documents, query, min_overlap, stride):
    doc_terms = RaggedArray.of_lengths(
        np.array([term for terms in documents for term in terms]),
        [*map(len, documents)],
    )
    matches = InvertedIndex(doc_terms).search(
        *np.array([*query.items()]).T,
        min_overlap,
        lambda start: start + -start % stride,
    )
    overlaps = [sum(query.get(term, 0) for term in terms) for terms in documents]
    assert list(matches) == [
        (n, overlap)
        for n, overlap in enumerate(overlaps)
        if overlap >= min_overlap and n % stride == 0
    ]


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a large duplicate cluster with near misses, a similarity chain, shared boilerplate and borderline pairs."""
    texts = [
        apply_random_edits(generate_text(120, 1), seed % 8, seed) for seed in range(900)
    ]
    chain_words = words(400, 2)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(1 + seed % 30, 1000 + seed)} {generate_text(40, 3)}"
        for seed in range(120)
    ]
    texts += [
        " ".join(words(length, seed))
        for seed, lengths in ((4, (104, 84)), (5, (104, 83)))
        for length in lengths
    ]
    texts += ["Few words", "few\tWORDS ", "few words more", "É", "é", "", " "]
    return [
        (int(doc_id), text)
        for doc_id, text in zip(
            np.random.default_rng(0).permutation(len(texts)), texts, strict=True
        )
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "shard_entries"), [("0.8", 5, 8000), ("0.95", 2, 1 << 16)]
)
def test_groups_match_brute_force(frame, hot_keys, threshold, width, shard_entries):
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(
        frame(rows, DOCUMENT_SCHEMA),
        float(threshold),
        width,
        shard_entries=shard_entries,
    )
    groups, link_counts = brute_force_jaccard_join(rows, Fraction(threshold), width)
    assert collect_join_results(join) == (groups, link_counts)
    assert sorted(row.doc_id for row in join.representatives().collect()) == sorted(
        {group_id for *_, group_id in groups}
    )


def test_handles_edge_case_documents(frame):
    rows = make_edge_case_documents() + [
        (None, "twice"),
        (7000, apply_random_edits(generate_text(30_000, 99), 100, 1)),
        (7001, "No ID"),
    ]
    documents_df = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("x") for name in ("document", "size", "row")}
    )
    join = JaccardJoin(documents_df)
    assert collect_join_results(join) == brute_force_jaccard_join(rows)
    expected_rows = {row for row in rows if row[0] != 2**63 - 1} - {
        (None, "twice"),
        (None, "no id"),
    }
    assert to_multiset(join.representatives()) == Counter(
        (*row, "x", "x", "x") for row in expected_rows
    )


def test_empty_table_has_no_groups(frame):
    join = JaccardJoin(frame([], DOCUMENT_SCHEMA))
    assert (
        join.groups().collect()
        == join.link_counts().collect()
        == join.representatives().collect()
        == []
    )
