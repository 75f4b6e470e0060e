from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_store import TokenStore
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 7 - 100
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == [*range(count)]
    assert perfect_hash.levels.values.nbytes * 8 <= 3.5 * count + 256


def test_round_trip_in_key_order(frame, word_vocabulary, tmp_path):
    rows = make_edge_case_documents()
    tokenizer = word_vocabulary.tokenizer()
    expected = [
        (key, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for key, text in rows
    ]
    documents = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {"key": lit("in the way"), "shard": lit(1)}
    )
    TokenStore.write(documents, tmp_path, word_vocabulary, end_id=2, shard_tokens=700)

    store = TokenStore.open(str(tmp_path))
    lookup_keys_df = documents.select("doc_id").union(
        frame([(49,), (77,), (10**9,)], "doc_id long")
    )
    actual = store.lookup(lookup_keys_df).orderBy("start").collect()
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(key for key, _ in rows if key is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    payload = b"".join(
        (tmp_path / f"{shard.name}.ids").read_bytes() for shard in store.shards
    )
    assert len(store.shards) > 5
    assert np.frombuffer(payload, "<u2").astype("<u4").tobytes() == b"".join(
        row.ids for row in actual
    )
    for key in (None, -(2**63), *range(-3, 150)):
        assert sorted(map(tuple, store.get(key))) == sorted(
            ids for stored_key, ids in expected if stored_key == key
        )


def test_large_token_ids_use_four_bytes_and_keys_can_span_shards(
    frame, byte_vocabulary, tmp_path
):
    documents = frame([(1, "a")] * 3, DOCUMENT_SCHEMA)
    store = TokenStore.write(
        documents, tmp_path, byte_vocabulary, end_id=70_000, shard_tokens=1
    )
    assert len(store.shards) == 3
    assert [ids.tolist() for ids in store.get(1)] == [[64, 70_000]] * 3


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    frame, byte_vocabulary, tmp_path
):
    documents = frame([], DOCUMENT_SCHEMA)
    store = TokenStore.write(documents, tmp_path, byte_vocabulary, end_id=0)
    assert store.lookup(frame([(1,), (None,)], "doc_id long")).collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(documents, tmp_path, byte_vocabulary, end_id=0)
