"""Test token encoding and counting against the tokenizers library's output for full texts."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import tokenization
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.token_counts import BpeMerger, with_token_counts
from tallyhouse.llm.tokenization import ChunkCache, Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [*" \n\t.,!'asA1é  ́Σ", "  ", "the", "'ll", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)


def as_bytes(texts: list[str]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(texts))


def get_reference_token_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_per_word_encoding_matches_full_text_encoding(request, name):
    vocabulary = request.getfixturevalue(name)
    encode = Encoder(vocabulary, end_id=7)
    tokenizer = vocabulary.tokenizer()

    def assert_matches_reference(texts):
        assert [ids.tolist() for ids in encode(as_bytes(texts))] == [
            [*ids, 7] for ids in get_reference_token_ids(tokenizer, texts)
        ]

    assert vocabulary.is_wordwise
    assert_matches_reference([*EDGE_CASE_TEXTS[1:], generate_text(2000, 1)])
    settings(max_examples=150, deadline=None)(
        given(TEXTS_STRATEGY)(assert_matches_reference)
    )()


def test_cache_eviction_does_not_change_encoding(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 100)
    encode = Encoder(byte_vocabulary, end_id=0)
    tokenizer = byte_vocabulary.tokenizer()
    for text in (generate_text(80, seed % 2) for seed in range(4)):
        assert [
            encode(as_bytes([text])).values[:-1].tolist()
        ] == get_reference_token_ids(tokenizer, [text])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_vocabulary, tmp_path
):
    definition = json.loads(byte_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    vocabulary = Vocabulary(tmp_path / "prefixed.json")
    texts = EDGE_CASE_TEXTS[1:]
    encoded = Encoder(vocabulary, end_id=0)(as_bytes(texts))
    assert [ids[:-1].tolist() for ids in encoded] == get_reference_token_ids(
        vocabulary.tokenizer(), texts
    )


def test_bpe_merger_matches_reference_tokenizer(byte_vocabulary):
    cache = ChunkCache(BpeMerger(byte_vocabulary).tokenize)
    tokenizer = byte_vocabulary.tokenizer()

    def assert_matches_reference(texts):
        assert [
            ids.tolist() for ids in cache.ids(as_bytes(texts))
        ] == get_reference_token_ids(tokenizer, texts)

    assert_matches_reference(
        [
            *EDGE_CASE_TEXTS[1:],
            generate_text(2000, 1),
            generate_text(100_000, 2).replace(" ", "").replace(".", ""),
        ]
    )
    settings(max_examples=150, deadline=None)(
        given(TEXTS_STRATEGY)(assert_matches_reference)
    )()


def test_bpe_merger_rejects_unsupported_vocabulary(word_vocabulary):
    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeMerger(word_vocabulary)


def test_token_counts_handle_edge_case_rows(frame, byte_vocabulary):
    rows = make_edge_case_documents()
    tokenizer = byte_vocabulary.tokenizer()
    documents = frame(rows, DOCUMENT_SCHEMA).withColumn("n_tokens", lit("in the way"))
    counts_df = with_token_counts(documents, byte_vocabulary).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(*get_reference_token_ids(tokenizer, [text or ""])),
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
    assert (
        with_token_counts(frame([], DOCUMENT_SCHEMA), byte_vocabulary).collect() == []
    )
