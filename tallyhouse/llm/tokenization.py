"""Tokenize full texts with a ``tokenizers`` JSON file, caching common words so each is encoded once per task.

Token ids are represented in Spark as one binary value per text: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import RaggedArray, release_free_memory
from tallyhouse.operators.frames import estimate_size_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Lookup cost per slice scales with the cache size, so text slices should be larger than the cache.
TOKENIZER_SLICE_BYTES = 4 << 20

_CACHE_BYTES = 2 << 20
_BYTES_PER_TASK = 32 << 20
_MAX_TASKS = 1 << 24
_NEW_CHUNKS_PER_BATCH = 16_384
_CHUNKS_PER_CALL = 64

# Space and line feed, as represented in byte-level vocabularies.
_WORD_START_MARKERS = "ĠĊ"

# Never split on "|", because it appears in special tokens.
_OTHER, _SPACE, _LETTER, _PUNCTUATION = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(string.punctuation.replace("|", ""), _PUNCTUATION),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))

# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x10000))
    if character.isspace()
]

# Tokenizer steps that never cross a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def estimate_tokenizer_tasks(texts: DataFrame) -> int:
    """Choose a task count that uses every core but keeps tasks large, since each must warm its own cache."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return min(
        cores * max(1, estimate_size_bytes(texts) // (cores * _BYTES_PER_TASK)),
        _MAX_TASKS,
    )


class Vocabulary:
    """A tokenizer definition, read once and serialized with the tasks so executors do not need the file."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self.definition)
        self.is_wordwise = _is_wordwise(definition)

        # Each word has one boundary token, marked by the end-of-word suffix if set, otherwise by leading whitespace.
        self.word_suffix = definition["model"].get("end_of_word_suffix")
        ids = self.tokenizer().get_vocab()
        self.largest_id = max(ids.values())
        self.marks_word = np.zeros(self.largest_id + 1, bool)
        for marker in [self.word_suffix] if self.word_suffix else _WORD_START_MARKERS:
            self.marks_word[
                [token_id for token, token_id in ids.items() if marker in token]
            ] = True

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ChunkCache:
    """Tokenizes texts chunk by chunk, with a size-bounded cache of previously seen chunks.

    A chunk is a word with its leading whitespace, or the punctuation after a word. ``tokenize`` returns the
    token ids for a list of uncached chunks.
    """

    def __init__(self, tokenize: Callable[[list[str]], RaggedArray]) -> None:
        self._tokenize = tokenize
        self._chunks = pa.array([], pa.binary())
        self._ids = RaggedArray.of_lengths(np.empty(0, TOKEN_ID_DTYPE), [])

    def ids(self, texts: RaggedArray) -> RaggedArray:
        chunks = self._numbered_chunks(texts)
        ids = RaggedArray.from_binary(
            self._ids.to_binary().take(chunks.values), TOKEN_ID_DTYPE
        )
        return RaggedArray(ids.values, ids.offsets[chunks.offsets])

    def counts(self, texts: RaggedArray) -> np.ndarray:
        chunks = self._numbered_chunks(texts)
        return chunks.sums(self._ids.lengths[chunks.values])

    def _make_room(self) -> None:
        """Evict the most recently added chunks, which are likely the rarest, until the cache fits its limit."""
        while len(self._chunks) and self._chunks.nbytes > _CACHE_BYTES:
            self._chunks = self._chunks[: len(self._chunks) * 7 // 8]
        offsets = self._ids.offsets[: len(self._chunks) + 1]
        self._ids = RaggedArray(self._ids.values[: offsets[-1]], offsets)
        release_free_memory()

    def _numbered_chunks(self, texts: RaggedArray) -> RaggedArray:
        """Dictionary-encode the chunks and cache any new ones. Cached chunks go first to keep their indices."""
        self._make_room()
        n_cached = len(self._chunks)
        boundaries = _find_chunk_boundaries(texts)
        encoded = pa.concat_arrays(
            [self._chunks, RaggedArray(texts.values, boundaries).to_binary()]
        ).dictionary_encode()
        self._chunks = encoded.dictionary
        ids = [self._ids]
        for start in range(n_cached, len(self._chunks), _NEW_CHUNKS_PER_BATCH):
            new_chunks = self._chunks.slice(start, _NEW_CHUNKS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
            ids.append(
                self._tokenize(
                    [chunk.decode("utf-8", "replace") for chunk in new_chunks]
                )
            )
        self._ids = RaggedArray.concatenate(ids)
        return RaggedArray(
            encoded.indices.to_numpy()[n_cached:],
            np.searchsorted(boundaries, texts.offsets),
        )


class Encoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``, appending ``end_id`` to each.

    Create one per task. Tokenizers not known to encode words independently bypass the cache and get full texts.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int) -> None:
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = end_id
        if vocabulary.is_wordwise:
            self._encode = ChunkCache(
                partial(_encode_chunks, vocabulary.tokenizer(), vocabulary)
            ).ids
        else:
            self._encode = partial(_encode_whole_texts, vocabulary.tokenizer())

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        ids = self._encode(texts)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )


def _encode_whole_texts(tokenizer: Tokenizer, texts: RaggedArray) -> RaggedArray:
    return _encode_each(
        tokenizer, (text.tobytes().decode(errors="replace") for text in texts)
    )


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> RaggedArray:
    ids = [
        encoding.ids
        for batch in batched(texts, _CHUNKS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return RaggedArray.of_lengths(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), [*map(len, ids)]
    )


def _encode_chunks(
    tokenizer: Tokenizer, vocabulary: Vocabulary, chunks: list[str]
) -> RaggedArray:
    """Encode chunks. Alphabetic words are concatenated, which halves their cost, then split at boundary tokens."""
    is_word = np.array([chunk[0] in " \n" and chunk[1:].isalpha() for chunk in chunks])
    ids = _encode_each(
        tokenizer, map("".join, batched(compress(chunks, is_word), _CHUNKS_PER_CALL))
    ).values
    markers = np.flatnonzero(vocabulary.marks_word[ids])
    if len(markers) != is_word.sum():
        return _encode_each(tokenizer, chunks)
    word_ids = RaggedArray(
        ids,
        (
            np.append(0, markers + 1)
            if vocabulary.word_suffix
            else np.append(markers, len(ids))
        ),
    )
    other_ids = _encode_each(tokenizer, compress(chunks, ~is_word))
    indices = (
        np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word)) - 1
    )
    return RaggedArray.concatenate([word_ids, other_ids]).take(indices)


def _find_chunk_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace run starts, and punctuation that follows a letter."""
    data = texts.values
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
        (after == _PUNCTUATION) & (before == _LETTER)
    )

    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_non_ascii - 2].astype(np.uint16) << 8 | data[after_non_ascii - 1]
    )
    is_boundary[after_non_ascii[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_single_chunk(text: str) -> bool:
    return (
        text.split() == [text]
        and len(_find_chunk_boundaries(RaggedArray.from_binary(pa.array([text])))) == 2
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding chunk by chunk is guaranteed to match encoding the full text."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]

    def matches_any(step: dict, configs: tuple[dict, ...]) -> bool:
        return any(config.items() <= step.items() for config in configs)

    return (
        all(matches_any(step, _WORDWISE_NORMALIZERS) for step in normalizers)
        and matches_any(first_pre_tokenizer, _WORDWISE_PRE_TOKENIZERS)
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
        and definition["model"]["type"] == "BPE"
        and not definition["model"]["dropout"]
        and all(
            _is_single_chunk(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
