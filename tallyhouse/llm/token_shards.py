"""Reader and writer for token store shards. Each shard has two files, and all numbers are little-endian.

``<name>.ids``
    Only the documents' token ids, in key order, as 2- or 4-byte unsigned integers.
``<name>.idx``
    A header (magic, bytes per id, and the hash level, key and document counts), followed by the lengths and
    64-bit words of the perfect hash levels; each slot's key fingerprint, first document index and document
    count; and each document's token offset, plus a final end offset.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse import storage
from tallyhouse.llm.arrays import (
    RaggedArray,
    ranges,
    run_offsets,
    prefix_sums,
    splitmix64,
)
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.tokenization import TOKEN_ID_DTYPE

_MAGIC = b"TOKMPH01"
_HEADER = "<8sIIQQ"
_SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("first", "<u4"), ("count", "<u4")])
_OFFSET_DTYPE = np.dtype("<i8")
_FINGERPRINT_SEED = 1 << 32
_IDS_PER_READ = 1 << 20


class ShardMetadata(NamedTuple):
    """A manifest entry. Documents with null keys go in separate shards, whose first and last keys are None."""

    name: str
    first_key: int | None
    last_key: int | None
    n_documents: int
    n_tokens: int


class ShardWriter:
    """Streams documents, already sorted by key, into a shard. Each task attempt uses a unique file name."""

    def __init__(self, folder: str, id_bytes: int, keyless: bool) -> None:
        self.keyless = keyless
        self.n_tokens = 0
        self._name = f"shard-{uuid.uuid4().hex}"
        self._folder = folder
        self._id_bytes = id_bytes
        self._keys: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        fs, path = storage.resolve_filesystem(storage.join(folder, f"{self._name}.ids"))
        self._payload = fs.open_output_stream(path, compression=None)

    def add(self, keys: np.ndarray, ids: RaggedArray) -> None:
        self._payload.write(ids.values.astype(f"<u{self._id_bytes}"))
        self._keys.append(keys.copy())
        self._lengths.append(ids.lengths)
        self.n_tokens += len(ids.values)

    def finish(self) -> ShardMetadata:
        self._payload.close()
        keys, first_indices, counts = np.unique(
            np.concatenate(self._keys), return_index=True, return_counts=True
        )
        offsets = prefix_sums(np.concatenate(self._lengths))
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slots[perfect_hash.slots(keys)] = np.rec.fromarrays(
            [_fingerprints(keys), first_indices, counts], _SLOT_DTYPE
        )
        levels = perfect_hash.levels
        with storage.write_atomically(
            storage.join(self._folder, f"{self._name}.idx")
        ) as index:
            index.write(
                struct.pack(
                    _HEADER,
                    _MAGIC,
                    self._id_bytes,
                    len(levels),
                    len(keys),
                    len(offsets) - 1,
                )
            )
            for section in (
                levels.lengths.astype(_OFFSET_DTYPE),
                levels.values,
                slots,
                offsets.astype(_OFFSET_DTYPE),
            ):
                index.write(section.tobytes())
        key_range = (None, None) if self.keyless else (int(keys[0]), int(keys[-1]))
        return ShardMetadata(self._name, *key_range, len(offsets) - 1, self.n_tokens)


class ShardReader:
    """Keeps a shard's index in memory, so a key lookup takes a constant number of probes and one read."""

    def __init__(self, folder: str, name: str) -> None:
        self._payload = storage.join(folder, f"{name}.ids")
        index = storage.read_bytes(storage.join(folder, f"{name}.idx"))
        magic, self._id_bytes, n_levels, n_keys, n_documents = struct.unpack_from(
            _HEADER, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx is not the index of a token shard")
        position = struct.calcsize(_HEADER)

        def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
            nonlocal position
            array = np.frombuffer(index, dtype, count, position)
            position += array.nbytes
            return array

        level_lengths = read_array(_OFFSET_DTYPE, n_levels)
        self._hash = PerfectHash(
            RaggedArray.of_lengths(
                read_array("<u8", level_lengths.sum()), level_lengths
            )
        )
        self._slots = read_array(_SLOT_DTYPE, n_keys)
        self.offsets = read_array(_OFFSET_DTYPE, n_documents + 1)

    def find(self, keys: np.ndarray) -> RaggedArray:
        """Return the indices of the documents stored under each key in this shard."""
        slot_indices = self._hash.slots(keys)
        slots = self._slots[slot_indices]
        counts = np.where(
            (slot_indices >= 0) & (slots["fingerprint"] == _fingerprints(keys)),
            slots["count"],
            0,
        )
        return RaggedArray.of_lengths(ranges(slots["first"], counts), counts)

    def read(self, doc_indices: np.ndarray) -> Iterator[RaggedArray]:
        """Yield token ids for ascending document indices in bounded batches, coalescing adjacent reads."""
        fs, path = storage.resolve_filesystem(self._payload)
        with fs.open_input_file(path) as payload:
            batches = RaggedArray(
                doc_indices, run_offsets(self.offsets[doc_indices] // _IDS_PER_READ)
            )
            for batch in batches:
                runs = RaggedArray(batch, run_offsets(batch - np.arange(len(batch))))
                byte_ranges = (
                    self.offsets[[run[0], run[-1] + 1]] * self._id_bytes for run in runs
                )
                data = b"".join(
                    payload.read_at(end - start, start) for start, end in byte_ranges
                )
                lengths = self.offsets[batch + 1] - self.offsets[batch]
                ids = np.frombuffer(data, f"<u{self._id_bytes}", lengths.sum())
                yield RaggedArray.of_lengths(ids.astype(TOKEN_ID_DTYPE), lengths)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute collision-free key fingerprints, so lookups never return false positives."""
    return splitmix64(keys, _FINGERPRINT_SEED)
