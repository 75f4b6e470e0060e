"""Read and write WARC 1.1 files in the IIPC Zstandard format, which supports random access to records.

A file starts with a skippable frame containing a dictionary trained on its first records. Each record follows
in a separate frame that is compressed with that dictionary and includes its content size and a checksum.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_VERSION_LINE = "WARC/1.1"

_DICTIONARY_BYTES = 110 << 10
_TRAINING_BYTES = 2 << 20
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 16
_READ_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A WARC record's header fields (excluding ``Content-Length``) and content block."""

    fields: dict[str, str]
    block: bytes

    def serialize(self) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in {
                **self.fields,
                "Content-Length": len(self.block),
            }.items()
        ]
        return b"\r\n\r\n".join(
            ["\r\n".join([_VERSION_LINE, *lines]).encode(), self.block, b""]
        )

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        header, _, body = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or len(body) != int(fields.pop("Content-Length")) + 4
        ):
            raise ValueError("a frame does not hold exactly one WARC record")
        return cls(fields, body[:-4])


def write_file(
    stream: BinaryIO, records: Iterator[bytes], level: int, max_bytes: int
) -> int:
    """Write serialized records until the input ends or the file reaches ``max_bytes``; return the record count."""
    training_records = list(
        _take_until_byte_limit(min(_TRAINING_BYTES, max_bytes), records)
    )
    dictionary = _train_dictionary(training_records, level)
    dict_data = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME_MAGIC, len(dict_data))
        + dict_data
    )

    compress = zstandard.ZstdCompressor(level, dictionary, write_checksum=True).compress
    count = 0
    for count, record in enumerate(chain(training_records, records), start=1):
        stream.write(compress(record))
        if count >= len(training_records) and stream.tell() >= max_bytes:
            break
    return count


def read_file(stream: BinaryIO) -> Iterator[tuple[int, WarcRecord]]:
    """Yield ``(frame_offset, record)`` for each record. Raise an error if the file is corrupt or truncated."""
    data = stream.read(struct.calcsize(_SKIPPABLE_HEADER))
    offset = 0
    dictionary = None
    if int.from_bytes(data[:4], "little") == _DICTIONARY_FRAME_MAGIC:
        dict_data = stream.read(struct.unpack(_SKIPPABLE_HEADER, data)[1])
        data, offset = b"", len(data) + len(dict_data)
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )

    decompressor = zstandard.ZstdDecompressor(dictionary)
    while data := data or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        frame_offset = offset
        chunks = []
        while not frame.eof:
            if not (data := data or stream.read(_READ_BYTES)):
                raise EOFError(
                    f"the file ends within the record at offset {frame_offset}"
                )
            chunks.append(frame.decompress(data))
            offset += len(data) - len(frame.unused_data)
            data = frame.unused_data
        if content := b"".join(chunks):
            yield frame_offset, WarcRecord.parse(content)


def _take_until_byte_limit(
    remaining_bytes: int, records: Iterable[bytes]
) -> Iterator[bytes]:
    for record in records:
        yield record
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            return


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary, splitting long records and repeating samples to meet the trainer's minimum sample count."""
    samples = [
        record[i : i + _SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), _SAMPLE_BYTES)
    ]
    dict_size = max(1024, min(sum(map(len, samples)) // 16, _DICTIONARY_BYTES))
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )
