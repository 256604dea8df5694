"""Framing of `.warc.zst` files: an optional dictionary, then one Zstandard frame per record.

Frames are read block by block (RFC 8878). This allows streaming the file, enforcing a limit on
decompressed size, and skipping a frame with corrupt content without losing the frames after it.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames, skippable frames, and the skippable dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

MAX_DICTIONARY_BYTES = 32 << 20

_RLE_BLOCK_TYPE = 1
_SKIP_CHUNK_BYTES = 1 << 20


class Frame(NamedTuple):
    """A frame's position in its file, with either its decompressed content or an error message."""

    offset: int
    length: int
    content: bytes | None
    error: str | None


class CorruptFileError(Exception):
    """Raised when corruption prevents locating or decoding the next frame."""


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Return a file's leading skippable frame, which holds the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content


def read_frames(file: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Yield decoded frames in order. If reading cannot continue, the last frame holds the error."""
    reader = _CountingReader(file)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := reader.read_up_to(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == FRAME_MAGIC:
                content, error = _decode_frame(
                    reader, magic_bytes, decompressor, max_bytes
                )
                yield Frame(offset, reader.offset - offset, content, error)
            elif magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary(reader)
            elif magic in SKIPPABLE_MAGICS:
                reader.skip(reader.number(4))
            else:
                raise CorruptFileError("not a Zstandard frame")
            offset = reader.offset
    except (CorruptFileError, zstandard.ZstdError) as error:
        yield Frame(offset, reader.offset - offset, None, str(error))


class _CountingReader:
    """File wrapper that tracks the read offset and raises on unexpected EOF."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.offset = file, 0

    def read_up_to(self, size: int) -> bytes:
        data = self.file.read(size)
        self.offset += len(data)
        return data

    def read(self, size: int) -> bytes:
        if len(data := self.read_up_to(size)) < size:
            raise CorruptFileError("the file ends inside a frame")
        return data

    def number(self, size: int) -> int:
        return int.from_bytes(self.read(size), "little")

    def skip(self, size: int) -> None:
        for skipped in range(0, size, _SKIP_CHUNK_BYTES):
            self.read(min(_SKIP_CHUNK_BYTES, size - skipped))


def _load_dictionary(reader: _CountingReader) -> zstandard.ZstdDecompressor:
    size = reader.number(4)
    content = reader.read(min(size, MAX_DICTIONARY_BYTES + 1))
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(MAX_DICTIONARY_BYTES + 1)
        )
    if max(size, len(content)) > MAX_DICTIONARY_BYTES:
        raise CorruptFileError(
            f"the dictionary has more than {MAX_DICTIONARY_BYTES} bytes"
        )
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    reader: _CountingReader,
    magic_bytes: bytes,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes | None, str | None]:
    decoder = decompressor.decompressobj()
    content = bytearray()
    error = None
    for chunk in _iter_frame_chunks(reader, magic_bytes):
        if error is None:
            try:
                content += decoder.decompress(chunk)
            except zstandard.ZstdError as exc:
                error = str(exc)
            if len(content) > max_bytes:
                error = f"the record has more than {max_bytes} bytes"
    return (None, error) if error else (bytes(content), None)


def _iter_frame_chunks(reader: _CountingReader, magic_bytes: bytes) -> Iterator[bytes]:
    """Yield a frame's header, blocks and checksum without reading past the end of the frame."""
    header = magic_bytes + reader.read(1)
    header += reader.read(zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        block_header = reader.read(3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        block_type = header_bits >> 1 & 3
        size = header_bits >> 3
        yield block_header + reader.read(1 if block_type == _RLE_BLOCK_TYPE else size)
    if zstandard.get_frame_parameters(header).has_checksum:
        yield reader.read(4)
