"""The binary format of a Zstandard WARC archive: a dictionary frame followed by one frame per WARC/1.1 record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

_ZSTD_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

# Header of a one-byte skippable frame. That byte is the line feed that Spark's text writer appends to each row.
LINE_FEED_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS.start, 1)

# Cap the decompressed size to guard against decompression bombs and stay below Spark's 2 GB row limit.
MAX_FRAME_CONTENT = 2**30

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADER_PATTERNS = {
    "warc-record-id": re.compile(r"<[^\s<>]+:[^\s<>]+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record at a byte ``offset`` in its archive. If ``problem`` is set, the other fields may be incomplete."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` headers and adding the block digest and content length."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSIONS[-1].encode(), lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    content = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Decode and validate an archive, keeping one record in memory at a time.

    Frame boundaries are parsed before decompression, so a corrupt record does not affect the others. Reading stops
    early only if the framing or the dictionary is corrupt, in which case a final record reports the error.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic in _SKIPPABLE_MAGICS:
                content = _read_exact(
                    stream, int.from_bytes(_read_exact(stream, 4), "little")
                )
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content)
            elif magic == _ZSTD_MAGIC:
                yield _decode_record(
                    decompressor, magic_bytes + _read_frame_after_magic(stream), offset
                )
            else:
                yield Record(offset, problem="not_a_frame")
                return
            offset = stream.tell()
    except EOFError:
        yield Record(offset, problem="truncated")
    except (zstandard.ZstdError, OverflowError):
        yield Record(offset, problem="bad_dictionary")


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise EOFError
    return content


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    content = io.BytesIO()
    for chunk in decompressor.read_to_iter(frame):
        content.write(chunk)
        if content.tell() > MAX_FRAME_CONTENT:
            raise OverflowError
    return content.getvalue()


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _ZSTD_MAGIC:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame_after_magic(stream: BinaryIO) -> bytes:
    """Read the header, blocks and optional checksum that follow a frame's magic number (RFC 8878, 3.1.1)."""
    parts = [_read_exact(stream, 1)]
    has_checksum = parts[0][0] >> 2 & 1
    single_segment = parts[0][0] >> 5 & 1
    dict_id_bytes = (0, 1, 2, 4)[parts[0][0] & 3]
    content_size_bytes = (single_segment, 2, 4, 8)[parts[0][0] >> 6]
    parts.append(
        _read_exact(stream, 1 - single_segment + dict_id_bytes + content_size_bytes)
    )
    is_last_block = False
    while not is_last_block:
        parts.append(_read_exact(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        parts.append(_read_exact(stream, 1 if is_rle_block else block_header >> 3))
    return b"".join(parts) + _read_exact(stream, 4 * has_checksum)


def _decode_record(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, offset: int
) -> Record:
    try:
        header_bytes, _, body = _decompress(decompressor, frame).partition(_BLANK_LINE)
    except OverflowError:
        return Record(offset, problem="too_large")
    except zstandard.ZstdError:
        return Record(offset, problem="corrupt_frame")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        return Record(offset, problem="bad_version")
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    well_formed = all(name and colon for name, colon, _ in fields)
    if not well_formed or not all(
        pattern.fullmatch(headers.get(name, ""))
        for name, pattern in _REQUIRED_HEADER_PATTERNS.items()
    ):
        return Record(offset, headers, problem="bad_header")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        return Record(offset, headers, problem="bad_length")

    block = payload = body[:length]
    http_headers = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = http_header_bytes.decode(errors="replace")
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    skip_payload_check = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    digests_valid = _digest_matches(headers.get("warc-block-digest"), block) and (
        skip_payload_check
        or _digest_matches(headers.get("warc-payload-digest"), payload)
    )
    return Record(
        offset, headers, http_headers, payload, None if digests_valid else "bad_digest"
    )


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check a base32 or hex digest against ``content``. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
