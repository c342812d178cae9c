"""The bytes of WARC 1.1 records and of the HTTP messages inside them. Runs inside the tasks of ``warc``."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**24


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """One record as a gzip member of its own. Fields that are ``None`` are left out."""
    head = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, level, mtime=0)


def parse_records(file: BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields, by lower-case name, and the block of each record. Raises ``ValueError`` where a file is damaged."""
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(2).startswith(_GZIP_MAGIC)
        else file
    )
    try:
        while line := stream.readline():
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise ValueError("a record does not start with a version")
                fields = _read_fields(stream)
                yield fields, _read_block(stream, int(fields.get("content-length", "")))
    except (EOFError, zlib.error, gzip.BadGzipFile) as damage:
        raise ValueError(str(damage)) from damage


def frame_response(payload: bytes, chunk_bytes: int) -> bytes:
    """An HTTP response that carries an HTML page in chunked transfer framing."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    return b"".join(
        [
            head,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def unframe_response(message: bytes) -> bytes | None:
    """The payload of an HTTP response without chunk sizes, extensions and trailers; ``None`` if framing is broken."""
    if not (blank_line := _END_OF_HEAD.search(message)):
        return None
    at, chunks = blank_line.end(), []
    if not _IS_CHUNKED.search(message, 0, blank_line.start()):
        return message[at:]
    while head := _CHUNK_HEAD.match(message, at):
        stop = head.end() + int(head[1], 16)
        if stop == head.end():
            return b"".join(chunks)
        if stop > len(message) or not (end := _CHUNK_END.match(message, stop)):
            break
        chunks.append(message[head.end() : stop])
        at = end.end()
    return None


def _read_fields(stream: BufferedReader) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _read_block(stream: BufferedReader, length: int) -> bytes:
    """In steps, so that a false length claims no memory."""
    parts = []
    while length > 0 and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    if length:
        raise ValueError("a record is not as long as it says")
    return b"".join(parts)
