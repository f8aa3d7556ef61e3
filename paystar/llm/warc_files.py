"""Read and write WARC 1.1 records and shard files. Each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URI = "about:blank"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_BUFFER_BYTES = 1 << 20
_READ_BYTES = 1 << 14


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if ``refers_to`` is set.

    All headers are derived from the page and the date, so the output is deterministic.
    """
    payload = page["payload"]
    digest = _digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    is_revisit = page["refers_to"] is not None
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest, 1),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    return _serialize_record(headers, "application/http; msgtype=response", block)


def write_shard(
    folder: str, shard: int, pages: Iterable[dict], date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write pages in input order and yield a manifest entry for each file.

    Rolls over to a new file when the next record would push the current one past
    ``max_file_bytes``.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    members = (
        (page["page_id"], _compress(format_record(page, date))) for page in pages
    )
    pending_member = next(members, None)
    for file_index in count():
        if pending_member is None:
            return
        with _PendingFile(
            filesystem, path, f"shard-{shard:05}-{file_index:05}", date
        ) as archive:
            remaining_members, pending_member = chain([pending_member], members), None
            for page_id, member in remaining_members:
                if archive.records and archive.size + len(member) > max_file_bytes:
                    pending_member = page_id, member
                    break
                archive.add(page_id, member)
            entry = archive.commit()
        yield entry | {"shard": shard}


def read_file(folder: str, entry: dict) -> Iterator[dict]:
    """Stream the page records of the file named in a manifest entry.

    Raises:
        ValueError: The file or one of its records fails a length or digest check.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    filename = entry["file"]
    checksum = hashlib.sha256()
    with filesystem.open_input_stream(
        f"{path}/{filename}", None, _BUFFER_BYTES
    ) as stream:
        for offset, record in _members(stream, checksum):
            if page := _parse_record(record):
                yield page | {"file": filename, "offset": offset}
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{filename} does not have the digest in its manifest")


class _PendingFile:
    """An archive file written to a unique temporary path and made visible only on commit."""

    def __init__(
        self, filesystem: fs.FileSystem, folder: str, stem: str, date: str
    ) -> None:
        self.records, self.size = 0, 0
        self._files = filesystem
        self._folder = folder
        self._stem = stem
        self._first_id = self._last_id = None
        self._checksum = hashlib.sha256()
        self._temporary = f"{folder}/.{stem}-{uuid.uuid4().hex}.open"
        self._stream = filesystem.open_output_stream(
            self._temporary, None, _BUFFER_BYTES
        )
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(stem),
            "WARC-Date": date,
        }
        fields = b"software: paystar\r\nformat: WARC File Format 1.1\r\n"
        self._write(
            _compress(_serialize_record(headers, "application/warc-fields", fields))
        )

    def __enter__(self) -> _PendingFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()
        if self._files.get_file_info(self._temporary).is_file:
            self._files.delete_file(self._temporary)

    def add(self, page_id: int | None, member: bytes) -> None:
        self._write(member)
        self.records += 1
        self._first_id = page_id if self._first_id is None else self._first_id
        self._last_id = page_id

    def commit(self) -> dict:
        """Publish the file under a content-addressed name, which makes task retries idempotent."""
        self._stream.close()
        sha256 = self._checksum.hexdigest()
        filename = f"{self._stem}-{sha256[:16]}.warc.gz"
        if not self._files.get_file_info(f"{self._folder}/{filename}").is_file:
            self._files.move(self._temporary, f"{self._folder}/{filename}")
        id_range = {"first_id": self._first_id, "last_id": self._last_id}
        return {
            "file": filename,
            "records": self.records,
            "bytes": self.size,
            "sha256": sha256,
        } | id_range

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.size += len(member)


def _compress(record: bytes) -> bytes:
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def _members(
    stream: pa.NativeFile, checksum: hashlib._Hash
) -> Iterator[tuple[int, bytes]]:
    """Yield the start offset and decompressed bytes of each gzip member in a stream."""
    position, buffer = 0, stream.read(_READ_BYTES)
    checksum.update(buffer)
    while buffer:
        start = position
        chunks = []
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not buffer:
                raise ValueError("the archive ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            position += len(buffer) - len(decompressor.unused_data)
            if not (buffer := decompressor.unused_data):
                checksum.update(buffer := stream.read(_READ_BYTES))
        yield start, b"".join(chunks)


def _parse_record(record: bytes) -> dict | None:
    headers, body = _parse_message(record)
    block = body[: int(headers["Content-Length"])]
    if (
        body[len(block) :] != _BLANK_LINE
        or _digest(block) != headers["WARC-Block-Digest"]
    ):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    if headers["WARC-Type"] == "warcinfo":
        return None
    http_headers, payload = _parse_message(block)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: dict, content_type: str, block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": _digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    return _format_headers(_VERSION, headers | block_headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else _PLACEHOLDER_URI
