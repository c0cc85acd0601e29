"""Parse and serialise WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
# A field name is a token: any visible ASCII characters except separators.
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_GZIP_WINDOW, _GZIP_READ = 31, 16 << 10


class WarcRecord(NamedTuple):
    """Header fields keyed by lower-case name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, adding the ``Content-Length`` header field."""
    fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"".join(
        [_VERSIONS[-1], "".join(lines).encode(), b"\r\n", block, _BLANK_LINE]
    )
    return zlib.compress(record, wbits=_GZIP_WINDOW) if compress else record


class ArchiveReader:
    """Random-access reader for candidate records in one file of ``size`` bytes."""

    def __init__(self, source: BinaryIO, size: int):
        self._source = io.BufferedReader(source)
        self._size = size
        self._compressed = self._source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Return every offset in ``[start, end)`` where a record's magic bytes begin."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        self._source.seek(start)
        contents = self._source.read(end - start + len(magic) - 1)
        return (
            start + match.start() for match in re.finditer(re.escape(magic), contents)
        )

    def successor_of(self, offset: int) -> int | None:
        """Return the next record's offset as implied by the header or gzip member at ``offset``."""
        if self._compressed:
            record = self.record_at(offset)
            return record and record.successor
        self._source.seek(offset)
        fields = _read_header(self._source, self._size)
        return fields and self._source.tell() + int(fields["content-length"]) + len(
            _BLANK_LINE
        )

    def record_at(self, offset: int) -> WarcRecord | None:
        """Read the record at ``offset``, or return ``None`` if it is missing or malformed."""
        self._source.seek(offset)
        if not self._compressed:
            return _read_record(self._source, self._size)
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        member = bytearray()
        try:
            while not decompressor.eof and (chunk := self._source.read(_GZIP_READ)):
                member += decompressor.decompress(chunk)
        except zlib.error:
            return None
        record = _read_record(io.BytesIO(member), len(member))
        if not decompressor.eof or record is None or record.successor != len(member):
            return None
        return record._replace(
            successor=self._source.tell() - len(decompressor.unused_data)
        )


def _read_record(source: BinaryIO, size: int) -> WarcRecord | None:
    fields = _read_header(source, size)
    if fields is None:
        return None
    block = source.read(int(fields["content-length"]))
    is_terminated = source.read(len(_BLANK_LINE)) == _BLANK_LINE
    return WarcRecord(fields, block, source.tell()) if is_terminated else None


def _read_header(source: BinaryIO, size: int) -> dict[str, str] | None:
    """Parse header fields, or return ``None`` if malformed or the record ends beyond ``size``."""
    if source.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    fields, name = {}, None
    while line := source.readline():
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += f" {line.strip().decode(errors='replace')}"
        else:
            break
    length = fields.get("content-length", "")
    if line != b"\r\n" or not re.fullmatch("[0-9]{1,18}", length):
        return None
    return fields if source.tell() + int(length) + len(_BLANK_LINE) <= size else None
