"""Executor-side parsing that splits the members of a zip archive into raw JSON records."""

from __future__ import annotations

import io
import json
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Errors raised by zipfile, its codecs and the JSON decoder on corrupt data. OSError is excluded:
# a filesystem failure must fail the task rather than mark the archive as corrupt.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)

RecordPredicate = Callable[[dict], bool]

_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")
_NEXT_OBJECT = re.compile(r",[ \t\r\n]*\{")
_MAX_TOKEN_LENGTH = 12  # length of an escaped surrogate pair


class ArchiveEntry(NamedTuple):
    """A single record or, when ``state`` is set, a status entry for the members that were read."""

    member_no: int | None = None
    member_name: str | None = None
    record_no: int | None = None
    record: str | None = None
    state: str | None = None
    members: int | None = None
    records: int | None = None
    detail: str | None = None


def make_prefix_predicate(key_path: Sequence[str], prefix: str) -> RecordPredicate:
    """Build a predicate that checks if the text or number at ``key_path`` starts with ``prefix``."""

    def matches_prefix(record: dict) -> bool:
        value = record
        for key in key_path:
            value = value.get(key) if isinstance(value, dict) else None
        return isinstance(value, str) and value.startswith(prefix)

    return matches_prefix


def iter_archive_entries(
    source: BinaryIO | None,
    start: int,
    stop: int | None,
    predicate: RecordPredicate | None = None,
) -> Iterator[ArchiveEntry]:
    """Yield the records of members ``[start:stop]``, followed by exactly one status entry.

    Records that fail ``predicate`` are validated and counted, but not yielded.
    """
    if source is None:
        yield ArchiveEntry(state="missing", detail="nothing was downloaded")
        return
    try:
        archive = zipfile.ZipFile(source)
    except CORRUPT_ARCHIVE_ERRORS as error:
        if isinstance(error.__context__, OSError):
            raise error.__context__ from None
        yield ArchiveEntry(state="bad_zip", detail=str(error))
        return
    members = archive.infolist()
    if stop is not None and stop > len(members):
        yield ArchiveEntry(
            state="bad_member", members=len(members), detail="the member is absent"
        )
        return
    record_count = 0
    for member_no, member in enumerate(members[start:stop], start):
        try:
            for record_no, (text, record) in enumerate(
                _iter_member_objects(archive, member)
            ):
                record_count += 1
                if predicate is None or predicate(record):
                    yield ArchiveEntry(member_no, member.filename, record_no, text)
        except CORRUPT_ARCHIVE_ERRORS as error:
            status = {
                "state": "bad_member",
                "members": len(members),
                "detail": str(error),
            }
            yield ArchiveEntry(member_no, member.filename, **status)
            return
    yield ArchiveEntry(state="ok", members=len(members), records=record_count)


def split_member_ranges(
    source: BinaryIO | None, target_bytes: int
) -> list[tuple[int, int | None]]:
    """Split members into ranges of about ``target_bytes``, reading only the central directory."""
    try:
        members = zipfile.ZipFile(source).infolist() if source is not None else []
    except CORRUPT_ARCHIVE_ERRORS:
        members = []
    starts, current_bytes = [0], 0
    for member_no, member in enumerate(members):
        if current_bytes >= target_bytes:
            starts.append(member_no)
            current_bytes = 0
        current_bytes += member.file_size
    return list(zip(starts, [*starts[1:], None]))


def _iter_member_objects(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[tuple[str, dict]]:
    if not 0 <= member.header_offset <= archive.start_dir:
        raise zipfile.BadZipFile("the directory points outside the archive")
    try:
        with archive.open(member) as stream:
            yield from iter_json_array_objects(stream)
    except OSError as error:
        if member.compress_type == zipfile.ZIP_BZIP2 and "Invalid data stream" in str(
            error
        ):
            raise zipfile.BadZipFile(str(error)) from error
        raise


def iter_json_array_objects(
    stream: BinaryIO, read_size: int = 1 << 20
) -> Iterator[tuple[str, dict]]:
    """Incrementally parse a UTF-8 JSON array, yielding each object's raw text and parsed value.

    The full array is never loaded into memory, and numbers are kept as strings. Raises ValueError
    as soon as the input is found not to be a JSON array of objects.
    """
    reader = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=refuse_constant
    )
    buffer, pos = "", 0

    def fill_buffer() -> bool:
        nonlocal buffer, pos
        chunk = reader.read(max(read_size, len(buffer) - pos))
        buffer, pos = buffer[pos:] + chunk, 0
        return bool(chunk)

    def consume_token(*expected: str) -> str:
        nonlocal pos
        while (
            not (token_match := _NON_WHITESPACE.search(buffer, pos)) and fill_buffer()
        ):
            pass
        token, pos = (
            (token_match.group(), token_match.end())
            if token_match
            else ("", len(buffer))
        )
        if token not in expected:
            raise ValueError(f"no JSON array of objects: met {token or 'the end'!r}")
        return token

    consume_token("[")
    in_object = consume_token("{", "]") == "{"
    while in_object:
        start = pos - 1
        try:
            value, pos = decoder.raw_decode(buffer, start)
        except json.JSONDecodeError as error:
            pos = start
            truncated = (
                "Unterminated" in error.msg
                or len(buffer) - error.pos <= _MAX_TOKEN_LENGTH
            )
            if not (truncated and fill_buffer()):
                raise
            consume_token("{")
            continue
        yield buffer[start:pos], value
        if next_match := _NEXT_OBJECT.match(buffer, pos):
            pos = next_match.end()
        else:
            in_object = consume_token(",", "]") == "," and consume_token("{")
    consume_token("")


def refuse_constant(name: str) -> None:
    """Make Python's decoder reject NaN and Infinity, which are not valid JSON."""
    raise ValueError(f"{name} is not JSON")
