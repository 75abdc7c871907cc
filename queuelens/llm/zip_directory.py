"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1024**2


class _RecordFormat(NamedTuple):
    """A ZIP record's signature and the binary layout of the fields this module uses."""

    signature: bytes
    fields: struct.Struct

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) - offset < self.fields.size
        ):
            raise ValueError(
                f"A ZIP record with the signature {self.signature} is missing or cut off."
            )
        return self.fields.unpack_from(data, offset)


_EOCD = _RecordFormat(b"PK\x05\x06", struct.Struct("<4x H 4x H I I H"))
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", struct.Struct("<8x Q 4x"))
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", struct.Struct("<16x I 12x Q Q Q"))
_CENTRAL_HEADER = _RecordFormat(
    b"PK\x01\x02", struct.Struct("<8x H H 4x I I I H H H 8x I")
)
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", struct.Struct("<26x H H"))
_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """A ZIP member whose data occupies `stored_size` bytes of the file, starting at `offset`."""

    name: str
    method: int
    offset: int
    stored_size: int
    size: int
    crc32: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raises ValueError for a corrupt, multi-disk or encrypted file."""
    count, size, start = _locate_directory(file)
    directory, pos = file.read_at(size, start), 0
    for _ in range(count):
        flags, method, crc, stored_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_HEADER.read(directory, pos)
        )
        name_start = pos + _CENTRAL_HEADER.fields.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        uncompressed_size, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        # The local header has its own name and extra fields, whose lengths may differ from the central directory's.
        local_lengths = _LOCAL_HEADER.read(
            file.read_at(_LOCAL_HEADER.fields.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.fields.size + sum(local_lengths),
            stored_size,
            uncompressed_size,
            crc,
        )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    length = min(
        file.size(),
        _ZIP64_EOCD_LOCATOR.fields.size + _EOCD.fields.size + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(length, file.size() - length)
    # The signature may also appear in a comment, but only the real EOCD record's comment ends exactly at EOF.
    pos = len(tail) - _EOCD.fields.size + 1
    while pos > 0 and (pos := tail.rfind(_EOCD.signature, 0, pos + 3)) >= 0:
        disk, *directory, comment_length = _EOCD.read(tail, pos)
        if pos + _EOCD.fields.size + comment_length != len(tail):
            continue
        locator_pos = pos - _ZIP64_EOCD_LOCATOR.fields.size
        if locator_pos >= 0 and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, locator_pos
        ):
            disk, *directory = _ZIP64_EOCD.read(
                file.read_at(
                    _ZIP64_EOCD.fields.size,
                    *_ZIP64_EOCD_LOCATOR.read(tail, locator_pos),
                )
            )
        if disk:
            raise ValueError("The ZIP file is split over several disks.")
        return tuple(directory)
    raise ValueError("The file has no ZIP directory at its end.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflow 32 bits from the ZIP64 extra field, which stores only those values."""
    n_overflowed = values.count(_IN_ZIP64_FIELD)
    pos = 0
    while n_overflowed and pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + length
    return values


def inflate_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, at most `READ_BYTES` at a time."""
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block, READ_BYTES)
            block = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
    yield decompressor.flush()


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in blocks, verifying its CRC after the last block."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} has the unknown compression method {member.method}."
        )
    end, crc = member.offset + member.stored_size, 0
    blocks = (
        file.read_at(min(READ_BYTES, end - start), start)
        for start in range(member.offset, end, READ_BYTES)
    )
    for block in (
        blocks if member.method == STORED else inflate_blocks(blocks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(block, crc)
        yield block
    if crc != member.crc32:
        raise ValueError(f"The member {member.name} is damaged.")
