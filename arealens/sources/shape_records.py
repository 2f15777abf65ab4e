"""Decode a range of polygon shapefile records into attributes and WKB.

The index file (.shx) stores each record's offset, so any record range can be read independently.
"""

from __future__ import annotations

import io
import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np

# Exceptions raised when decoding a corrupt layer.
CORRUPTION_ERRORS = ValueError, struct.error
RECORDS_PER_SPAN = 20_000

# Shapefile and WKB format constants. Polygons may have Z or M values, which are skipped.
_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6

_INDEX_MISMATCH_MESSAGE = "shx does not match the records of shp"


class Layer:
    """Reader for a layer's open files. Validates headers on construction and records on read."""

    def __init__(
        self, shp: BinaryIO | None, shx: BinaryIO | None, dbf: BinaryIO | None
    ):
        if None in (shp, shx, dbf):
            raise ValueError("shp, shx or dbf is absent")
        self.shp = shp
        self.shx = shx
        self.attributes = _DbfTable(dbf)
        self.end, self.count = _read_declared_length(shp, "shp"), self.attributes.count
        if _read_declared_length(shx, "shx") != _HEADER_BYTES + 8 * self.count:
            raise ValueError("record counts differ")

    def index(self, start: int, stop: int) -> np.ndarray:
        """Return the byte offset and content length of each record in ``[start, stop)``."""
        entries = _read_range(self.shx, _HEADER_BYTES + 8 * start, 8 * (stop - start))
        return 2 * np.frombuffer(entries, ">u4").reshape(-1, 2).astype(np.int64)

    def spans(self, start_offset: int, stop_offset: int) -> list[tuple[int, int]]:
        """Split the records that start within a .shp byte range into spans of bounded size.

        Adjacent byte ranges together cover all records, even if the index is out of order.
        """
        if not self.count:
            return [] if start_offset else [(0, 0)]
        start, stop = map(self._records_before, (start_offset, stop_offset))
        return list(pairwise([*range(start, stop, RECORDS_PER_SPAN), stop]))

    def shapes(self, start: int, stop: int, geometry: bool = True) -> list[dict]:
        """Decode a range of records, which must be contiguous and match the index.

        If ``geometry`` is False, shapes are not read, so corrupt geometries are not detected.
        """
        index = self.index(start, stop).tolist()
        expected_offset = index[0][0] if start else _HEADER_BYTES
        rows = []
        for (offset, length), fields in zip(
            index, self.attributes.records(start, stop)
        ):
            if offset != expected_offset or offset + 8 + length > self.end:
                raise ValueError(_INDEX_MISMATCH_MESSAGE)
            geometry_fields = self._outline_at(offset, length) if geometry else {}
            record_no = start + len(rows) + 1
            expected_offset = offset + 8 + length
            rows.append(
                {"record_no": record_no, "attributes": fields, **geometry_fields}
            )
        if expected_offset != (
            self.index(stop, stop + 1)[0, 0] if stop < self.count else self.end
        ):
            raise ValueError(_INDEX_MISMATCH_MESSAGE)
        return rows

    def _records_before(self, offset: int) -> int:
        if offset >= self.end:
            return self.count
        return bisect_left(
            range(self.count), offset, key=lambda n: self.index(n, n + 1)[0, 0]
        )

    def _outline_at(self, offset: int, length: int) -> dict:
        record = memoryview(_read_range(self.shp, offset, 8 + length))
        if 2 * struct.unpack_from(">4xI", record)[0] != length:
            raise ValueError(_INDEX_MISMATCH_MESSAGE)
        return _decode_geometry(record[8:])


class _DbfTable:
    """A dBASE table of fixed-width records."""

    def __init__(self, dbf: BinaryIO):
        self.dbf = dbf
        self.count, self.start, self.width = struct.unpack(
            "<4xIHH", _read_range(dbf, 0, 12)
        )
        header = _read_range(dbf, 0, self.start)
        # Each record starts with a deletion flag, and the field list ends with a carriage return.
        self.fields, offset = {}, 1
        for descriptor_offset in range(32, self.start - 31, 32):
            if header[descriptor_offset : descriptor_offset + 1] == b"\r":
                break
            name, width = struct.unpack_from("<11s5xB", header, descriptor_offset)
            name = name.split(b"\0")[0].decode("latin-1")
            self.fields.setdefault(name, slice(offset, offset + width))
            offset += width
        end = self.start + self.count * self.width
        if self.start < 32 or offset > self.width or end > dbf.seek(0, io.SEEK_END):
            raise ValueError("dbf is malformed or truncated")

    def records(self, start: int, stop: int) -> Iterator[dict[str, str | None]]:
        """Yield the trimmed field values of each record in ``[start, stop)``."""
        data = _read_range(
            self.dbf, self.start + start * self.width, (stop - start) * self.width
        )
        for offset in range(0, len(data), self.width):
            record = data[offset : offset + self.width]
            yield {
                name: record[field_slice].decode(errors="replace").strip(" ") or None
                for name, field_slice in self.fields.items()
            }


def _read_range(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _read_declared_length(file: BinaryIO, extension: str) -> int:
    """Validate the header and return the file length it declares, in bytes."""
    file_code, n_words = struct.unpack(">i20xi", _read_range(file, 0, 28))
    if file_code != _FILE_CODE or not _HEADER_BYTES <= 2 * n_words <= file.seek(
        0, io.SEEK_END
    ):
        raise ValueError(f"{extension} is malformed or truncated")
    return 2 * n_words


def _decode_geometry(body: memoryview) -> dict:
    (shape_type,) = struct.unpack_from("<i", body)
    if shape_type not in (_NULL_SHAPE, *_POLYGON_SHAPES):
        raise ValueError(f"shape type {shape_type} is not a polygon")
    n_rings, n_points = (
        (0, 0) if shape_type == _NULL_SHAPE else struct.unpack_from("<II", body, 36)
    )
    polygons: list[list[bytes]] = []
    if n_rings or n_points:
        bounds = [*struct.unpack_from(f"<{n_rings}I", body, 44), n_points]
        points = np.frombuffer(body, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(
            -1, 2
        )
        if bounds[0] != 0 or any(
            start >= end for start, end in zip(bounds, bounds[1:])
        ):
            raise ValueError("rings are out of order")
        for start, end in zip(bounds, bounds[1:]):
            x, y = (points[start:end] - points[start]).T
            is_clockwise = x[:-1] @ y[1:] < x[1:] @ y[:-1]
            if is_clockwise or not polygons:
                polygons.append([])
            polygons[-1].append(
                struct.pack("<I", end - start) + points[start:end].tobytes()
            )
    encoded = [_encode_wkb(_WKB_POLYGON, rings) for rings in polygons]
    geometry = (
        _encode_wkb(_WKB_MULTIPOLYGON, encoded)
        if len(encoded) > 1
        else next(iter(encoded), None)
    )
    return {
        "geometry_wkb": geometry,
        "n_polygons": len(encoded),
        "n_rings": n_rings,
        "n_points": n_points,
    }


def _encode_wkb(geometry_type: int, members: list[bytes]) -> bytes:
    return struct.pack("<BII", 1, geometry_type, len(members)) + b"".join(members)
