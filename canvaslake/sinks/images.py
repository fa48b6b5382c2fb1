"""Canvas tiles as PNG files, one for each tile at ``<edition>/<level>/<x>/<y>.png``, as web maps read them."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from canvaslake.operators.tiles import TILE
from canvaslake.sources.fs import open_store


def png(pixels: bytes, width: int = TILE, height: int = TILE) -> bytes:
    """An image file of red, green, blue and alpha bytes, row by row."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)  # 8 bits a channel, with alpha
    lines = b"".join(b"\0" + pixels[i * width * 4 : (i + 1) * width * 4] for i in range(height))  # unfiltered
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def write_images(tiles: DataFrame, root: str) -> int:
    """Write every tile as an image under ``root``, a URI of any store that tasks reach; returns how many.

    A file gets its final name when it is complete, and replaces an older one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root.rstrip("/"))
        for batch in batches:
            for edition, level, x, y, pixels in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                place = f"{folder}/{edition}/{level}/{x}"
                store.create_dir(place)
                part = f"{place}/.{y}.part-{uuid.uuid4().hex}"
                with store.open_output_stream(part, compression=None) as file:
                    file.write(png(pixels))
                store.move(part, f"{place}/{y}.png")
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["written"])

    written = tiles.select("edition", "level", "tile_x", "tile_y", "pixels").mapInArrow(write, "written long")
    return written.groupBy().sum("written").first()[0] or 0
