"""Image tiles show what the canvas shows, at every zoom level."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

from canvaslake.operators.tiles import image_tiles
from canvaslake.plans.reports import final_canvas

SCHEMA = "edition string, x long, y long, colour string"


def _expected(rows) -> dict:
    tiles = defaultdict(lambda: bytearray(256 * 256 * 4))
    for edition in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == edition]
        level = 0
        while True:
            squares = defaultdict(Counter)
            for _, x, y, colour in own:
                squares[x >> level, y >> level][colour] += 1
            for (i, j), colours in squares.items():
                colour = min(colours, key=lambda c: (-colours[c], c))
                at = ((j % 256) * 256 + i % 256) * 4
                tiles[edition, level, i // 256, j // 256][at : at + 4] = bytes.fromhex(colour[1:]) + b"\xff"
            if all(max(square) < 256 for square in squares):
                break
            level += 1
    return {key: bytes(pixels) for key, pixels in tiles.items()}


def test_tiles_equal_those_drawn_in_memory(spark):
    draw = random.Random(1)
    places = {(draw.choice([5, 40, 700]) + draw.randrange(60), draw.choice([3, 250, 1500]) + draw.randrange(60)) for _ in range(900)}
    rows = [("a", x, y, draw.choice(["#000000", "#FF4500", "#0000EA"])) for x, y in places] + [("b", 255, 255, "#FFFFFF"), ("c", 999_999_999, 0, "#010203")]
    found = image_tiles(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = _expected(rows)
    assert {(r.edition, r.level, r.tile_x, r.tile_y): bytes(r.pixels) for r in found} == expected
    assert len(found) == len(expected) and all(r.set_pixels == sum(bytes(r.pixels)[3::4]) // 255 for r in found)
    assert max(r.level for r in found if r.edition == "b") == 0 and max(r.level for r in found if r.edition == "c") == 22


def test_no_pixels_no_tiles(spark):
    assert image_tiles(spark.createDataFrame([], SCHEMA)).collect() == []
