"""Image fetch and thumbnails on small made-up image files."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np

from raritas.operators.images import (fetch_images, make_thumbnails, read_store_images,
                                      resample, thumbnails_of_bytes)
from raritas.operators.png import SIGNATURE, decode_png
from raritas.plans import assets


def write_png(path: str, pixels: np.ndarray) -> None:
    """Minimal RGB PNG encoder for made-up test images."""
    h, w, _ = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
                 + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_resample_keeps_constant_and_shape():
    img = np.full((400, 300, 3), 77, dtype=np.uint8)
    out = resample(img, 146, 204)
    assert out.shape == (204, 146, 3) and (out == 77).all()
    ramp = np.tile(np.linspace(0, 255, 300).astype(np.uint8), (400, 1))[:, :, None].repeat(3, 2)
    small = resample(ramp, 146, 204)
    assert (np.diff(small[100, :, 0].astype(int)) >= -1).all()


def test_fetch_and_thumbnails(spark, scratch):
    src = f"{scratch}/web"
    write_png(f"{src}/a.png", np.full((60, 40, 3), 200, dtype=np.uint8))
    write_png(f"{src}/b.png", np.full((10, 8, 3), 10, dtype=np.uint8))
    pending = spark.createDataFrame(
        [("p1", 0, "normal", f"file://{src}/a.png", "A/s_1.png"),
         ("p2", 0, "small", f"file://{src}/b.png", "B/s_2.png"),
         ("p3", 0, "small", f"file://{src}/missing.png", "C/s_3.png")],
        "print_id string, face_index int, image_size string, url string, path string")
    store = f"{scratch}/store"
    attempts = {r["print_id"]: r for r in fetch_images(pending, store, tasks=2).collect()}
    assert attempts["p1"]["outcome"] == "fetched" and attempts["p1"]["bytes"] > 0
    assert attempts["p3"]["outcome"] == "exception" and attempts["p3"]["error"]
    assert os.path.exists(f"{store}/A/s_1.png")
    fetched = pending.where("print_id in ('p1', 'p2')").select("path", "image_size")
    thumbs = {r["origin"].rsplit("/", 1)[1]: r
              for r in make_thumbnails(read_store_images(spark, store, fetched)).collect()}
    assert (thumbs["s_1.png"]["width"], thumbs["s_1.png"]["height"]) == (146, 204)
    assert len(thumbs["s_1.png"]["data"]) == 146 * 204 * 3
    assert (thumbs["s_2.png"]["width"], thumbs["s_2.png"]["height"]) == (8, 10)


def test_second_sync_fetches_nothing(spark, scratch, monkeypatch):
    """Made-up tables whose paths hold spaces, accents, signs that URIs encode, and a shared path."""
    write_png(f"{scratch}/web/a.png", np.full((60, 40, 3), 200, dtype=np.uint8))
    url = f"file://{scratch}/web/a.png"
    paths = ["Éowyn + co/set 1_100%.png", "Éowyn + co/set 1_100%.png", "plain/s_2.png", "listed only/s_3.png"]
    wanted = spark.createDataFrame([(f"p{i}", 0, None, "normal", url, p) for i, p in enumerate(paths)] + [("p9", 0, None, "small", url + "x", "gone/s.png")],
                                   "print_id string, face_index int, face_name string, image_size string, url string, path string")
    listing = spark.createDataFrame([(paths[3], 5)], "path string, length long")
    log = spark.createDataFrame([], "attempt_id long, print_id string, face_name string, image_size string, url string, path string, "
                                    "outcome string, http_status int, error string, bytes long, attempted_at timestamp")
    monkeypatch.setattr(assets, "manifest", lambda *_: wanted)
    monkeypatch.setattr(assets, "image_files", lambda *_: listing)
    monkeypatch.setattr(assets, "fetch_log", lambda *_: log)

    first = assets.sync_card_images(spark, scratch).first()
    assert (first.cards, first.stored, first.failed, first.fetched_normal) == (4, 3, 1, 3)
    again = assets.fetch_card_images(spark, scratch).collect()
    assert [(r.path, r.outcome) for r in again] == [("gone/s.png", "exception")]
    made = {r.path: r.width for r in assets.make_stored_thumbnails(spark, scratch).collect()}
    assert made == {paths[0]: 146, paths[2]: 146, paths[3]: None}


def filtered_png(pixels: np.ndarray, colour: int) -> bytes:
    """A made-up PNG whose rows use all five predictions in turn."""
    height, width, step = pixels.shape
    flat = np.zeros((height + 1, (width + 1) * step), int)
    flat[1:, step:] = pixels.reshape(height, -1)
    rows = []
    for y in range(1, height + 1):
        own, left, up, corner = flat[y, step:], flat[y, :-step], flat[y - 1, step:], flat[y - 1, :-step]
        near = left + up - corner
        a, b, c = abs(near - left), abs(near - up), abs(near - corner)
        guess = [0, left, up, (left + up) // 2, np.where((a <= b) & (a <= c), left, np.where(b <= c, up, corner))][y % 5]
        rows.append(bytes([y % 5]) + ((own - guess) % 256).astype(np.uint8).tobytes())

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    packed = zlib.compress(b"".join(rows))
    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", packed[:40]) + chunk(b"tEXt", b"made up") + chunk(b"IDAT", packed[40:]) + chunk(b"IEND", b""))


def test_decodes_every_row_prediction():
    draw = np.random.default_rng(3)
    for colour, channels in ((0, 1), (2, 3), (4, 2), (6, 4)):
        pixels = draw.integers(0, 256, (23, 17, channels), np.uint8)
        assert (decode_png(filtered_png(pixels, colour)) == pixels).all()


def test_thumbnails_of_bytes_in_a_table(spark):
    """Made-up images, and content that a failed download leaves."""
    draw = np.random.default_rng(4)
    small, large = (draw.integers(0, 256, (h, w, 3), np.uint8) for h, w in ((204, 146), (300, 200)))
    good = filtered_png(large, 2)
    rows = [(1, "a.png", "small", filtered_png(small, 2)), (2, "a.png", "normal", good), (3, "b.png", "large", good),
            (4, "c.png", "normal", b""), (5, "c.png", "normal", None), (6, "c.png", "large", b"<html>busy</html>"),
            (7, "c.png", "small", good[:len(good) // 2]), (8, None, None, good),
            (9, "d.png", "normal", good.replace(struct.pack(">II", 200, 300), struct.pack(">II", 2**31, 2**31)))]
    images = spark.createDataFrame(rows, "image_id long, path string, image_size string, content binary")
    made = {r.image_id: r for r in thumbnails_of_bytes(images).collect()}
    assert len(made) == len(rows)
    assert (made[1].width, made[1].height, bytes(made[1].data)) == (146, 204, small[:, :, ::-1].tobytes())
    for i in (2, 3):
        assert (made[i].width, made[i].height, made[i].n_channels) == (146, 204, 3)
        assert bytes(made[i].data) == resample(large, 146, 204)[:, :, ::-1].tobytes()
    assert (made[8].width, made[8].height) == (200, 300)
    assert all(made[i].data is None and made[i].width is None for i in (4, 5, 6, 7, 9))
    assert thumbnails_of_bytes(images.where("false")).isEmpty()


def test_images_waiting_in_the_table(spark, sf001):
    made = assets.make_thumbnails(spark, sf001).collect()
    waiting = {r.image_id: r for r in spark.read.parquet(f"{sf001}/fetched_images.parquet").collect()}
    assert {r.image_id for r in made} == set(waiting)
    for r in made:
        image = bytes(waiting[r.image_id].content).startswith(SIGNATURE)
        assert (r.data is not None) == image
        assert not image or r.image_size == "small" or (r.width, r.height) == (146, 204)
