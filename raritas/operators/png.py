"""Decode PNG images held as bytes into pixel arrays.

Covers what image stores hold: eight bits per channel, grey or colour, with or
without alpha, not interlaced.  Anything else, and bytes that are no image or a
damaged one, give ``None``, so a bad download never fails a whole task.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
from pyspark import cloudpickle

# As with the other task-side helpers, the code travels with its tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Channels of each colour type.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
#: Decoded bytes of one image, at most; a small file can claim any size.
MOST_BYTES = 256 << 20


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Pixels as (height, width, channels), or ``None`` if they cannot be read."""
    try:
        return _decode(bytes(data or b""))
    except (zlib.error, struct.error, ValueError):
        return None


def _decode(data: bytes) -> np.ndarray | None:
    if not data.startswith(SIGNATURE):
        return None
    at, packed, header = len(SIGNATURE), [], None
    while at < len(data):
        size, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8:at + 8 + size]
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed.append(body)
        elif kind == b"IEND":
            break
        at += 12 + size
    if header is None:
        return None
    width, height, depth, colour, _, _, interlaced = header
    channels = CHANNELS.get(colour)
    if depth != 8 or channels is None or interlaced or not 0 < height * (width * channels + 1) <= MOST_BYTES:
        return None
    raw = zlib.decompressobj().decompress(b"".join(packed), height * (width * channels + 1))
    lines = np.frombuffer(raw, np.uint8).reshape(height, width * channels + 1)
    out = np.zeros((height + 1, width * channels), np.uint8)  # the first row stands above the image
    for y, line in enumerate(lines, 1):
        out[y] = _restore(int(line[0]), line[1:], out[y - 1], channels)
    return out[1:].reshape(height, width, channels)


def _restore(method: int, line: np.ndarray, above: np.ndarray, step: int) -> np.ndarray:
    """Undo a row's prediction from the pixel to the left, above and between them."""
    if method == 0:
        return line
    if method == 1:
        return np.cumsum(line.reshape(-1, step), axis=0, dtype=np.uint8).ravel()
    if method == 2:
        return line + above
    if method not in (3, 4):
        raise ValueError(f"unknown row filter {method}")
    # Each byte needs the one before it, so these two go byte by byte.
    own, up = [0] * step + line.tolist(), [0] * step + above.tolist()
    for i in range(step, len(own)):
        left, over, corner = own[i - step], up[i], up[i - step]
        if method == 3:
            guess = (left + over) // 2
        else:
            near = left + over - corner
            guess = min((abs(near - left), 0, left), (abs(near - over), 1, over), (abs(near - corner), 2, corner))[2]
        own[i] = (own[i] + guess) & 255
    return np.array(own[step:], np.uint8)
