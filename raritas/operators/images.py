"""Fetching images and resampling them into thumbnails.

Fetching is per URL by nature, so it runs in ``mapInPandas``: the pending
targets are spread over ``tasks`` partitions (which caps concurrent
connections), each task fetches its rows with a timeout, and a failed fetch
only marks its own row.  Fetched bytes go to the image store under the
target path and get that name only once they are whole, so a file that exists
is complete and a retried task goes on where the last one stopped.

Stored images are decoded by Spark's ``image`` source (on the executors) and
resampled with a separable Lanczos filter in NumPy, two small matrix products
per channel, ignoring the aspect ratio.  Small images pass through.  Images that
wait as bytes in a table column are decoded in the tasks themselves.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raritas.operators.png import decode_png

# The task functions below run in Python workers; shipping this module's code
# with them lets executors run it even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_RESULT_SCHEMA = ("print_id string, face_index int, face_name string, image_size string, url string, "
                       "path string, outcome string, http_status int, error string, "
                       "bytes long, attempted_at timestamp")

THUMBNAIL_SCHEMA = ("origin string, image_size string, height int, width int, "
                    "n_channels int, mode int, data binary")

#: Thumbnail size in pixels (width, height) and the sizes that get resampled.
THUMBNAIL_WIDTH, THUMBNAIL_HEIGHT = 146, 204
RESAMPLED_SIZES = ("normal", "large")


def http_fetch(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url``; returns (status, body).  ``file:`` URLs work too."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, b""


def _write_whole(target: str, body: bytes) -> None:
    """Write a file under another name first, so that ``target`` is never half written."""
    os.makedirs(os.path.dirname(target), exist_ok=True)
    part = f"{target}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as fh:
        fh.write(body)
    os.replace(part, target)


def fetch_images(pending: DataFrame, store_root: str | None, timeout: float = 10.0,
                 tasks: int = 8,
                 fetch: Callable[[str, float], tuple[int, bytes]] = http_fetch) -> DataFrame:
    """One attempt row per pending target (print_id, face_index, image_size, url, path).

    Outcomes: 'fetched' (status 200, bytes written to ``store_root/path``),
    'http_error' (any other status) or 'exception' (with its message).  A file
    that the store holds already, from an earlier try or for another printing
    with the same path, counts as fetched without a request or a status.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                when = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, error, size, outcome = None, None, None, "exception"
                target = os.path.join(store_root, rec.path) if store_root else None
                try:
                    if target and os.path.exists(target):
                        outcome, size = "fetched", os.path.getsize(target)
                    else:
                        status, body = fetch(rec.url, timeout)
                        if status == 200:
                            if target:
                                _write_whole(target, body)
                            outcome, size = "fetched", len(body)
                        else:
                            outcome, error = "http_error", f"status {status}"
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append((rec.print_id, rec.face_index, rec.face_name, rec.image_size, rec.url,
                            rec.path, outcome, status, error, size, when))
            yield pd.DataFrame(out, columns=["print_id", "face_index", "face_name", "image_size",
                                             "url", "path", "outcome", "http_status", "error",
                                             "bytes", "attempted_at"])
    face = F.col("face_name") if "face_name" in pending.columns else F.lit(None).cast("string")
    return pending.select("print_id", "face_index", face.alias("face_name"), "image_size", "url",
                          "path").repartition(tasks, "path").mapInPandas(run, FETCH_RESULT_SCHEMA)


def lanczos_weights(n_in: int, n_out: int, a: int = 3) -> np.ndarray:
    """(n_out x n_in) Lanczos-``a`` resampling matrix, rows summing to one."""
    scale = n_in / n_out
    support = a * max(scale, 1.0)
    centers = (np.arange(n_out) + 0.5) * scale - 0.5
    x = np.arange(n_in)[None, :] - centers[:, None]
    t = x / max(scale, 1.0)
    w = np.sinc(t) * np.sinc(t / a)
    w[np.abs(x) >= support] = 0.0
    sums = w.sum(axis=1, keepdims=True)
    sums[sums == 0] = 1.0
    return w / sums


def resample(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize an (h, w, c) uint8 array to (height, width, c), ignoring aspect ratio."""
    h, w, c = pixels.shape
    wy, wx = lanczos_weights(h, height), lanczos_weights(w, width)
    out = np.empty((height, width, c))
    for ch in range(c):
        out[:, :, ch] = wy @ pixels[:, :, ch].astype("float64") @ wx.T
    return np.clip(np.rint(out), 0, 255).astype("uint8")


def make_thumbnails(images: DataFrame, width: int = THUMBNAIL_WIDTH,
                    height: int = THUMBNAIL_HEIGHT) -> DataFrame:
    """Resample decoded images of sizes 'normal' and 'large'; others pass through.

    ``images`` has the ``image`` struct of Spark's image source and an
    ``image_size`` column.
    """
    flat = images.select(F.col("image.origin").alias("origin"), "image_size",
                         F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                         F.col("image.nChannels").alias("n_channels"),
                         F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                if rec.image_size in RESAMPLED_SIZES and rec.height and rec.width:
                    arr = np.frombuffer(rec.data, dtype=np.uint8).reshape(
                        rec.height, rec.width, rec.n_channels)
                    small = resample(arr, width, height)
                    rows.append((rec.origin, rec.image_size, height, width, rec.n_channels,
                                 rec.mode, small.tobytes()))
                else:
                    rows.append(tuple(rec))
            yield pd.DataFrame(rows, columns=list(pdf.columns))
    return flat.mapInPandas(run, THUMBNAIL_SCHEMA)


#: OpenCV type of each number of channels, as Spark's image source writes it.
IMAGE_MODES = {1: 0, 3: 16, 4: 24}

#: Images a task turns into pixels before it passes them on.
IMAGES_AT_ONCE = 16


def thumbnails_of_bytes(images: DataFrame, width: int = THUMBNAIL_WIDTH, height: int = THUMBNAIL_HEIGHT) -> DataFrame:
    """One thumbnail for each row of ``images(image_id, path, image_size, content)``.

    ``content`` holds the fetched bytes.  Normal and large images are resampled to
    ``width`` x ``height``, others keep their pixels.  Pixels come in the layout of
    Spark's image source (rows from the top, blue before red).  Content that is
    null, empty or no image keeps its row without data.
    """
    def pixels(content: bytes | None, image_size: str | None) -> tuple:
        image = decode_png(content)
        if image is None:
            return (None,) * 5
        if image.shape[2] == 2:  # grey with alpha: no such image type, so the alpha goes
            image = image[:, :, :1]
        if image_size in RESAMPLED_SIZES:
            image = resample(image, width, height)
        channels = image.shape[2]
        order = [0] if channels == 1 else [2, 1, 0, 3][:channels]
        return (*image.shape, IMAGE_MODES[channels], np.ascontiguousarray(image[:, :, order]).tobytes())

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, IMAGES_AT_ONCE):
                part = batch.slice(begin, IMAGES_AT_ONCE)
                made = [pixels(c.as_py(), s.as_py()) for c, s in zip(part["content"], part["image_size"])]
                kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.record_batch([part["image_id"], part["path"], part["image_size"], *(pa.array(c, k) for c, k in zip(zip(*made), kinds))],
                                      ["image_id", "path", "image_size", "height", "width", "n_channels", "mode", "data"])

    return images.select("image_id", "path", "image_size", "content").mapInArrow(
        run, "image_id long, path string, image_size string, height int, width int, n_channels int, mode int, data binary")


def path_in_store(origin: str, store_root: str) -> Column:
    """The path below ``store_root`` of a file that the image source names by an encoded URI."""
    # Decoding turns '+' into a space, as in web forms, so it is encoded first.
    plain = F.url_decode(F.replace(F.col(origin), F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, store_root.rstrip("/").removeprefix("file:") + "/", -1)


def read_store_images(spark, store_root: str, targets: DataFrame) -> DataFrame:
    """Decode the stored files of ``targets`` (path, image_size), each path once."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(store_root)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], "image struct<origin:string,height:int,width:int,"
                                         "nChannels:int,mode:int,data:binary>, image_size string")
    decoded = spark.read.format("image").option("dropInvalid", True) \
        .option("recursiveFileLookup", True).load(store_root)
    wanted = targets.groupBy("path").agg(F.min("image_size").alias("image_size"))
    return decoded.withColumn("path", path_in_store("image.origin", store_root)).join(wanted, "path") \
        .select("image", "image_size")
