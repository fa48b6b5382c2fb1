"""CSV shards: download them in parallel, check their headers, and scan them.

Downloads run inside Spark tasks (``mapInPandas``), so the copy is spread over
the executors instead of a thread pool on one machine.  Each file is streamed in
chunks to a hidden temporary name and renamed when all of it has arrived, so no
reader sees half a file.  The target is a URI of any store that executors reach:
a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvaslake.layouts import LAYOUT_COLUMNS, raw_schema
from canvaslake.sources.fs import open_store

SHARD_EXTENSIONS = (".csv.gzip", ".csv.gz", ".csv")
# The file name of a shard: its name, then one of the CSV extensions.
SHARD_FILE_PATTERN = r"^(.*?)(\.csv\.gzip|\.csv\.gz|\.csv)$"

# Read-side null marker that never occurs in data.  With it, an empty unquoted
# field reads as null while a quoted empty field ("") reads as empty text, so
# null and '' both survive a CSV round trip through Spark's writer.
NULL_SENTINEL = "\u0001"

# Shards are standard CSV: fields are quoted with '"' and a quote inside a
# field is doubled.  Spark's default escape is a backslash, so it is set here
# for every read and write of shard files.
CSV_QUOTING = {"quote": '"', "escape": '"'}

STATUS_SCHEMA = "name string, layout string, url string, path string, bytes long, error string"
HEADER_SCHEMA = "shard string, layout string, path string, expected string, found string, ok boolean"


def expected_header(layout: str) -> str:
    return ",".join(LAYOUT_COLUMNS[layout])


def date_folder(run_date: dt.date | str) -> str:
    d = dt.date.fromisoformat(str(run_date))
    return f"{d.year:04d}/{d.month:02d}/{d.day:02d}"


def url_extension(url: str) -> str:
    for ext in SHARD_EXTENSIONS:
        if url.endswith(ext):
            return ext
    return ".csv"


def open_source(url: str):
    """A shard's byte stream and its announced length (None if unknown)."""
    if url.startswith(("http://", "https://")):
        import urllib.request

        src = urllib.request.urlopen(url, timeout=300)
        length = src.headers.get("Content-Length")
        return src, None if length is None else int(length)
    store, path = open_store(url)
    return store.open_input_stream(path, compression=None), store.get_file_info(path).size


class _Counted(io.RawIOBase):
    """A byte stream that counts what was read from it."""

    def __init__(self, src):
        self.src, self.count = src, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.src.read(len(buffer))
        buffer[: len(data)] = data
        self.count += len(data)
        return len(data)


def copy_whole(src, length: int | None, dst, unpack: bool = False, chunk: int = 1 << 20) -> None:
    """Copy a stream, gunzipped if asked; raise an error if fewer or more bytes than ``length`` came.

    A gzip stream that breaks off raises an error of its own.
    """
    counted = _Counted(src)
    buffered = io.BufferedReader(counted, chunk)
    shutil.copyfileobj(gzip.GzipFile(fileobj=buffered) if unpack else buffered, dst, chunk)
    if length is not None and counted.count != length:
        raise OSError(f"{counted.count} of {length} bytes arrived")


def _fetch_batches(
    batches: Iterator[pd.DataFrame], target: str, unpack: bool, keep: bool, opener: Callable[[str], tuple]
) -> Iterator[pd.DataFrame]:
    from pyarrow.fs import FileType

    store, folder = open_store(target)
    store.create_dir(folder)  # a target that cannot be written fails the job
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            extension = url_extension(row.url)
            name = f"{row.name}.csv" if unpack else f"{row.name}{extension}"
            final = f"{folder}/{name}"
            try:
                present = store.get_file_info(final).type == FileType.File
                if present and not keep:
                    # Should the transfer fail, no reader takes an earlier run's object for this one's.
                    store.move(final, f"{folder}/.{row.name}.before-{uuid.uuid4().hex}")
                if not (keep and present):
                    part = f"{folder}/.{row.name}.part-{uuid.uuid4().hex}"
                    src, length = opener(row.url)
                    with src, store.open_output_stream(part, compression=None) as dst:
                        copy_whole(src, length, dst, unpack and extension != ".csv")
                    store.move(part, final)
                out.append((row.name, row.layout, row.url, f"{target}/{name}", store.get_file_info(final).size, None))
            except Exception as exc:
                out.append((row.name, row.layout, row.url, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["name", "layout", "url", "path", "bytes", "error"])


def ingest_shards(
    spark: SparkSession,
    manifest: DataFrame,
    landing_root: str,
    run_date: dt.date | str,
    parallelism: int | None = None,
    unpack: bool = False,
    keep: bool = True,
    opener: Callable[[str], tuple] = open_source,
) -> DataFrame:
    """Download every manifest shard to ``<landing_root>/YYYY/MM/DD/``.

    With ``unpack``, gzip shards land as plain ``<name>.csv``.  With ``keep``, a
    complete file from an earlier attempt is not fetched again; without it, one is
    kept aside under a hidden name.  ``opener`` gives a URL's byte stream and length
    (None: unknown), for stores that need their own client.  Returns one
    status row per shard: ``name, layout, url, path, bytes, error``; ``error`` is
    null on success.  The result is lazy: act on it once, so that the downloads
    run once.
    """
    target = f"{landing_root.rstrip('/')}/{date_folder(run_date)}"
    n = parallelism or max(1, spark.sparkContext.defaultParallelism)
    rows = manifest.select("name", "layout", "url").repartition(n)
    return rows.mapInPandas(lambda it: _fetch_batches(it, target, unpack, keep, opener), STATUS_SCHEMA)


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            store, path = open_store(row.path)
            try:
                with store.open_input_stream(path, compression=None, buffer_size=1 << 16) as src:
                    packed = path.endswith((".gz", ".gzip"))
                    lines = io.TextIOWrapper(gzip.GzipFile(fileobj=src) if packed else src, encoding="utf-8", newline="")
                    found = lines.readline().rstrip("\r\n")
            except Exception as exc:
                found = f"<unreadable: {type(exc).__name__}>"
            expected = expected_header(row.layout) if row.layout in LAYOUT_COLUMNS else None
            out.append((row.shard, row.layout, row.path, expected, found, expected is not None and found == expected))
        yield pd.DataFrame(out, columns=["shard", "layout", "path", "expected", "found", "ok"])


def validate_raw_header(files: DataFrame) -> DataFrame:
    """Compare each shard file's first line with its layout's header.

    ``files`` has ``shard, layout, path``, one row per file.  Only the first
    line of each file is read, inside a task, so no rows are parsed before
    the check.  ``ok`` is true only for an exact, case-sensitive match.
    """
    return files.select("shard", "layout", "path").mapInPandas(_first_lines, HEADER_SCHEMA)


class HeaderMismatch(RuntimeError):
    pass


def require_valid_headers(report: DataFrame) -> None:
    """Raise if any shard's header does not match its layout (lists only the bad ones)."""
    bad = report.where(~F.col("ok")).select("shard", "path", "expected", "found").collect()
    if bad:
        detail = "; ".join(f"{r.shard} ({r.path}): found {r.found!r}, expected {r.expected!r}" for r in bad)
        raise HeaderMismatch(f"{len(bad)} shard(s) with a wrong header: {detail}")


def csv_null_options(empty_as_null: bool) -> dict[str, str]:
    return {} if empty_as_null else {"nullValue": NULL_SENTINEL}


def scan_layout(
    spark: SparkSession, paths: Sequence[str], layout: str, multi_line: bool = False, empty_as_null: bool = False
) -> DataFrame:
    """Read headered CSV shards of one layout as nullable strings.

    The schema is declared (no inference job) and ``enforceSchema=False``
    makes Spark check every file's header against it, so a file with other
    or reordered column names fails the read with an error naming the file
    instead of binding columns by position.  Empty fields read as null; a
    short line is padded with nulls and extra fields are dropped.  Gzip files
    (``.csv.gz``, ``.csv.gzip``) are decoded by extension.  Plain files stay
    splittable unless ``multi_line`` is set for values with line breaks.

    An empty field reads as null.  A quoted empty field (``""``) reads as
    empty text unless ``empty_as_null`` is set.
    """
    return spark.read.csv(
        list(paths),
        schema=raw_schema(layout),
        header=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        multiLine=multi_line,
        **CSV_QUOTING,
        **csv_null_options(empty_as_null),
    )


def scan_layout_with_shard(spark: SparkSession, paths: Sequence[str], layout: str) -> DataFrame:
    """``scan_layout``, line breaks within values included, plus ``shard``: the file name without its extension."""
    df = scan_layout(spark, paths, layout, multi_line=True)
    return df.select("*", F.regexp_extract(F.col("_metadata.file_name"), SHARD_FILE_PATTERN, 1).alias("shard"))


def scan_csv_rows(spark: SparkSession, paths_by_layout: dict[str, Sequence[str]]) -> DataFrame:
    """Rows of all layouts as ``layout, c1..c5`` (c5 is null for the 4-column hex layout)."""
    frames = []
    for layout, paths in paths_by_layout.items():
        cols = list(LAYOUT_COLUMNS[layout])
        df = scan_layout(spark, paths, layout, empty_as_null=True)
        padded = [F.col(c) for c in cols] + [F.lit(None).cast("string")] * (5 - len(cols))
        frames.append(df.select(F.lit(layout).alias("layout"), *[c.alias(f"c{i + 1}") for i, c in enumerate(padded)]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
