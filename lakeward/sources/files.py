"""File listings as tables: decompression, CSV parsing, archive members and file
writes, run per file inside Arrow-batched ``mapInPandas`` tasks.

A listing is a DataFrame with ``bucket, path, size, modified, content``; on a
cluster it comes from Spark's ``binaryFile`` source (``listing_of``), in tests from a
table of the same shape. Only the per-file work that Spark has no built-in for
(codecs, quoted CSV records, writing raw bytes) runs in Python; each task handles
its own files, so the work spreads with the number of files.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import re
import tarfile
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zip", ".tar")


def listing_of(spark: SparkSession, path: str, bucket: str | None = None, glob: str | None = None) -> DataFrame:
    """A storage folder as a listing, read recursively with the ``binaryFile`` source."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    root = path.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(root.split("://")[-1].lstrip("/")), "")
    return df.select(F.lit(bucket or path).alias("bucket"), rel.alias("path"), F.col("length").alias("size"),
                     F.col("modificationTime").alias("modified"), "content")


def files_only(df: DataFrame) -> DataFrame:
    """Drop folder entries (paths ending in '/')."""
    return df.where(~F.col("path").endswith("/"))


def glob_regex(pattern: str) -> str:
    """A file pattern as an anchored regex: ``{..}``, ``[..]``, ``YYYY``, ``MM``, ``DD``
    and ``HH`` become ``*``; ``*`` matches within one folder level, ``?`` one character."""
    p = re.sub(r"\{[^}]*\}|\[[^\]]*\]|YYYY|MM|DD|HH", "*", pattern)
    out = []
    for ch in p:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def decompress(data: bytes | None, path: str) -> bytes | None:
    """Bytes of a gzip or bzip2 file by its extension, other files unchanged."""
    if data is None:
        return None
    if path.endswith(".gz"):
        return gzip.decompress(data)
    if path.endswith(".bz2"):
        return bz2.decompress(data)
    return data


def parse_csv_files(files: DataFrame, with_headers: bool = False) -> DataFrame:
    """Data rows of CSV files (plain, .gz or .bz2): ``path, row_number, header, fields``.
    Quoted fields may hold delimiters and line breaks; blank lines are skipped; an empty
    file gives no rows. ``with_headers`` adds row 0 without fields for each header, so
    that files without data rows still show their columns. One file is parsed by one task, row by row, streaming."""
    def run(batches):
        for pdf in batches:
            out = {"path": [], "row_number": [], "header": [], "fields": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                raw = decompress(content, path) or b""
                reader = csv.reader(io.StringIO(raw.decode("utf-8", errors="replace"), newline=""))
                header = None
                n = 0
                for record in reader:
                    if not record:
                        continue
                    if header is None:
                        header = record
                        if with_headers:
                            out["path"].append(path)
                            out["row_number"].append(0)
                            out["header"].append(header)
                            out["fields"].append([])
                        continue
                    n += 1
                    out["path"].append(path)
                    out["row_number"].append(n)
                    out["header"].append(header)
                    out["fields"].append(record)
            if out["path"]:
                yield pd.DataFrame(out)
    return by_file(files.select("path", "content")).mapInPandas(
        run, "path string, row_number int, header array<string>, fields array<string>")


def count_csv_records(content: bytes | None, path: str) -> int:
    """CSV records after the header; quoted line breaks stay inside one record and
    blank lines are skipped."""
    raw = decompress(content, path) or b""
    records = sum(1 for r in csv.reader(io.StringIO(raw.decode("utf-8", errors="replace"), newline="")) if r)
    return max(records - 1, 0)


def csv_record_counts(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``path, <keep columns>, data_rows`` for CSV files, counted in Arrow batches."""
    schema = files.select("path", *keep).schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def run(batches):
        for pdf in batches:
            counts = [count_csv_records(c, p) for p, c in zip(pdf["path"], pdf["content"])]
            yield pdf.drop(columns=["content"]).assign(data_rows=counts)
    return files.select("path", *keep, "content").mapInPandas(run, f"{schema}, data_rows bigint")


def by_file(files: DataFrame) -> DataFrame:
    """Spread file rows over the shuffle partitions by path before per-file Python work
    (a listing often arrives as a handful of large input partitions)."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "path")


def _line_count(data: bytes) -> int:
    return data.count(b"\n") + (1 if data and not data.endswith(b"\n") else 0)


def _members(path: str, data: bytes) -> list[tuple[str, int, int]]:
    name = path.rsplit("/", 1)[-1]
    if path.endswith(".gz"):
        body = gzip.decompress(data)
        return [(name[:-3], len(body), _line_count(body))]
    if path.endswith(".bz2"):
        body = bz2.decompress(data)
        return [(name[:-4], len(body), _line_count(body))]
    if path.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return [(i.filename, len(b := z.read(i)), _line_count(b)) for i in z.infolist() if not i.is_dir()]
    with tarfile.open(fileobj=io.BytesIO(data)) as t:
        out = []
        for m in t.getmembers():
            if m.isfile():
                b = t.extractfile(m).read()
                out.append((m.name, len(b), _line_count(b)))
        return out


def archive_members(files: DataFrame) -> DataFrame:
    """Members of gzip, bzip2, zip and tar files with uncompressed size and line count;
    a file that cannot be read gives one row with ``ok`` false and null sizes."""
    def run(batches):
        for pdf in batches:
            rows = []
            for bucket, path, content in zip(pdf["bucket"], pdf["path"], pdf["content"]):
                try:
                    for name, size, lines in _members(path, content or b""):
                        rows.append((bucket, path, name, size, lines, True))
                except Exception:
                    stem = re.sub(r"\.(gz|bz2|zip|tar)$", "", path.rsplit("/", 1)[-1])
                    rows.append((bucket, path, stem, None, None, False))
            yield pd.DataFrame(rows, columns=["bucket", "path", "member_name", "member_size", "line_count", "ok"]) \
                .astype({"member_size": "Int64", "line_count": "Int64"})
    return by_file(files.select("bucket", "path", "content")).mapInPandas(
        run, "bucket string, path string, member_name string, member_size bigint, line_count bigint, ok boolean")


def _filesystem(root: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(root)


def write_files(files: DataFrame, root: str, path: Column, content: Column, gzip_level: int | None = None) -> DataFrame:
    """Write each row's bytes to ``root/<path>`` (gzip-compressed at ``gzip_level`` when
    given) from inside the tasks, through Arrow's filesystem layer so local, HDFS and
    object stores all work. Rewriting the same path on a retry is harmless. Returns
    ``target, bytes_written``."""
    def run(batches):
        filesystem, base = _filesystem(root)
        for pdf in batches:
            written = []
            for rel, data in zip(pdf["_rel"], pdf["_data"]):
                payload = data or b""
                if gzip_level is not None:
                    payload = gzip.compress(payload, compresslevel=gzip_level, mtime=0)
                target = f"{base.rstrip('/')}/{rel}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target, compression=None) as out:
                    out.write(payload)
                written.append(len(payload))
            yield pd.DataFrame({"target": pdf["_rel"], "bytes_written": written})
    return files.select(path.alias("_rel"), content.alias("_data")).mapInPandas(
        run, "target string, bytes_written bigint")


def gzip_sizes(files: DataFrame, level: int = 9) -> DataFrame:
    """``path, compressed_size`` of each file's content gzip-compressed at ``level``."""
    def run(batches):
        for pdf in batches:
            sizes = [len(gzip.compress(c or b"", compresslevel=level, mtime=0)) for c in pdf["content"]]
            yield pd.DataFrame({"path": pdf["path"], "compressed_size": sizes})
    return files.select("path", "content").mapInPandas(run, "path string, compressed_size bigint")


def restored_digests(paths: DataFrame, root: str, path: str = "archive_path") -> DataFrame:
    """``<path>, restored_sha256``: each gzip file under ``root`` read back by its exact
    path (hidden names such as ``_SUCCESS.gz`` included), decompressed and hashed;
    null when it cannot be read."""
    import hashlib

    def run(batches):
        filesystem, base = _filesystem(root)
        for pdf in batches:
            digests = []
            for rel in pdf[path]:
                try:
                    with filesystem.open_input_stream(f"{base.rstrip('/')}/{rel}", compression=None) as f:
                        digests.append(hashlib.sha256(gzip.decompress(f.read())).hexdigest())
                except (OSError, EOFError):
                    digests.append(None)
            yield pd.DataFrame({path: pdf[path], "restored_sha256": digests})
    return paths.select(path).mapInPandas(run, f"{path} string, restored_sha256 string")


def gunzip_digests(files: DataFrame) -> DataFrame:
    """``path, sha256`` of each gzip file's decompressed bytes (``path`` as listed)."""
    import hashlib

    def run(batches):
        for pdf in batches:
            digests = [hashlib.sha256(gzip.decompress(c or b"")).hexdigest() for c in pdf["content"]]
            yield pd.DataFrame({"path": pdf["path"], "sha256": digests})
    return files.select("path", "content").mapInPandas(run, "path string, sha256 string")
