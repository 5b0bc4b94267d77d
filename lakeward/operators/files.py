"""File-inventory operators: search, delivery checks, sync and transfer plans,
checksum manifests, retention and landing decisions, all as joins and aggregates
over listings too large for one process."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.text import bytes_as_text
from lakeward.operators.quality import as_timestamp
from lakeward.sources.files import files_only, glob_regex


def find_files(listing: DataFrame, file_pattern: str | None = None, min_file_size: int = 0,
               max_age_hours: float | None = None, content_pattern: str | None = None,
               as_of: str | dt.datetime | None = None) -> DataFrame:
    """Files matching a whole-path pattern, a minimum size, a maximum age and a content
    regular expression (searched in the UTF-8 text)."""
    out = files_only(listing).where(F.col("size") >= F.lit(min_file_size))
    if file_pattern:
        out = out.where(F.col("path").rlike(glob_regex(file_pattern)))
    if max_age_hours is not None:
        since = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_age_hours) * 3600))
        out = out.where(F.col("modified") >= since)
    if content_pattern:
        out = out.where(F.coalesce(bytes_as_text(F.col("content")).rlike(content_pattern), F.lit(False)))
    return out


def check_delivery(files: DataFrame, marker_present: Column, expected_count: int | None = None,
                   min_size: int = 0, extensions: tuple[str, ...] = ()) -> DataFrame:
    """File count (exact, or at least one), undersized files, unexpected extensions and
    the done marker, as ``check_name, value, passed`` rows from one aggregate."""
    wrong_ext = ~reduce(lambda a, b: a | b, [F.col("path").endswith(e) for e in extensions]) if extensions else F.lit(False)
    agg = files.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("size") < F.lit(min_size)).alias("small"),
                    F.count_if(wrong_ext).alias("ext"), F.max(marker_present.cast("int")).alias("marker"))
    count_ok = (F.col("n") == F.lit(expected_count)) if expected_count is not None else (F.col("n") >= 1)
    marker = F.coalesce(F.col("marker"), F.lit(0))

    def row(name: str, value: Column, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("value"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))
    return agg.select(F.inline(F.array(
        row("file_count", F.col("n"), count_ok),
        row("min_size", F.col("small"), F.col("small") == 0),
        row("extensions", F.col("ext"), F.col("ext") == 0),
        row("done_marker", marker, marker == 1))))


def transfer_manifest(files: DataFrame, base_path: str, preserve_structure: bool = True) -> tuple[DataFrame, DataFrame]:
    """Source, destination key, size and time per file, plus file and byte totals."""
    name = F.col("path") if preserve_structure else F.substring_index(F.col("path"), "/", -1)
    manifest = files_only(files).select(F.col("path").alias("source"),
                                        F.concat(F.lit(base_path.rstrip("/") + "/"), name).alias("destination"),
                                        "size", "modified")
    totals = manifest.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    return manifest, totals


def _glob_any(path: Column, patterns: list[str] | None) -> Column:
    return reduce(lambda a, b: a | b, [path.rlike(glob_regex(p).replace("[^/]*", ".*")) for p in patterns])


def sync_plan(source: DataFrame, target: DataFrame, delete_extra_files: bool = False,
              include: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
    """One-way sync by relative path (full outer join): copy when missing, different in
    size or newer at the source; skip when equal; target-only files are deleted or kept."""
    s = files_only(source).select("path", F.col("size").alias("source_size"), F.col("modified").alias("_sm"))
    t = files_only(target).select("path", F.col("size").alias("target_size"), F.col("modified").alias("_tm"))
    both = s.join(t, "path", "full_outer")
    if include:
        both = both.where(_glob_any(F.col("path"), include))
    if exclude:
        both = both.where(~_glob_any(F.col("path"), exclude))
    action = (F.when(F.col("_sm").isNull(), F.lit("delete" if delete_extra_files else "keep"))
              .when(F.col("_tm").isNull() | (F.col("source_size") != F.col("target_size")) | (F.col("_sm") > F.col("_tm")),
                    F.lit("copy"))
              .otherwise(F.lit("skip")))
    return both.select("path", "source_size", "target_size", action.alias("action"))


def checksum_manifest(files: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """``path, size, digest`` per file; null content counts as empty."""
    content = F.coalesce(F.col("content"), F.lit(b""))
    digest = {"md5": F.md5(content), "sha1": F.sha1(content), "sha256": F.sha2(content, 256)}[algorithm]
    return files_only(files).select("path", F.length(content).cast("bigint").alias("size"), digest.alias("digest"))


def verify_manifests(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two manifests file by file: match, mismatch, or missing on one side."""
    s = source.select("path", F.col("digest").alias("source_digest"), F.col("size").alias("_ss"))
    t = target.select("path", F.col("digest").alias("target_digest"), F.col("size").alias("_ts"))
    j = s.join(t, "path", "full_outer")
    status = (F.when(F.col("target_digest").isNull(), "missing_in_target")
              .when(F.col("source_digest").isNull(), "missing_in_source")
              .when((F.col("source_digest") == F.col("target_digest")) & (F.col("_ss") == F.col("_ts")), "match")
              .otherwise("mismatch"))
    return j.select("path", "source_digest", "target_digest", status.alias("status"))


def manifest_totals(manifest: DataFrame) -> DataFrame:
    return manifest.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))


def next_landing(files: DataFrame, archived: DataFrame, root: str = "mainframe") -> DataFrame:
    """Per feed under ``root/<FEED>/``, the oldest file (ties by path), its partition
    ``op_date_ts=<text after the last '#' up to '_'>``, and the action: skip when the
    archive already holds that partition, divert_empty for empty files, else land."""
    feed = F.regexp_extract("path", rf"^{root}/([^/]+)/", 1)
    candidates = files_only(files).where(feed != "").withColumn("feed", feed)
    oldest = candidates.groupBy("feed").agg(F.min_by(F.struct("path", "size"), F.struct("modified", "path")).alias("f"))
    name = F.substring_index(F.col("f.path"), "/", -1)
    stamp = F.regexp_extract(name, r"#([^#_]*)(?:_[^#]*)?$", 1)
    chosen = oldest.select("feed", F.col("f.path").alias("path"), F.col("f.size").alias("size"),
                           F.concat(F.lit("op_date_ts="), stamp).alias("partition"))
    done = files_only(archived).select(
        F.regexp_extract("path", rf"^{root}/([^/]+)/", 1).alias("feed"),
        F.regexp_extract("path", rf"^{root}/[^/]+/([^/]+)/", 1).alias("partition")) \
        .where(F.col("partition") != "").distinct().withColumn("_done", F.lit(True))
    j = chosen.join(done, ["feed", "partition"], "left")
    action = F.when(F.col("_done"), "skip").when(F.col("size") == 0, "divert_empty").otherwise("land")
    return j.select("feed", "path", "partition", action.alias("action"), "size")


def dated_partitions(files: DataFrame, prefix: str, partition_key: str = "run_dt",
                     include_folders: bool = False) -> DataFrame:
    """Entries under ``prefix/<key>=<value>/`` with the partition value as text; folder
    entries count only when ``include_folders``."""
    value = F.regexp_extract("path", rf"^{prefix}/{partition_key}=([^/]+)/", 1)
    entries = files if include_folders else files_only(files)
    return entries.withColumn(partition_key, value).where(F.col(partition_key) != "")


def retention_plan(files: DataFrame, prefix: str, as_of: str, retention_days: int) -> DataFrame:
    """Files and bytes per dated partition and whether it is past retention."""
    parts = dated_partitions(files, prefix)
    cutoff = F.date_sub(F.lit(as_of).cast("date"), retention_days)
    return parts.groupBy(F.col("run_dt").cast("date").alias("run_dt")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")) \
        .withColumn("expired", F.col("run_dt") < cutoff)
