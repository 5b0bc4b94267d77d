"""Marketing audience jobs: hashed uploads, snapshot deltas, column encryption with a
round-trip report, encryptability statistics and masking before export."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import privacy
from lakeward.operators import relational
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load

CURRENT_SNAPSHOT = "2026-12-21"
PREVIOUS_SNAPSHOT = "2026-12-14"
CONTACT_COLUMNS = ["email", "phone", "first_name", "last_name"]


def audience(df: DataFrame) -> DataFrame:
    """Hashed email, phone and names; country and postal code in clear."""
    return df.select("contact_id",
                     privacy.hash_email("email").alias("hashed_email"),
                     privacy.hash_phone("phone").alias("hashed_phone"),
                     privacy.hash_name("first_name").alias("hashed_first_name"),
                     privacy.hash_name("last_name").alias("hashed_last_name"),
                     "country_code", "postal_code")


def audience_hashed_upload(spark: SparkSession, tables_dir: str, snapshot_date: str = CURRENT_SNAPSHOT) -> DataFrame:
    """One snapshot prepared for upload, one row per contact row."""
    prepare(spark)
    contacts = load(spark, tables_dir, "audience_contacts").where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return audience(contacts)


def audience_email_delta(spark: SparkSession, tables_dir: str, current_date: str = CURRENT_SNAPSHOT,
                         previous_date: str = PREVIOUS_SNAPSHOT, output_dir: str | None = None,
                         write: bool = True) -> DataFrame:
    """Rows to add (current emails absent before) and to remove (previous emails absent
    now), compared as stored. Writes ``add`` and ``remove`` CSV folders, each only when
    non-empty, and a JSON report of distinct-email and row counts."""
    prepare(spark)
    contacts = load(spark, tables_dir, "audience_contacts")
    current = contacts.where(F.col("snapshot_date") == F.lit(current_date).cast("date"))
    previous = contacts.where(F.col("snapshot_date") == F.lit(previous_date).cast("date"))
    added, removed = relational.snapshot_delta(current, previous, "email")
    cols = ["contact_id", "snapshot_date", "email", "phone", "first_name", "last_name", "country_code", "postal_code"]
    result = added.select(F.lit("add").alias("change"), *cols).unionByName(
        removed.select(F.lit("remove").alias("change"), *cols))
    if write:
        out = output_dir or run_dir(spark, "audience_email_delta")
        counts = relational.delta_counts(added, removed, "email").first().asDict()
        for name, part in (("add", added), ("remove", removed)):
            if counts[f"{'added' if name == 'add' else 'removed'}_rows"] > 0:
                part.select(*cols).write.mode("overwrite").options(
                    header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{out}/{name}")
        spark.createDataFrame([(json.dumps(counts),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{out}/report")
    return result


def column_encryption_roundtrip(spark: SparkSession, tables_dir: str, encr_columns: list[str] | None = None,
                                key: bytes | None = None, output_dir: str | None = None) -> DataFrame:
    """Encrypt the listed contact columns (AES-GCM, a fresh random 256-bit key unless one
    is given), write the encrypted table, then decrypt what was stored and report per
    column total, encrypted, passed-through and mismatching rows. Unknown columns are
    skipped; an encryption failure fails the job.

    Beside each ciphertext the table keeps a keyed digest (HMAC under the job's key) of
    the original value, so the round trip is verified from the stored table alone, in
    one pass and without joining it back to the plaintext."""
    prepare(spark)
    key = key or os.urandom(32)
    contacts = load(spark, tables_dir, "audience_contacts")
    columns = [c for c in (encr_columns or CONTACT_COLUMNS) if c in contacts.columns]
    protected = contacts.select(*[c for c in contacts.columns if c not in columns],
                                *[privacy.encrypt_value(c, key).alias(c) for c in columns],
                                *[privacy.hmac_sha256_hex(c, key).alias(f"_digest_{c}") for c in columns])
    out = output_dir or run_dir(spark, "column_encryption_roundtrip")
    protected.write.mode("overwrite").parquet(f"{out}/encrypted")
    stored = spark.read.parquet(f"{out}/encrypted")
    aggs = []
    for i, c in enumerate(columns):
        restored = privacy.hmac_sha256_hex(privacy.decrypt_value(c, key), key)
        aggs += [F.count_if(privacy.is_encryptable(c)).alias(f"e{i}"),
                 F.count_if(~restored.eqNullSafe(F.col(f"_digest_{c}"))).alias(f"m{i}")]
    wide = stored.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    rows = [wide.select(F.lit(c).alias("column_name"), "total_rows", F.col(f"e{i}").alias("encrypted_rows"),
                        (F.col("total_rows") - F.col(f"e{i}")).alias("passthrough_rows"),
                        F.col(f"m{i}").alias("mismatches")) for i, c in enumerate(columns)]
    return reduce(lambda a, b: a.unionByName(b), rows)


def encryption_statistics(spark: SparkSession, tables_dir: str,
                          columns: tuple[str, ...] = ("policy_number", "company_name", "coverage_limits")) -> DataFrame:
    """Per listed column that exists: all rows, encryptable values, the rest, and the
    encryptable percentage (0-100)."""
    prepare(spark)
    df = load(spark, tables_dir, "policy_history")
    present = [c for c in columns if c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(privacy.is_encryptable(c)).alias(f"e{i}") for i, c in enumerate(present)])
    rows = [wide.select(F.lit(c).alias("column_name"), "total", F.col(f"e{i}").alias("encryptable"),
                        (F.col("total") - F.col(f"e{i}")).alias("other"),
                        F.coalesce(F.try_divide(F.col(f"e{i}") * 100.0, F.col("total")), F.lit(0.0))
                        .cast("double").alias("percentage")) for i, c in enumerate(present)]
    return reduce(lambda a, b: a.unionByName(b), rows)


def sensitive_field_mask(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = tuple(CONTACT_COLUMNS)) -> DataFrame:
    """Contacts with personal fields masked to their shape (X, x, n)."""
    prepare(spark)
    df = load(spark, tables_dir, "audience_contacts")
    return df.select(*[privacy.mask_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


AUDIENCE_EMAIL_DELTA_SQL = """
WITH cur AS (SELECT * FROM audience_contacts WHERE snapshot_date = DATE '2026-12-21'),
prev AS (SELECT * FROM audience_contacts WHERE snapshot_date = DATE '2026-12-14')
SELECT 'add' AS change, contact_id, snapshot_date, email, phone, first_name, last_name, country_code, postal_code
FROM cur WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM prev WHERE email IS NOT NULL)
UNION ALL
SELECT 'remove', contact_id, snapshot_date, email, phone, first_name, last_name, country_code, postal_code
FROM prev WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM cur WHERE email IS NOT NULL)
"""

ENCRYPTION_STATISTICS_SQL = """
SELECT column_name, count(*) AS total, count_if(n > 1) AS encryptable, count(*) - count_if(n > 1) AS other,
       100.0 * count_if(n > 1) / count(*) AS percentage
FROM (SELECT 'policy_number' AS column_name, length(regexp_replace(policy_number, '[^A-Za-z0-9]', '', 'g')) AS n FROM policy_history
      UNION ALL SELECT 'company_name', length(regexp_replace(company_name, '[^A-Za-z0-9]', '', 'g')) FROM policy_history
      UNION ALL SELECT 'coverage_limits', length(regexp_replace(coverage_limits, '[^A-Za-z0-9]', '', 'g')) FROM policy_history)
GROUP BY column_name
"""

SENSITIVE_FIELD_MASK_SQL = """
SELECT contact_id, snapshot_date,
       regexp_replace(regexp_replace(regexp_replace(email, '[A-Z]', 'X', 'g'), '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g') AS email,
       regexp_replace(regexp_replace(regexp_replace(phone, '[A-Z]', 'X', 'g'), '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g') AS phone,
       regexp_replace(regexp_replace(regexp_replace(first_name, '[A-Z]', 'X', 'g'), '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g') AS first_name,
       regexp_replace(regexp_replace(regexp_replace(last_name, '[A-Z]', 'X', 'g'), '[a-z]', 'x', 'g'), '[0-9]', 'n', 'g') AS last_name,
       country_code, postal_code
FROM audience_contacts
"""

AUDIENCE_HASHED_UPLOAD_SQL = """
SELECT contact_id,
       sha256(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS hashed_email,
       sha256(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
                   THEN '1' || regexp_replace(phone, '[^0-9]', '', 'g')
                   ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) AS hashed_phone,
       sha256(lower(trim(first_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS hashed_first_name,
       sha256(lower(trim(last_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS hashed_last_name,
       country_code, postal_code
FROM audience_contacts WHERE snapshot_date = DATE '2026-12-21'
"""

# Ciphertext is random, so the reference states the deterministic counts of the round trip.
COLUMN_ENCRYPTION_ROUNDTRIP_SQL = """
SELECT column_name, count(*) AS total_rows, count_if(n > 1) AS encrypted_rows,
       count(*) - count_if(n > 1) AS passthrough_rows, 0::BIGINT AS mismatches
FROM (SELECT 'email' AS column_name, length(regexp_replace(email, '[^A-Za-z0-9]', '', 'g')) AS n FROM audience_contacts
      UNION ALL SELECT 'phone', length(regexp_replace(phone, '[^A-Za-z0-9]', '', 'g')) FROM audience_contacts
      UNION ALL SELECT 'first_name', length(regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g')) FROM audience_contacts
      UNION ALL SELECT 'last_name', length(regexp_replace(last_name, '[^A-Za-z0-9]', '', 'g')) FROM audience_contacts)
GROUP BY column_name
"""
