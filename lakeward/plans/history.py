"""Jobs over the policy versions in time: the book of business per month, the change log, and how the
table's columns develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import sketches, timeline
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load
from lakeward.sources.versions import Versions

#: Statuses, trimmed and in upper case, of policies that are not part of the book.
NOT_IN_FORCE = ("DRAFT", "CANCELLED")


def inforce_premium_by_month(spark: SparkSession, tables_dir: str, first_month: str = "2019-01-01",
                             last_month: str = "2026-12-01") -> DataFrame:
    """Policies and premium in force at every month end per policy type, each policy with its
    current version. Unknown types are one group without a name."""
    prepare(spark)
    current = timeline.latest_versions(load(spark, tables_dir, "policy_history"), "policy_id", "updated_date")
    book = current.where(~F.coalesce("is_deleted", F.lit(False)) & ~F.upper(F.trim("policy_status")).isin(*NOT_IN_FORCE))
    types = load(spark, tables_dir, "policy_types").dropDuplicates(["policy_type_id"])
    totals = timeline.in_force_at_month_ends(book.join(types, "policy_type_id", "left"), "policy_start_date", "policy_end_date",
                                             "policy_type_name", "gross_written_premium", first_month, last_month)
    return totals.select("month_end", "policy_type_name", F.col("rows").alias("policies"),
                         F.col("amount").cast("decimal(28,2)").alias("gross_premium"))


def policy_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that changed between successive versions of a policy."""
    prepare(spark)
    return timeline.version_changes(load(spark, tables_dir, "policy_history"), "policy_id", "updated_date")


def policy_profile_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How the columns of the policy table develop month by month. The months before the latest are
    stored first, then the latest on its own, from its own rows only."""
    prepare(spark)
    rows = load(spark, tables_dir, "policy_history")
    stored = Versions(spark, output_dir or run_dir(spark, "policy_profiles"), {"profiles": None})
    latest = F.lit(rows.agg(F.trunc(F.max("created_date"), "month")).first()[0]).cast("date").cast("timestamp")
    for version, period in enumerate((F.col("created_date") < latest, F.col("created_date") >= latest)):
        stored.commit(version, {"profiles": sketches.monthly_profiles(rows.where(period), "created_date")})
    return sketches.profiles_so_far(stored.read("profiles", sketches.PROFILES))


_COLUMNS = ["policy_id", "policy_number", "company_name", "policy_type_id", "broker_id", "underwriter_id", "product_id",
            "coverage_territory", "coverage_limits", "policy_status", "policy_start_date", "policy_end_date",
            "gross_written_premium", "net_written_premium", "deductible_amount", "retention_amount", "created_date",
            "updated_date", "is_deleted"]

INFORCE_PREMIUM_BY_MONTH_SQL = f"""
WITH current AS (
  SELECT * FROM policy_history
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY updated_date DESC NULLS LAST,
                             {', '.join(f'{c} DESC NULLS LAST' for c in _COLUMNS)}) = 1),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM generate_series(DATE '2019-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m))
SELECT month_end, policy_type_name, count(*) AS policies, sum(gross_written_premium) AS gross_premium
FROM months JOIN current ON policy_start_date <= month_end AND coalesce(policy_end_date, month_end) >= month_end
LEFT JOIN policy_types USING (policy_type_id)
WHERE NOT coalesce(is_deleted, false) AND upper(trim(policy_status)) NOT IN ('DRAFT', 'CANCELLED')
GROUP BY ALL
"""

_TIMES = ("created_date", "updated_date")
_AS_TEXT = {c: f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c in _TIMES else f"CAST({c} AS VARCHAR)" for c in _COLUMNS}

POLICY_CHANGE_LOG_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER w AS version, {', '.join(f'lag({_AS_TEXT[c]}) OVER w AS old_{c}' for c in _COLUMNS)}
  FROM (SELECT DISTINCT * FROM policy_history)
  WINDOW w AS (PARTITION BY policy_id ORDER BY updated_date NULLS FIRST, {', '.join(f'{c} NULLS FIRST' for c in _COLUMNS)}))
{' UNION ALL '.join(f'''
SELECT policy_id, CAST(version AS INTEGER) AS version, updated_date, '{c}' AS column_name, old_{c} AS old_value, {_AS_TEXT[c]} AS new_value
FROM versions WHERE version > 1 AND old_{c} IS DISTINCT FROM {_AS_TEXT[c]}''' for c in _COLUMNS if c not in ('policy_id', 'updated_date'))}
"""
