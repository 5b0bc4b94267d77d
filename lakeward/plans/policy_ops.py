"""Everyday jobs on the policy history: counts, filters, routing, extracts, exports,
samples, ordered batches, keyed upserts, staging and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.operators import relational, shaping
from lakeward.session import prepare, run_dir
from lakeward.sources import sinks
from lakeward.sources.tables import load, table_path
from lakeward.operators.scalars import with_row

DEFAULT_CONDITIONS = (
    {"field": "policy_status", "operator": "equals", "value": "ACTIVE"},
    {"field": "gross_written_premium", "operator": "greater_than", "value": 50000},
)
DEFAULT_BRANCHES = (
    ("renewal", "policy_status = 'PENDING_RENEWAL'"),
    ("large", "gross_written_premium > 50000"),
)
EXPORT_COLUMNS = ("policy_id", "policy_number", "company_name", "policy_status", "gross_written_premium",
                  "created_date", "updated_date", "is_deleted")


def _policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load(spark, tables_dir, "policy_history")


def daily_policy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct policy numbers per UTC creation day, in date order."""
    return relational.daily_counts(_policies(spark, tables_dir), "created_date", "policy_number")


def audit_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and task of the audit trail: events, retries, outcome, durations, span."""
    prepare(spark)
    return relational.audit_summary(load(spark, tables_dir, "audit_events"))


def condition_filter(spark: SparkSession, tables_dir: str, conditions=DEFAULT_CONDITIONS,
                     logical_operator: str = "AND") -> DataFrame:
    """Policies passing field conditions folded with one AND or OR."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", "policy_status", "broker_id",
                                             "gross_written_premium")
    return shaping.filter_conditions(df, list(conditions), logical_operator)


def exclusive_date_range(spark: SparkSession, tables_dir: str, date_field: str = "created_date",
                         start_date: str = "2026-01-01", end_date: str = "2026-03-31") -> DataFrame:
    """Policies with the date strictly between the bounds (date-only bounds widened)."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", date_field)
    return shaping.filter_date_range(df, date_field, start_date, end_date)


def row_routing(spark: SparkSession, tables_dir: str, branches=DEFAULT_BRANCHES, branch_mode: str = "all",
                default_branch: str = "standard") -> DataFrame:
    """Each policy row routed to named branches by ordered conditions."""
    df = _policies(spark, tables_dir)
    return shaping.route(df, list(branches), branch_mode, default_branch).select("policy_id", "policy_number", "branch")


def endorsement_counts(spark: SparkSession, tables_dir: str, where_clause: str | None = None) -> DataFrame:
    """Each distinct policy id with the number of its matching endorsements."""
    prepare(spark)
    return relational.child_counts(load(spark, tables_dir, "policy_history"),
                                   load(spark, tables_dir, "policy_endorsements"),
                                   "policy_id", "endorsement_id", where_clause)


def soft_delete_extract(spark: SparkSession, tables_dir: str,
                        fields: tuple[str, ...] = ("policy_id", "policy_number", "policy_status", "is_deleted"),
                        where_clause: str | None = None,
                        include_deleted: bool = False) -> DataFrame:
    """Chosen fields under a predicate, soft-deleted rows hidden unless asked."""
    return shaping.extract(_policies(spark, tables_dir), list(fields), where_clause, include_deleted)


def policy_incremental_extract(spark: SparkSession, tables_dir: str, since: str = "2026-06-01 00:00:00",
                               statuses: tuple[str, ...] | None = None,
                               bookmark_dir: str | None = None) -> DataFrame:
    """Rows updated since the bookmark in the chosen statuses, with the next bookmark,
    which is also stored (JSON) for the following run."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", "policy_status", "updated_date")
    out = shaping.incremental_extract(df, "updated_date", since, list(statuses) if statuses else None)
    out.select("next_bookmark").limit(1).write.mode("overwrite").json(bookmark_dir or run_dir(spark, "policy_bookmark"))
    return out


def export_formatting(spark: SparkSession, tables_dir: str, max_length: int = 4000) -> DataFrame:
    """Policy columns as CRM export text."""
    df = _policies(spark, tables_dir).select(*EXPORT_COLUMNS)
    return shaping.format_for_export(df, max_length)


def hashed_sample(spark: SparkSession, tables_dir: str, percentage: float = 10.0, max_records: int = 1000,
                  seed: int = 42) -> DataFrame:
    """A bounded, reproducible random sample of policy rows."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", "created_date", "policy_status",
                                             F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return shaping.sample(df, percentage, max_records, seed, row_id=("_file", "_row"))


def policy_extract_batches(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """The ordered extract numbered globally and cut into fixed-size batches."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", "created_date", "updated_date")
    order = [F.col("created_date").asc(), F.col("policy_number").asc_nulls_first(),
             F.col("policy_id").asc(), F.col("updated_date").asc_nulls_first()]
    return relational.ordered_batches(df, order, batch_size)


def crm_policy_upsert(spark: SparkSession, tables_dir: str, cut: str = "2026-07-01 00:00:00",
                      output_dir: str | None = None) -> DataFrame:
    """Upsert the changes since ``cut`` into the snapshot before it, keyed by policy
    number; the merged snapshot goes to a new location and is read back. Inserted and
    updated key counts are written beside it. Versions tied on policy number and
    update time that differ otherwise are a conflict: the largest tied row is kept and
    every conflicting row is written to ``conflicts`` for review."""
    cols = ["policy_number", "policy_id", "policy_status", "gross_written_premium", "updated_date"]
    df = _policies(spark, tables_dir)
    cut_ts = F.to_timestamp(F.lit(cut))
    found: list = []
    out = output_dir or run_dir(spark, "crm_policy_upsert")
    target = relational.latest_per_key(df.where(F.col("updated_date") < cut_ts), "policy_number", "updated_date",
                                       found, f"{out}/candidates/side=0")
    changes = relational.latest_per_key(df.where(F.col("updated_date") >= cut_ts), "policy_number", "updated_date",
                                        found, f"{out}/candidates/side=1")
    for i, tied in enumerate(found):
        tied.write.mode("overwrite").parquet(f"{out}/conflicts/side={i}")
    target.select(*cols).write.mode("overwrite").parquet(f"{out}/snapshot_0")
    snapshot = spark.read.parquet(f"{out}/snapshot_0")
    merged = relational.keyed_load(snapshot, changes.select(*cols), "policy_number", "upsert")
    merged.write.mode("overwrite").parquet(f"{out}/snapshot_1")
    known = snapshot.select("policy_number")
    counts = changes.select("policy_number").join(known.withColumn("_known", F.lit(1)), "policy_number", "left") \
        .agg(F.count_if(F.col("_known").isNull()).alias("inserted"), F.count_if(F.col("_known") == 1).alias("updated"))
    counts.write.mode("overwrite").json(f"{out}/report")
    return spark.read.parquet(f"{out}/snapshot_1")


def delimited_export(spark: SparkSession, tables_dir: str, delimiter: str = "\u0001",
                     output_dir: str | None = None) -> DataFrame:
    """Policy rows exported as headerless delimited text, read back line by line."""
    df = _policies(spark, tables_dir).select("policy_id", "policy_number", "company_name", "policy_status",
                                             "created_date")
    out = output_dir or run_dir(spark, "delimited_export")
    sinks.export_delimited(df, out, delimiter)
    return spark.read.text(out).select(F.col("value").alias("line"))


def compressed_export(spark: SparkSession, tables_dir: str, file_format: str = "json",
                      compression: str = "gzip", output_dir: str | None = None) -> DataFrame:
    """Audience contacts written in the chosen format and codec and read back."""
    prepare(spark)
    df = load(spark, tables_dir, "audience_contacts")
    out = output_dir or run_dir(spark, "compressed_export")
    source = df if file_format != "text" else df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    sinks.export(source, out, file_format, compression)
    if file_format == "text":
        back = spark.read.text(out)
        return back.select(F.from_json("value", df.schema).alias("r")).select("r.*")
    return sinks.read_export(spark, out, file_format, df.schema)


def staged_partition_write(spark: SparkSession, tables_dir: str, run_dt: str = "2026-10-29",
                           since: str = "2026-10-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Stage the run's policies (created since ``since``) under ``run_dt=<run_dt>``,
    archiving that partition's previous files first; earlier partitions stay."""
    df = _policies(spark, tables_dir).where(F.col("created_date") >= F.to_timestamp(F.lit(since))) \
        .select("policy_id", "policy_number", "created_date")
    out = output_dir or run_dir(spark, "staged_partition_write")
    sinks.stage(df, f"{out}/staged", run_dt, archive_path=f"{out}/archive")
    back = spark.read.parquet(f"{out}/staged")
    return back.select(F.col("run_dt").cast("date").alias("run_dt"), "policy_id", "policy_number", "created_date")


def reporting_extract_build(spark: SparkSession, tables_dir: str, mode: str = "overwrite",
                            output_dir: str | None = None) -> DataFrame:
    """The policy files combined into one typed extract; one row per column with its
    type and whether it holds a null."""
    prepare(spark)
    out = output_dir or run_dir(spark, "reporting_extract")
    return sinks.build_extract(spark, [table_path(tables_dir, "policy_history")], f"{out}/extract", mode)


def table_bulk_load(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                    load_mode: str = "append", output_dir: str | None = None) -> DataFrame:
    """Load the API response log into a catalog table and return the table after it. The
    number of loaded rows is written as a report."""
    prepare(spark)
    df = load(spark, tables_dir, "api_responses")
    name = table_name or f"api_responses_load_{run_dir(spark, 'x').rsplit('-', 1)[-1]}"
    loaded = sinks.bulk_load(df, name, load_mode)
    spark.range(1).select(F.lit(name).alias("table_name"), F.lit(load_mode).alias("load_mode"), F.lit(loaded).alias("loaded_rows")) \
        .write.mode("append").json(output_dir or run_dir(spark, "load_report"))
    return spark.table(name)


def table_lifecycle_ops(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Create, test, re-create under each ``if_exists`` policy, truncate and drop a table
    built from the policy types; returns one row per step with its outcome."""
    prepare(spark)
    source = load(spark, tables_dir, "policy_types")
    name = table_name or f"policy_types_copy_{run_dir(spark, 'x').rsplit('-', 1)[-1]}"
    log = []

    def step(operation: str, if_exists: str = "raise"):
        try:
            outcome = sinks.table_op(spark, operation, name, if_exists, source)
        except sinks.TableExistsError:
            outcome = "error: table exists" if operation == "create" else "error: table missing"
        rows = spark.table(name).count() if sinks.table_exists(spark, name) else None
        log.append((len(log) + 1, operation, if_exists, outcome, rows))

    step("create", "raise")
    step("exists")
    step("create", "raise")
    step("create", "ignore")
    step("create", "replace")
    step("truncate")
    step("drop")
    step("exists")
    return spark.createDataFrame(log, "step int, operation string, if_exists string, outcome string, row_count bigint")


def policy_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy id: stored rows, distinct versions (exact repeats counted once), first
    creation, last update and the sorted set of statuses it has been in. One hash
    aggregate with partial aggregation, so a policy with many versions stays cheap."""
    df = _policies(spark, tables_dir)
    version = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min("created_date").alias("first_created"),
        F.max("updated_date").alias("last_updated"),
        F.array_sort(F.collect_set("policy_status")).alias("statuses"))


def broker_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy rows per broker id (null and unknown ids included) with the broker's
    name, distinct policies, share of all rows and rank by rows (ties by id). Counts
    are aggregated before the small broker table is joined, so the broker behind a
    large share of rows never meets a skewed join."""
    policies = _policies(spark, tables_dir)
    per = policies.groupBy("broker_id").agg(F.count(F.lit(1)).alias("policy_rows"),
                                            F.count_distinct("policy_id").alias("distinct_policies"))
    total = policies.agg(F.count(F.lit(1)).alias("_total"))
    brokers = load(spark, tables_dir, "brokers").select("broker_id", "broker_name")
    out = with_row(relational.enrich(per, [(brokers, "broker_id")]), total)
    rank = F.row_number().over(Window.orderBy(F.col("policy_rows").desc(), F.col("broker_id").asc_nulls_last()))
    return out.select("broker_id", "broker_name", "policy_rows", "distinct_policies",
                      (F.col("policy_rows") / F.col("_total")).alias("share"), rank.cast("int").alias("rank"))


DEFAULT_SCRIPT = """
CREATE OR REPLACE TEMPORARY VIEW priced_policies AS
  SELECT * FROM policy_history WHERE gross_written_premium > 0;
-- premium per status for policies created since the run date; the ';' in 'a;b' is not a separator
SELECT policy_status, count(*) AS policies, sum(gross_written_premium) AS gross_premium,
       max('a;b') AS separator_check
FROM priced_policies WHERE created_date >= :since GROUP BY policy_status
"""


def sql_script_run(spark: SparkSession, tables_dir: str, script: str = DEFAULT_SCRIPT,
                   parameters: dict | None = None) -> DataFrame:
    """Run a parameterised script over the policy history; the last result is returned."""
    import datetime as dt
    _policies(spark, tables_dir).createOrReplaceTempView("policy_history")
    params = parameters or {"since": dt.datetime(2026, 1, 1)}
    return sinks.run_sql(spark, script, params)


DAILY_POLICY_COUNTS_SQL = """
SELECT CAST(created_date AS DATE) AS day, count(*) AS row_count, count(DISTINCT policy_number) AS distinct_policies
FROM policy_history GROUP BY 1 ORDER BY 1
"""

CONDITION_FILTER_SQL = """
SELECT policy_id, policy_number, policy_status, broker_id, gross_written_premium FROM policy_history
WHERE policy_status = 'ACTIVE' AND gross_written_premium > 50000
"""

EXCLUSIVE_DATE_RANGE_SQL = """
SELECT policy_id, policy_number, created_date FROM policy_history
WHERE created_date > TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_date < TIMESTAMPTZ '2026-03-31 23:59:59.999+00'
"""

ROW_ROUTING_SQL = """
SELECT policy_id, policy_number, 'renewal' AS branch FROM policy_history WHERE policy_status = 'PENDING_RENEWAL'
UNION ALL SELECT policy_id, policy_number, 'large' FROM policy_history WHERE gross_written_premium > 50000
UNION ALL SELECT policy_id, policy_number, 'standard' FROM policy_history
WHERE NOT coalesce(policy_status = 'PENDING_RENEWAL', false) AND NOT coalesce(gross_written_premium > 50000, false)
"""

ENDORSEMENT_COUNTS_SQL = """
SELECT p.policy_id, count(DISTINCT e.endorsement_id) AS endorsement_count
FROM (SELECT DISTINCT policy_id FROM policy_history) p
LEFT JOIN policy_endorsements e ON e.policy_id = p.policy_id
GROUP BY p.policy_id
"""

SOFT_DELETE_EXTRACT_SQL = """
SELECT policy_id, policy_number, policy_status, is_deleted FROM policy_history
WHERE NOT coalesce(is_deleted, false)
"""

POLICY_INCREMENTAL_EXTRACT_SQL = """
WITH k AS (SELECT policy_id, policy_number, policy_status, updated_date FROM policy_history
           WHERE updated_date >= TIMESTAMPTZ '2026-06-01 00:00:00+00')
SELECT k.*, (SELECT max(updated_date) FROM k) AS next_bookmark FROM k
"""

EXPORT_FORMATTING_SQL = """
SELECT policy_id::VARCHAR AS policy_id, coalesce(policy_number, '')[1:4000] AS policy_number,
       coalesce(company_name, '')[1:4000] AS company_name, coalesce(policy_status, '')[1:4000] AS policy_status,
       coalesce(printf('%.2f', gross_written_premium), '') AS gross_written_premium,
       coalesce(strftime(created_date, '%m/%d/%Y %I:%M:%S %p'), '') AS created_date,
       coalesce(strftime(updated_date, '%m/%d/%Y %I:%M:%S %p'), '') AS updated_date,
       coalesce(is_deleted::VARCHAR, '') AS is_deleted
FROM policy_history
"""

POLICY_EXTRACT_BATCHES_SQL = """
SELECT policy_id, policy_number, created_date, updated_date,
       row_number() OVER (ORDER BY created_date, policy_number NULLS FIRST, policy_id, updated_date NULLS FIRST) AS row_number,
       ceil(row_number() OVER (ORDER BY created_date, policy_number NULLS FIRST, policy_id, updated_date NULLS FIRST) / 1000)::BIGINT AS batch_number
FROM policy_history
"""

CRM_POLICY_UPSERT_SQL = """
WITH t AS (SELECT DISTINCT policy_number, policy_id, policy_status, gross_written_premium, updated_date
           FROM policy_history WHERE updated_date < TIMESTAMPTZ '2026-07-01 00:00:00+00'
             AND policy_number IS NOT NULL AND updated_date IS NOT NULL
           QUALIFY updated_date = max(updated_date) OVER (PARTITION BY policy_number)),
c AS (SELECT DISTINCT policy_number, policy_id, policy_status, gross_written_premium, updated_date
      FROM policy_history WHERE updated_date >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND policy_number IS NOT NULL AND updated_date IS NOT NULL
      QUALIFY updated_date = max(updated_date) OVER (PARTITION BY policy_number))
SELECT * FROM c UNION ALL SELECT * FROM t WHERE policy_number NOT IN (SELECT policy_number FROM c)
"""

DELIMITED_EXPORT_SQL = """
SELECT concat_ws(chr(1), policy_id::VARCHAR, coalesce(policy_number, ''), coalesce(company_name, ''),
                 coalesce(policy_status, ''), coalesce(strftime(created_date, '%Y-%m-%d %H:%M:%S'), '')) AS line
FROM policy_history
"""

COMPRESSED_EXPORT_SQL = """
SELECT contact_id, snapshot_date, email, phone, first_name, last_name, country_code, postal_code
FROM audience_contacts
"""

TABLE_BULK_LOAD_SQL = """
SELECT request_id, endpoint, requested_at, status_code, body, error_text FROM api_responses
"""

POLICY_VERSION_SUMMARY_SQL = """
SELECT policy_id, count(*) AS versions, count(DISTINCT p) AS distinct_versions,
       min(created_date) AS first_created, max(updated_date) AS last_updated,
       coalesce(list_sort(list_distinct(list(policy_status) FILTER (WHERE policy_status IS NOT NULL))), []) AS statuses
FROM (SELECT p.*, p AS p FROM policy_history p) GROUP BY policy_id
"""

BROKER_CONCENTRATION_SQL = """
WITH per AS (SELECT broker_id, count(*) AS policy_rows, count(DISTINCT policy_id) AS distinct_policies
             FROM policy_history GROUP BY broker_id)
SELECT per.broker_id, b.broker_name, policy_rows, distinct_policies,
       policy_rows / (SELECT count(*) FROM policy_history) AS share,
       row_number() OVER (ORDER BY policy_rows DESC, per.broker_id ASC NULLS LAST)::INT AS rank
FROM per LEFT JOIN brokers b ON per.broker_id = b.broker_id
"""

AUDIT_RUN_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT event_type, "timestamp", dag_id, run_id, task_id, task_group_id, level, message,
                           error_message, duration_seconds, details, custom_data::VARCHAR AS custom_data
           FROM audit_events),
t AS (SELECT *, (task_id IS NULL AND event_type IN ('JOB_SUCCESS', 'JOB_FAILURE'))
                OR (task_id IS NOT NULL AND event_type IN ('TASK_SUCCESS', 'TASK_FAILURE')) AS terminal,
             CASE WHEN ends_with(event_type, 'FAILURE') THEN 1 ELSE 0 END AS failure
      FROM e)
SELECT dag_id, run_id, task_id, count(*) AS events, count_if(event_type = 'TASK_RETRY') AS retries,
       coalesce(arg_max(CASE WHEN failure = 1 THEN 'FAILURE' ELSE 'SUCCESS' END, ("timestamp", failure))
                FILTER (WHERE terminal), 'INCOMPLETE') AS outcome,
       CASE WHEN task_id IS NULL THEN max(duration_seconds) FILTER (WHERE event_type = 'JOB_END')
            ELSE sum(duration_seconds) FILTER (WHERE event_type IN ('TASK_SUCCESS', 'TASK_FAILURE', 'TASK_RETRY'))
       END AS total_duration,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM t GROUP BY dag_id, run_id, task_id
"""

STAGED_PARTITION_WRITE_SQL = """
SELECT DATE '2026-10-29' AS run_dt, policy_id, policy_number, created_date FROM policy_history
WHERE created_date >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
"""

REPORTING_EXTRACT_BUILD_SQL = """
SELECT * FROM (VALUES
  ('policy_id', 'bigint', (SELECT count_if(policy_id IS NULL) > 0 FROM policy_history)),
  ('policy_number', 'string', (SELECT count_if(policy_number IS NULL) > 0 FROM policy_history)),
  ('company_name', 'string', (SELECT count_if(company_name IS NULL) > 0 FROM policy_history)),
  ('policy_type_id', 'bigint', (SELECT count_if(policy_type_id IS NULL) > 0 FROM policy_history)),
  ('broker_id', 'bigint', (SELECT count_if(broker_id IS NULL) > 0 FROM policy_history)),
  ('underwriter_id', 'bigint', (SELECT count_if(underwriter_id IS NULL) > 0 FROM policy_history)),
  ('product_id', 'bigint', (SELECT count_if(product_id IS NULL) > 0 FROM policy_history)),
  ('coverage_territory', 'string', (SELECT count_if(coverage_territory IS NULL) > 0 FROM policy_history)),
  ('coverage_limits', 'string', (SELECT count_if(coverage_limits IS NULL) > 0 FROM policy_history)),
  ('policy_status', 'string', (SELECT count_if(policy_status IS NULL) > 0 FROM policy_history)),
  ('policy_start_date', 'date', (SELECT count_if(policy_start_date IS NULL) > 0 FROM policy_history)),
  ('policy_end_date', 'date', (SELECT count_if(policy_end_date IS NULL) > 0 FROM policy_history)),
  ('gross_written_premium', 'string', (SELECT count_if(gross_written_premium IS NULL) > 0 FROM policy_history)),
  ('net_written_premium', 'string', (SELECT count_if(net_written_premium IS NULL) > 0 FROM policy_history)),
  ('deductible_amount', 'string', (SELECT count_if(deductible_amount IS NULL) > 0 FROM policy_history)),
  ('retention_amount', 'string', (SELECT count_if(retention_amount IS NULL) > 0 FROM policy_history)),
  ('created_date', 'timestamp', (SELECT count_if(created_date IS NULL) > 0 FROM policy_history)),
  ('updated_date', 'timestamp', (SELECT count_if(updated_date IS NULL) > 0 FROM policy_history)),
  ('is_deleted', 'boolean', (SELECT count_if(is_deleted IS NULL) > 0 FROM policy_history))
) AS c(column_name, data_type, nullable)
"""

SQL_SCRIPT_RUN_SQL = """
SELECT policy_status, count(*) AS policies, sum(gross_written_premium) AS gross_premium, 'a;b' AS separator_check
FROM policy_history WHERE gross_written_premium > 0 AND created_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY policy_status
"""

TABLE_LIFECYCLE_OPS_SQL = """
WITH n AS (SELECT count(*) AS rows FROM policy_types)
SELECT step, operation, if_exists, outcome, row_count FROM (VALUES
  (1, 'create', 'raise', 'created', (SELECT rows FROM n)),
  (2, 'exists', 'raise', 'exists', (SELECT rows FROM n)),
  (3, 'create', 'raise', 'error: table exists', (SELECT rows FROM n)),
  (4, 'create', 'ignore', 'kept', (SELECT rows FROM n)),
  (5, 'create', 'replace', 'replaced', (SELECT rows FROM n)),
  (6, 'truncate', 'raise', 'truncated', 0),
  (7, 'drop', 'raise', 'dropped', NULL),
  (8, 'exists', 'raise', 'absent', NULL)
) AS t(step, operation, if_exists, outcome, row_count)
"""

# Latest version per policy number on each side of the cut; ties on the update time keep
# the largest row, compared column by column in table order with nulls lowest.
_LATEST_ORDER = "updated_date DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in (
    "policy_id", "company_name", "policy_type_id", "broker_id", "underwriter_id", "product_id", "coverage_territory",
    "coverage_limits", "policy_status", "policy_start_date", "policy_end_date", "gross_written_premium",
    "net_written_premium", "deductible_amount", "retention_amount", "created_date", "updated_date", "is_deleted"))

CRM_POLICY_UPSERT_SQL = f"""
WITH v AS (SELECT * FROM policy_history WHERE policy_number IS NOT NULL AND updated_date IS NOT NULL),
t AS (SELECT * FROM v WHERE updated_date < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY {_LATEST_ORDER}) = 1),
c AS (SELECT * FROM v WHERE updated_date >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY {_LATEST_ORDER}) = 1)
SELECT policy_number, policy_id, policy_status, gross_written_premium, updated_date FROM c
UNION ALL
SELECT policy_number, policy_id, policy_status, gross_written_premium, updated_date FROM t
WHERE policy_number NOT IN (SELECT policy_number FROM c)
"""
