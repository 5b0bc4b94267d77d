"""Jobs over all audience snapshots: households, and who was on the advertising list when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions import privacy
from lakeward.operators.graph import connected_components
from lakeward.session import prepare, run_dir
from lakeward.sources.tables import load
from lakeward.sources.versions import Versions


def grouped_by_shared_values(spark: SparkSession, values: DataFrame) -> DataFrame:
    """``member``, ``group`` and ``members`` for each member of ``values`` (member, value): members are
    in one group if shared values connect them, and the group is named by its smallest member.

    Members are linked with the smallest one that has the same value, never with each other, so a
    value of very many members costs one link for each."""
    shared = values.where("value is not null").distinct()
    least = shared.groupBy("value").agg(F.min("member").alias("least"))
    links = shared.join(least, "value").where("member <> least").select(F.col("member").alias("a"), F.col("least").alias("b")).distinct()
    found = connected_components(spark, links)
    groups = found.groupBy("root").agg(F.min("node").alias("group"), F.count(F.lit(1)).alias("members"))
    linked = found.join(groups, "root").select(F.col("node").alias("member"), "group", "members")
    return values.select("member").distinct().join(linked, "member", "left").select(
        "member", F.coalesce("group", "member").alias("group"), F.coalesce("members", F.lit(1)).cast("long").alias("members"))


def usable_email(email: str = "email"):
    """Digest of an address; null if it is null or blank."""
    return F.when(privacy.normalized_text(email) != "", privacy.hash_email(email))


def audience_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of all snapshots in households: linked by an e-mail address, or by phone and last name."""
    prepare(spark)
    phone = F.when(privacy.phone_digits("phone") != "", F.concat(privacy.hash_phone("phone"), F.lit("/"), privacy.hash_name("last_name")))
    values = load(spark, tables_dir, "audience_contacts").select(
        F.col("contact_id").alias("member"), F.explode(F.array(usable_email(), phone)).alias("value"))
    return grouped_by_shared_values(spark, values).select(
        F.col("member").alias("contact_id"), F.col("group").alias("household_id"), "members")


LIST = "hashed_email string, last struct<number: int, on_list: boolean>"


def audience_list(spark: SparkSession, folder: str) -> Versions:
    """The advertising list between snapshots: the last change of every address, and all changes for upload."""
    latest = lambda rows: rows.groupBy("hashed_email").agg(F.max("last").alias("last"))
    return Versions(spark, folder, {"list": latest, "changes": None})


def take_snapshot(stored: Versions, contacts: DataFrame, number: int, snapshot_date: str) -> None:
    """Bring the stored list to the addresses of one snapshot; additions and removals are written as
    digests, for upload. A snapshot that was taken before changes nothing."""
    if number <= stored.version:
        return
    now = contacts.select(usable_email().alias("hashed_email")).where("hashed_email is not null").distinct().withColumn("now", F.lit(True))
    before = stored.read("list", LIST).where("last.on_list").select("hashed_email", F.lit(True).alias("before"))
    changed = now.join(before, "hashed_email", "full").where("now is null or before is null")
    changes = changed.select("hashed_email", F.lit(number).alias("number"), F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                             F.col("now").isNotNull().alias("added"))
    stored.commit(number, {"changes": changes, "list": changes.select(
        "hashed_email", F.struct("number", F.col("added").alias("on_list")).alias("last"))})


def audience_membership_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every unbroken stay of an address on the advertising list."""
    prepare(spark)
    contacts = load(spark, tables_dir, "audience_contacts")
    stored = audience_list(spark, output_dir or run_dir(spark, "audience_list"))
    dates = [r[0] for r in contacts.select(F.col("snapshot_date").cast("string")).distinct().orderBy("snapshot_date").collect()]
    for number, date in enumerate(dates):
        take_snapshot(stored, contacts.where(F.col("snapshot_date") == F.lit(date).cast("date")), number, date)
    changes = stored.read("changes", "hashed_email string, number int, snapshot_date date, added boolean")
    following = Window.partitionBy("hashed_email").orderBy("number")
    stays = changes.select("hashed_email", "added", F.col("snapshot_date").alias("from"), "number",
                           F.lead("snapshot_date").over(following).alias("removed"), F.lead("number").over(following).alias("until"))
    return stays.where("added").select("hashed_email", F.col("from").alias("added"), "removed",
                                       (F.coalesce("until", F.lit(len(dates))) - F.col("number")).cast("long").alias("snapshots"))
