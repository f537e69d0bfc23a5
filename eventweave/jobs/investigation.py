"""What an investigator asks first: where a process came from, and which modules are foreign to a program."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.jobs.inputs import INGRESS, MODLOAD, OSINFO, log
from eventweave.operators.forest import forest_facts
from eventweave.plans import telemetry as T
from eventweave.schemas import RECORD_ORDER
from eventweave.session import new_folder


def _latest_earlier(starts: DataFrame) -> DataFrame:
    """Per start without a logged parent: ``node`` and the latest earlier start on its host whose path is its ``parent_path``.

    Starts and those that look for one are ordered within a day of a host and
    path. What the days before leave over comes from one row per day, so a path
    that a busy host starts all the time is ordered by several tasks.
    """
    day = F.to_date("order._rowtime").alias("day")
    offered = starts.where(F.col("path").isNotNull()).select(T.HOST, F.col("path").alias("at"), day, "order", F.col("node").alias("offer"), F.lit(None).cast(starts.schema["node"].dataType).alias("seeker"))
    sought = starts.where(F.col("parent_path").isNotNull() & F.col("logged").isNull()).select(T.HOST, F.col("parent_path").alias("at"), day, "order", F.lit(None).cast(starts.schema["node"].dataType).alias("offer"), F.col("node").alias("seeker"))
    rows = offered.unionByName(sought)
    key = [T.HOST, "at"]
    # A start that seeks its own path is not earlier than itself: seekers come before offers of the same order.
    in_day = Window.partitionBy(*key, "day").orderBy("order", F.col("seeker").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = rows.groupBy(*key, "day").agg(F.max_by("offer", F.when(F.col("offer").isNotNull(), F.col("order"))).alias("last"))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("today", F.last("offer", ignorenulls=True).over(in_day)).where(F.col("seeker").isNotNull())
    return found.join(days.select(*key, "day", before.alias("earlier")), [*key, "day"]).select(F.col("seeker").alias("node"), F.coalesce("today", "earlier").alias("stand_in"))


def process_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every process start with its parent, the top of its chain, its depth and the number of starts below it.

    Starts are one per host and process guid, the first in record order. A
    parent is an earlier start on the same host with the guid that the start
    names, or where the logs lack it, the latest earlier one whose path is the
    start's ``parent_path``.
    """
    order = F.struct(*RECORD_ORDER)
    starts = (
        T.procstarts(log(spark, folder, INGRESS)).where(F.col("process_guid").isNotNull())
        .groupBy(T.HOST, "process_guid")
        .agg(F.min(order).alias("order"), F.min_by(F.struct("path", "parent_path", "parent_process_guid"), order).alias("row"))
        .select(T.HOST, "order", "row.*", F.struct(T.HOST, "process_guid").alias("node"))
    )
    parents = starts.select(F.col("node").alias("logged"), F.col("order").alias("parent_order"))
    named = F.struct(F.col(T.HOST), F.col("parent_process_guid").alias("process_guid"))
    linked = starts.join(parents, (named == F.col("logged")) & (F.col("parent_order") < F.col("order")), "left").drop("parent_order")
    path = new_folder(spark, "starts")
    linked.write.parquet(path)
    linked = spark.read.schema(linked.schema).parquet(path)
    links = linked.join(_latest_earlier(linked), "node", "left").select("node", F.coalesce("logged", "stand_in").alias("parent"))
    return forest_facts(links).select(
        F.col(f"node.{T.HOST}").alias(T.HOST), F.col("node.process_guid").alias("process_guid"),
        F.col("parent.process_guid").alias("parent_guid"), F.col("root.process_guid").alias("root_guid"), "depth", "descendants",
    )


def program_module_profile(spark: SparkSession, folder: str) -> DataFrame:
    """In how many of a program's processes each module was loaded, on how many hosts and from how many different files.

    Counts are exact. Loads are reduced per process, then per host, then per
    program and module, so no program gathers in one task.
    """
    loads = T.modload_enriched(log(spark, folder, INGRESS), log(spark, folder, MODLOAD), log(spark, folder, OSINFO))
    loads = loads.where("proc_path is not null and mod_path is not null and e_process_guid is not null").select(
        F.lower("proc_path").alias("proc_path"), F.lower("mod_path").alias("mod_path"), F.col("p_computer_name").alias("host"), F.col("e_process_guid").alias("guid"), F.lower("mod_md5").alias("md5")
    )
    path = new_folder(spark, "program-loads")
    loads.distinct().write.parquet(path)
    loads = spark.read.schema(loads.schema).parquet(path)
    pair = ["proc_path", "mod_path"]

    def processes(*key: str) -> DataFrame:
        """Distinct processes and hosts per key."""
        by_host = loads.select(*key, "host", "guid").distinct().groupBy(*key, "host").agg(F.count("*").alias("processes"))
        return by_host.groupBy(*key).agg(F.sum("processes").alias("processes"), F.count("*").alias("hosts"))

    files = loads.select(*pair, "md5").distinct().groupBy(*pair).agg(F.count("md5").alias("files"))
    programs = processes("proc_path").select("proc_path", F.col("processes").alias("program_processes"))
    return processes(*pair).join(files, pair).join(programs, "proc_path").select(
        *pair, "processes", "program_processes", (F.col("processes") / F.col("program_processes")).alias("share"), "hosts", "files"
    )
