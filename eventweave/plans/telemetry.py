"""Endpoint telemetry: process starts, module loads and host facts.

The flow decodes three JSON logs, attaches to each process start the host
facts that were current at its record time, and pairs each enriched start
with the module loads of the same process within two hours. Every function
takes and returns DataFrames; the same plans serve batch jobs and, where noted,
streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.operators.joins import interval_join, lookup_join, time_span
from eventweave.operators.project import require
from eventweave.operators.tables import latest_by_key
from eventweave.schemas import MODULELOAD, OSINFO, PROCSTART, RECORD_ORDER, ROWTIME
from eventweave.sources.decode import decode

HOST = "computer_name"
# The pairing bound between a process start and its module loads.
PAIR_WITHIN_SECONDS = 2 * 3600

# Columns of an enriched process start, in output order.
PROCSTART_ENRICHED_COLUMNS = [
    "command_line", "p_computer_name", "proc_md5", "proc_path", "pid", "process_guid",
    "ts_procstart", "username", "parent_path", "ip_address", "caption", "version",
]
# Columns of an enriched module load, in output order.
MODLOAD_ENRICHED_COLUMNS = [
    "command_line", "p_computer_name", "proc_md5", "proc_path", "e_pid", "e_process_guid",
    "ts_procstart", "username", "parent_path", "ip_address", "caption", "version",
    "mod_md5", "mod_path",
]
# Columns of the wide enriched module-load record.
MODLOAD_WIDE_COLUMNS = [
    "computer_name", "mod_md5", "mod_path", "ts_modload", "command_line", "proc_md5",
    "ts_procstart_parent", "parent_md5", "parent_path", "parent_process_guid", "proc_path",
    "proc_pid", "process_guid", "ts_procstart", "username", "ip_address", "agent_id", "caption",
]


def procstarts(ingress: DataFrame, payload_time: str | None = None) -> DataFrame:
    """Process starts of the shared ingress log: procstart records with a host."""
    return require(decode(ingress, PROCSTART, payload_time=payload_time), [HOST])


def module_loads(modload: DataFrame) -> DataFrame:
    """Module loads with a host."""
    return require(decode(modload, MODULELOAD), [HOST])


def host_versions(osinfo: DataFrame) -> DataFrame:
    """Every decoded host-fact record with a host; tombstones give no row."""
    return require(decode(osinfo, OSINFO), [HOST])


def host_table_columns() -> list[str]:
    """Columns of the host table: the 21 osinfo columns and ``_rowtime``."""
    return [f.name for f in OSINFO.fields] + ["_rowtime"]


def host_table(osinfo: DataFrame) -> DataFrame:
    """The latest host facts per host: 21 osinfo columns plus ``_rowtime``."""
    versions = host_versions(osinfo)
    table = latest_by_key(versions, [HOST], columns=[f.name for f in OSINFO.fields] + ["_rowtime"])
    return table.select(*[f.name for f in OSINFO.fields], "_rowtime")


def _enrich(events: DataFrame, span: Column, versions: DataFrame, facts: list[str]) -> DataFrame:
    """Attaches ``facts`` of the host version current at each event's record time, all events lying within ``span``."""
    v = versions.select(HOST, *RECORD_ORDER, *facts)
    return lookup_join(events, v, [HOST], span=span)


def enriched_starts(
    ingress: DataFrame,
    osinfo: DataFrame,
    facts=("ip_address", "caption", "version", "agent_id"),
    payload_time: str | None = None,
) -> DataFrame:
    """Process starts with host facts as of their record time, record columns kept."""
    starts = procstarts(ingress, payload_time).drop("_rowkey")
    span = time_span(starts, ROWTIME) if payload_time else time_span(ingress)
    return _enrich(starts, span, host_versions(osinfo), list(facts))


def procstart_enriched(ingress: DataFrame, osinfo: DataFrame) -> DataFrame:
    """Twelve-column enriched process starts."""
    e = enriched_starts(ingress, osinfo, ("ip_address", "caption", "version"))
    return procstart_columns(e)


def procstart_columns(e: DataFrame) -> DataFrame:
    """The twelve enriched process-start columns from an enriched start."""
    return e.select(
        "command_line",
        F.col(HOST).alias("p_computer_name"),
        F.col("md5").alias("proc_md5"),
        F.col("path").alias("proc_path"),
        "pid",
        "process_guid",
        F.col("timestamp").alias("ts_procstart"),
        "username",
        "parent_path",
        "ip_address",
        "caption",
        "version",
    )


def _pairs(starts: DataFrame, loads: DataFrame, same_process: bool) -> DataFrame:
    """Pairs starts and loads of one host (and process) within the bound.

    Start columns are prefixed ``p_``, load columns ``m_``.
    """
    p = starts.select(*[F.col(c).alias(f"p_{c}") for c in starts.columns])
    m = loads.select(*[F.col(c).alias(f"m_{c}") for c in loads.columns])
    keys = [(f"p_{HOST}", f"m_{HOST}")]
    if same_process:
        keys.append(("p_process_guid", "m_process_guid"))
    return interval_join(
        p, m, keys,
        left_time="p__rowtime", right_time="m__rowtime",
        within_seconds=PAIR_WITHIN_SECONDS, pair_time="pair_time",
    )


def modload_pairs(
    ingress: DataFrame,
    modload: DataFrame,
    osinfo: DataFrame,
    facts=("ip_address", "caption", "version"),
    payload_time: str | None = None,
) -> DataFrame:
    """Every (enriched start, module load) pair of one process within two hours.

    All record columns of both sides stay, prefixed ``p_`` and ``m_``, so
    sinks can order pairs by either side's record position. ``payload_time``
    names the field that gives process starts their record time, if not the log.
    """
    starts = enriched_starts(ingress, osinfo, facts, payload_time)
    loads = module_loads(modload).select(HOST, "process_guid", "md5", "path", "timestamp", *RECORD_ORDER)
    return _pairs(starts, loads, same_process=True)


def modload_enriched_from_pairs(pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 14 enriched module-load columns from :func:`modload_pairs`."""
    return pairs.select(
        F.col("p_command_line").alias("command_line"),
        F.col("p_computer_name"),
        F.col("p_md5").alias("proc_md5"),
        F.col("p_path").alias("proc_path"),
        F.col("p_pid").alias("e_pid"),
        F.col("p_process_guid").alias("e_process_guid"),
        F.col("p_timestamp").alias("ts_procstart"),
        F.col("p_username").alias("username"),
        F.col("p_parent_path").alias("parent_path"),
        F.col("p_ip_address").alias("ip_address"),
        F.col("p_caption").alias("caption"),
        F.col("p_version").alias("version"),
        F.col("m_md5").alias("mod_md5"),
        F.col("m_path").alias("mod_path"),
        *(keep or []),
    )


def modload_enriched(ingress: DataFrame, modload: DataFrame, osinfo: DataFrame) -> DataFrame:
    """Module loads paired with their enriched process start: 14 columns."""
    return modload_enriched_from_pairs(modload_pairs(ingress, modload, osinfo))


def modload_enriched_wide(ingress: DataFrame, modload: DataFrame, osinfo: DataFrame) -> DataFrame:
    """The 18-column record: load time, parent facts and agent id added."""
    return wide_from_pairs(modload_pairs(ingress, modload, osinfo, ("ip_address", "caption", "agent_id")))


def wide_from_pairs(pairs: DataFrame) -> DataFrame:
    """The 18 wide columns from start/load pairs carrying ip, caption and agent id."""
    return pairs.select(
        F.col("p_computer_name").alias("computer_name"),
        F.col("m_md5").alias("mod_md5"),
        F.col("m_path").alias("mod_path"),
        F.col("m_timestamp").alias("ts_modload"),
        F.col("p_command_line").alias("command_line"),
        F.col("p_md5").alias("proc_md5"),
        F.col("p_parent_create_time").alias("ts_procstart_parent"),
        F.col("p_parent_md5").alias("parent_md5"),
        F.col("p_parent_path").alias("parent_path"),
        F.col("p_parent_process_guid").alias("parent_process_guid"),
        F.col("p_path").alias("proc_path"),
        F.col("p_pid").alias("proc_pid"),
        F.col("p_process_guid").alias("process_guid"),
        F.col("p_timestamp").alias("ts_procstart"),
        F.col("p_username").alias("username"),
        F.col("p_ip_address").alias("ip_address"),
        F.col("p_agent_id").alias("agent_id"),
        F.col("p_caption").alias("caption"),
    )


def host_pairs(ingress: DataFrame, modload: DataFrame, osinfo: DataFrame) -> DataFrame:
    """Enriched starts and module loads of one host within two hours, any process."""
    starts = enriched_starts(ingress, osinfo, ("ip_address",))
    loads = module_loads(modload).select(HOST, "process_guid", "md5", "timestamp", *RECORD_ORDER)
    return host_pairs_from_pairs(_pairs(starts, loads, same_process=False))


def host_pairs_from_pairs(pairs: DataFrame) -> DataFrame:
    """The host-level pair columns from start/load pairs."""
    return pairs.select(
        F.col("p_computer_name"),
        F.col("p_process_guid").alias("e_process_guid"),
        F.col("m_process_guid").alias("m_process_guid"),
        F.col("p_timestamp").alias("ts_procstart"),
        F.col("m_timestamp").alias("ts_modload"),
        F.col("m_md5").alias("mod_md5"),
        "pair_time",
    )


def same_process_pairs(host_level: DataFrame) -> DataFrame:
    """Host-level pairs whose two process guids are equal; NULL never matches."""
    kept = host_level.where(F.col("e_process_guid") == F.col("m_process_guid"))
    return kept.drop("m_process_guid")


def loads_with_host_facts(modload: DataFrame, osinfo: DataFrame) -> DataFrame:
    """Module loads with the host facts current at their record time."""
    loads = module_loads(modload).select(HOST, "process_guid", "md5", "timestamp", *RECORD_ORDER)
    e = _enrich(loads, time_span(modload), host_versions(osinfo), ["ip_address", "agent_id", "caption", "version"])
    return e.select(
        HOST, "process_guid", "md5", F.col("timestamp").alias("ts_modload"),
        "ip_address", "agent_id", "caption", "version",
    )


def snapshot_enriched(ingress: DataFrame, osinfo: DataFrame) -> DataFrame:
    """Process starts with host facts as they are now, whenever they arrived.

    The host table has one row per host, so the join is many-to-one; a busy
    host's starts are split over tasks by adaptive skew handling.
    """
    table = host_table(osinfo).select(HOST, "ip_address", "caption", "version")
    starts = procstarts(ingress).drop("ip_address", "caption", "version")
    return procstart_columns(starts.join(table, on=HOST, how="inner"))
