"""Process ancestry and module profiles on the stored tables against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import model
import pytest

from eventweave.jobs import investigation, telemetry
from eventweave.operators import forest
from eventweave.operators.forest import forest_facts


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_forest_of_long_chains_and_bushes(spark):
    draw = random.Random(2)
    parent = {n: n - 1 if n % 70 else None for n in range(200)}
    parent |= {n: draw.choice([None, *range(200, n)]) for n in range(200, 300)}
    depth, root, below = {}, {}, Counter()
    for node, up in parent.items():
        depth[node], root[node] = (depth[up] + 1, root[up]) if up is not None else (0, node)
        while up is not None:
            below[up] += 1
            up = parent[up]
    found = forest_facts(spark.createDataFrame(list(parent.items()), "node INT, parent INT")).collect()
    assert {tuple(row) for row in found} == {(n, parent[n], root[n], depth[n], below[n]) for n in parent}
    assert len(found) == 300


def test_process_ancestry(spark, folder):
    starts = {}
    for row in sorted(model.decode_log(model.read_log(folder, "ingress_topic"), model.PROCSTART), key=lambda r: r["_order"]):
        if row["computer_name"] is not None and row["process_guid"] is not None:
            starts.setdefault((row["computer_name"], row["process_guid"]), row)
    parent, latest, seen = {}, {}, set()
    for (host, guid), row in starts.items():
        named = (host, row["parent_process_guid"])
        parent[host, guid] = named if named in seen else latest.get((host, row["parent_path"])) if row["parent_path"] is not None else None
        seen.add((host, guid))
        latest[host, row["path"]] = (host, guid)
    depth, root, below = {}, {}, Counter()
    for node, up in parent.items():
        depth[node], root[node] = (depth[up] + 1, root[up]) if up else (0, node)
        while up:
            below[up] += 1
            up = parent[up]
    want = {(*node, up and up[1], root[node][1], depth[node], below[node]) for node, up in parent.items()}
    found = investigation.process_ancestry(spark, folder).collect()
    assert len(found) == len(want) and {tuple(row) for row in found} == want
    assert sum(depth.values()) == sum(below.values()) > 0


def test_program_module_profile(spark, folder):
    pairs, programs = defaultdict(set), defaultdict(set)
    for row in telemetry.modload_enriched(spark, folder).collect():
        if None not in (row["proc_path"], row["mod_path"], row["e_process_guid"]):
            process = (row["p_computer_name"], row["e_process_guid"])
            pairs[row["proc_path"].lower(), row["mod_path"].lower()].add((process, row["mod_md5"] and row["mod_md5"].lower()))
            programs[row["proc_path"].lower()].add(process)
    want = set()
    for (program, module), rows in pairs.items():
        processes = {process for process, _ in rows}
        want.add((program, module, len(processes), len(programs[program]), len(processes) / len(programs[program]), len({host for host, _ in processes}), len({md5 for _, md5 in rows if md5})))
    found = investigation.program_module_profile(spark, folder).collect()
    assert len(found) == len(want) and {tuple(row) for row in found} == want


def test_forest_is_never_broadcast(spark, monkeypatch):
    plans, kept = [], forest._kept

    def keep(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return kept(rows)

    monkeypatch.setattr(forest, "_kept", keep)
    nodes = spark.range(20).selectExpr("id as node", "if(id > 0, id - 1, null) as parent")
    found = {row.node: (row.root, row.depth, row.descendants) for row in forest.forest_facts(nodes).collect()}
    assert found == {node: (0, node, 19 - node) for node in range(20)}
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
