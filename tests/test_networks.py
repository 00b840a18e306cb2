"""Compare graph results with pure-Python reference implementations using breadth-first search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from unittest.mock import create_autospec

import pytest

from lastro.operators.graphs import connected_components, nearest_sources
from lastro.queries import risk
from lastro.runtime.scratch import IterationCheckpointer
from tests.support import connect_duckdb, fetch_rows, table, values

EDGE_SCHEMA = "node string, neighbour string"


def search(edges, sources) -> dict:
    """Map each reachable node to (distance, nearest source), breaking ties by smallest source."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {source: (0, source) for source in sorted(sources)}
    for node in (queue := list(visited)):
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


def has_serial_number(row, column) -> bool:
    return bool(re.fullmatch("[1-9][0-9]*", row[column] or ""))


@pytest.fixture(scope="module")
def links():
    """Return the edges of a long shuffled chain, a star, two cycles and a random graph."""
    rng = random.Random(5)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    random_edges = {
        tuple(sorted(f"t{n}" for n in rng.sample(range(60), 2))) for _ in range(70)
    }
    cycle_edges = [
        (f"{prefix}{n}", f"{prefix}{(n + 1) % 8}") for prefix in "qr" for n in range(8)
    ]
    return [
        *zip(chain, chain[1:]),
        *(("hub", f"h{n}") for n in range(200)),
        *cycle_edges,
        *random_edges,
    ]


def test_connected_components(spark, links):
    expected = {}
    for node in sorted({node for edge in links for node in edge}):
        if node not in expected:
            expected |= dict.fromkeys(search(links, [node]), node)
    actual = connected_components(
        table(spark, EDGE_SCHEMA, *links, ("alone", "alone"), links[0][::-1])
    )
    assert values(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_nearest_sources(spark, links):
    sources = ["c1", "c2", "h7", "h3", "r0", "t1", "t2", "alone"]
    actual = nearest_sources(
        table(spark, EDGE_SCHEMA, *links), table(spark, "node string", *zip(sources))
    )
    assert values(actual) == sorted(
        (node, *nearest) for node, nearest in search(links, sources).items()
    )


def test_chain_of_parallel_paths_converges_in_few_iterations(spark, monkeypatch):
    edges = [
        (f"a{n + end}", f"d{n}{branch}")
        for n in range(100)
        for branch in "xy"
        for end in (0, 1)
    ]
    advance_spy = create_autospec(
        IterationCheckpointer.advance, side_effect=IterationCheckpointer.advance
    )
    monkeypatch.setattr(IterationCheckpointer, "advance", advance_spy)
    actual = nearest_sources(
        table(spark, EDGE_SCHEMA, *edges), table(spark, "node string", ["a0"])
    )
    assert values(actual) == sorted(
        (node, *nearest) for node, nearest in search(edges, ["a0"]).items()
    )
    assert advance_spy.call_count <= 12


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "empty_dir"])
def test_identity_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    client_ids = set()
    edges = []
    for row in fetch_rows(connect_duckdb(data_dir), "FROM clientes_ext"):
        if has_serial_number(row, "cliente_id"):
            cpf, phone = (
                re.sub("[^0-9]", "", row[name] or "") for name in ("cpf", "telefone")
            )
            email = (row["email"] or "").strip(" ").encode().lower()
            match_keys = {
                (0, cpf): len(cpf) == 11,
                (1, phone): len(phone) >= 10,
                (2, email): b"@" in email,
            }
            edges += [
                (row["cliente_id"], key)
                for key, is_valid in match_keys.items()
                if is_valid
            ]
            client_ids.add(row["cliente_id"])
    expected = {}
    for client in sorted(client_ids):
        if client not in expected:
            cluster = client_ids & search(edges, [client]).keys()
            expected |= dict.fromkeys(cluster, (client, len(cluster)))
    actual = risk.client_identity_clusters(spark, data_dir)
    assert values(actual) == sorted(
        (client, *cluster) for client, cluster in expected.items()
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "empty_dir"])
def test_device_exposure(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    decisions = fetch_rows(
        connection, "FROM eventos_risco_ext WHERE trim(transacao_id, ' ') <> ''"
    )
    blocked_ids = {
        row["transacao_id"] for row in decisions if row["decisao"] == "BLOQUEAR"
    }
    rows = [
        row
        for row in fetch_rows(connection, "FROM transacoes_ext")
        if has_serial_number(row, "conta_id")
    ]
    device_edges = [
        (row["conta_id"], (row["device_id"],))
        for row in rows
        if (row["device_id"] or "").strip(" ")
    ]
    nearest = search(
        device_edges,
        {row["conta_id"] for row in rows if row["transacao_id"] in blocked_ids},
    )
    assert values(risk.device_exposure_hops(spark, data_dir)) == sorted(
        (node, distance // 2, source)
        for node, (distance, source) in nearest.items()
        if isinstance(node, str)
    )
