"""Decoding of recorded lookup responses into name dictionaries, and the seeds they are kept in."""

import json
import os
from urllib.error import URLError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankmart.operators import resolve
from rankmart.plans import refresh
from rankmart.sources import services
from rankmart.sources.seeds import read_seed, write_seed


def _responses(spark, rows):
    from rankmart.sources.tables import RESPONSES_SCHEMA
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    full = [
        (i, r.get("run", 1), r["batch"], r.get("attempt", 1), r["ids"], r["status"], r["body"], t0 + dt.timedelta(minutes=r.get("t", i)))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, RESPONSES_SCHEMA)


def test_gene_names(spark):
    # The lookup responses are made up for the test.
    bodies = {
        "names": {"T1": {"display_name": "KEL3 [Source:none]"}, "T2": {"display_name": " ", "external_name": "OBO1"}, "T3": {}, "T4": None},
        "one of another type": {"T5": "text", "T6": {"display_name": "ZIM"}, "T7": [1]},
    }
    rows = [{"batch": n, "ids": list(b), "status": 200, "body": json.dumps(b)} for n, b in enumerate(bodies.values())]
    rows += [
        {"batch": 10, "ids": ["T8"], "status": 200, "body": json.dumps({"T8": {"display_name": "QUA"}}) + " and more"},
        {"batch": 11, "ids": ["T9"], "status": 200, "body": "[]"},
        {"batch": 12, "ids": ["T10", "T11"], "status": 503, "body": json.dumps({"T10": {"display_name": "QUA"}})},
    ]
    got = {r[0]: r[1] for r in resolve.decode_gene_symbols(_responses(spark, rows)).collect()}
    assert got == {"T1": "KEL3", "T2": "OBO1", "T3": "T3", "T4": "", "T5": "T5", "T6": "ZIM", "T7": "T7", "T8": "", "T9": "", "T10": "", "T11": ""}


def test_text_behind_a_disease_response_makes_it_unreadable(spark):
    # The lookup responses are made up for the test.
    body = json.dumps({"data": {"diseases": [{"id": "D1", "name": "marsh fever"}]}})
    rows = [{"batch": 0, "ids": ["D1"], "status": 200, "body": body}]
    assert [tuple(r) for r in resolve.decode_disease_names(_responses(spark, rows)).collect()] == [("D1", "marsh fever")]
    rows[0]["body"] += "x"
    assert [tuple(r) for r in resolve.decode_disease_names(_responses(spark, rows)).collect()] == [("D1", "")]



def test_gene_latest_attempt_and_response_win(spark):
    rows = [
        {"batch": 0, "attempt": 1, "ids": ["G1"], "status": 200, "body": json.dumps({"G1": {"display_name": "OLD"}}), "t": 1},
        {"batch": 0, "attempt": 2, "ids": ["G1"], "status": 503, "body": "", "t": 2},
        {"batch": 1, "run": 2, "ids": ["G2"], "status": 200, "body": json.dumps({"G2": {"display_name": "NEW"}}), "t": 9},
        {"batch": 1, "run": 1, "ids": ["G2"], "status": 200, "body": json.dumps({"G2": {"display_name": "STALE"}}), "t": 3},
    ]
    got = {r[0]: r[1] for r in resolve.decode_gene_symbols(_responses(spark, rows)).collect()}
    assert got == {"G1": "", "G2": "NEW"}


def test_disease_cases(spark):
    # Made-up lookup responses for the test.
    body = {"data": {"diseases": [{"id": "D1", "name": "first"}, None, {"id": "D3", "name": None}, {"id": "D1", "name": "second"}, {"id": "DX", "name": "extra"}]}}
    rows = [
        {"batch": 0, "ids": ["D1", "D2", "D3"], "status": 200, "body": json.dumps(body)},
        {"batch": 1, "ids": ["D4"], "status": 429, "body": None},
        {"batch": 2, "ids": ["D5"], "status": 400, "body": "bad"},
        {"batch": 3, "ids": ["D6"], "status": 200, "body": json.dumps({"data": None})},
        {"batch": 4, "ids": ["D7"], "status": 200, "body": "not json"},
    ]
    got = {r[0]: r[1] for r in resolve.decode_disease_names(_responses(spark, rows)).collect()}
    assert got == {"D1": "second", "D2": "", "D3": "", "DX": "extra", "D4": "", "D5": "", "D6": "", "D7": ""}


def test_seed_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [("B", 'say "hi", then\nleave'), ("A", ""), ("C", "  padded  "), ("D", "Ångström–Lee")]
    df = spark.createDataFrame(rows, "ensembl_id string, gene_symbol string")
    path = str(tmp_path / "seed")
    write_seed(df, path, "ensembl_id")
    back = read_seed(spark, path, "ensembl_id", "gene_symbol").collect()
    assert [r[0] for r in back] == ["A", "B", "C", "D"]
    assert {r[0]: r[1] for r in back} == {"A": None, "B": 'say "hi", then\nleave', "C": "  padded  ", "D": "Ångström–Lee"}


def test_batch_ids_cut_in_code_point_order(spark):
    ids = spark.createDataFrame([("target", f"T{i:03d}") for i in range(7)] + [("disease", "b"), ("disease", "a"), ("disease", "É")], "kind string, id string")
    size = F.when(F.col("kind") == "target", F.lit(3)).otherwise(F.lit(2))
    got = sorted((r["kind"], r["batch_no"], list(r["ids"])) for r in resolve.batch_ids(ids, size).collect())
    assert got == [
        ("disease", 0, ["a", "b"]),
        ("disease", 1, ["É"]),
        ("target", 0, ["T000", "T001", "T002"]),
        ("target", 1, ["T003", "T004", "T005"]),
        ("target", 2, ["T006"]),
    ]


def _answers_late(request):
    # Made-up service: the batch holding X is rate limited twice, batch 2 fails, all others answer.
    if request["batch_no"] == 2:
        return 500, "down"
    if "X" in request["ids"] and request["attempt"] < 3:
        return 429, None
    if request["kind"] == "target":
        return 200, json.dumps({i: {"display_name": i.lower() + " [made up]"} for i in request["ids"] if i != "gone"})
    return 200, json.dumps({"data": {"diseases": [{"id": i, "name": f" {i.lower()} "} for i in request["ids"]]}})


REQUESTS = [("target", 0, ["X", "Y", "gone"]), ("target", 2, ["Z"]), ("disease", 0, ["D", "é"])]


def test_resolve_batches_retries_and_records_attempts(spark):
    waits = []
    batches = spark.createDataFrame(REQUESTS[:1], "kind string, batch_no long, ids array<string>")
    recorded = resolve.resolve_batches(batches, _answers_late, run_id=7, concurrency=1, sleep=waits.append)
    rows = sorted(recorded.collect(), key=lambda r: r["attempt"])
    assert [r["status"] for r in rows] == [429, 429, 200] and len({r["response_id"] for r in rows}) == 3
    assert {r[0]: r[1] for r in resolve.decode_gene_symbols(recorded).collect()} == {"X": "x", "Y": "y"}


def _never(request):
    raise AssertionError("asked again")


def test_names_are_looked_up_once_and_written(spark, tmp_path):
    batches = spark.createDataFrame(REQUESTS, "kind string, batch_no long, ids array<string>")
    want = {("target", "X", "x", 3, 200), ("target", "Y", "y", 3, 200), ("target", "gone", "", 3, 200), ("target", "Z", "", 1, 500), ("disease", "D", " d ", 1, 200), ("disease", "é", " é ", 1, 200)}
    out = str(tmp_path / "names")
    pace = {kind: resolve.Pace(0, 0) for kind in ("target", "disease")}
    assert {tuple(r) for r in refresh.resolve_names(batches, _answers_late, out, wave=1, paces=pace).collect()} == want
    # A job started again goes on from what is stored.
    assert {tuple(r) for r in refresh.resolve_names(batches, _never, out, wave=1, paces=pace).collect()} == want
    assert [tuple(r) for r in read_seed(spark, f"{out}/gene_symbols", "ensembl_id", "gene_symbol").collect()] == [("X", "x"), ("Y", "y"), ("Z", None)]


def test_services_send_json(monkeypatch):
    sent = []

    def refuse(post, timeout):
        sent.append((post.full_url, json.loads(post.data)))
        raise URLError("no network")

    monkeypatch.setattr(services, "urlopen", refuse)
    send = services.NameServices("http://genes.example", "http://diseases.example", "q")
    assert send({"kind": "target", "ids": ["A"]})[0] == send({"kind": "disease", "ids": ["B"]})[0] == 503
    assert sent == [("http://genes.example", {"ids": ["A"]}), ("http://diseases.example", {"query": "q", "variables": {"ids": ["B"]}})]
