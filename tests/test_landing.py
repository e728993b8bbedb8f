"""Landing text files: run logs, cell puts, Ctrl-A dumps and JSON documents.

All file bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from furrow.plans.cells import count_rows_with_value, load_cells, snapshot, versions, where, with_qualifier_prefix
from furrow.plans.documents import normalize_documents
from furrow.plans.logs import logs_to_table, recent_logs
from furrow.session import fresh_dir

LANDING = "path string, body string, modified_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def landing(spark, files):
    return spark.createDataFrame([(p, b, T0) for p, b in files], LANDING)


def test_logs_records_span_lines(spark):
    body = ("\n\n01/02/2024 10:00:00↭load↭INFO↭first line\nsecond line ↭ with mark\r\n"
            "02/02/2024 09:00:00↭load↭ERROR↭boom  \n\n"
            "31/13/2024 00:00:00↭load↭WARN↭bad month\n")
    logs = logs_to_table(landing(spark, [("logs/a.log", body), ("other/x", "01/01/2024 00:00:00↭x↭y↭z")]))
    got = sorted(tuple(r) for r in logs.collect())
    assert got == [
        ("logs/a.log", 1, "01/02/2024 10:00:00", "load", "INFO", "first line\nsecond line ↭ with mark",
         dt.datetime(2024, 2, 1, 10, 0)),
        ("logs/a.log", 2, "02/02/2024 09:00:00", "load", "ERROR", "boom", dt.datetime(2024, 2, 2, 9, 0)),
        ("logs/a.log", 3, "31/13/2024 00:00:00", "load", "WARN", "bad month", None),
    ]
    ranked = recent_logs(logs).orderBy("position").collect()
    assert [(r.position, r.record_no) for r in ranked] == [(1, 2), (2, 1), (3, 3)]


def test_recent_logs_positions_are_dense_over_many_partitions(spark):
    body = "\n".join(f"{d:02d}/01/2024 00:00:{s:02d}↭t↭INFO↭m" for d in range(1, 29) for s in range(0, 60, 7))
    logs = logs_to_table(landing(spark, [(f"logs/{i}.log", body) for i in range(5)])).repartition(7)
    ranked = recent_logs(logs).collect()
    assert sorted(r.position for r in ranked) == list(range(1, len(ranked) + 1))
    by_pos = sorted(ranked, key=lambda r: r.position)
    keys = [(-r.log_ts.timestamp(), r.log_file, r.record_no) for r in by_pos]
    assert keys == sorted(keys)


CELLS = ("r1\tpersonal_data:age\t1\t9\nr1\tpersonal_data:surname\t2\tDoe\n"
         "r2\tpersonal_data:age\t1\t35\nr2\tpersonal_data:age\t5\t100\nr2\tprofessional_data:role\t3\tSpark\n"
         "r3\tprofessional_data:role\t1\tSpark\nr3\tpersonal_data:surname\t4\tRoe\nr3\tpersonal_data:surname\t4\tRox\n")


def test_cells(spark):
    cells = load_cells(landing(spark, [("cells/puts-0.tsv", CELLS)]))
    assert cells.count() == 8
    snap = snapshot(cells)
    latest = {(r.row_key, r.qualifier): r.value for r in snap.collect()}
    assert latest[("r2", "age")] == "100" and latest[("r3", "surname")] == "Rox"
    # '9' >= '40' as text passes, '100' fails, r3 has no age and passes.
    passing = {r.row_key for r in where(snap, "personal_data", "age", ">=", "40").collect()}
    assert passing == {"r1", "r3"}
    narrowed = with_qualifier_prefix(where(snap, "personal_data", "age", ">=", "40"), ["sur", "ro"])
    assert {(r.row_key, r.qualifier) for r in narrowed.collect()} == {
        ("r1", "surname"), ("r3", "surname"), ("r3", "role")}
    assert with_qualifier_prefix(snap, ["professional_data"]).count() == 0
    assert count_rows_with_value(snap, "Spark").first().row_count == 2
    two = versions(cells, family="personal_data", n=2)
    assert sorted((r.row_key, r.version) for r in two.collect() if r.qualifier == "age") == [
        ("r1", 1), ("r2", 1), ("r2", 5)]


def test_documents(spark):
    # Made-up product documents of mixed shapes.
    docs = "\n".join([
        '{"_id": "a-1", "name": "Case", "type": "tablet", "price": 2.5, "available": true, "warranty_years": 1}',
        '{"_id": {"$oid": "00ff"}, "type": ["accessory", "cable"], "for": "a-1"}',
        '',
        '   ',
        '{"_id": "p-2", "type": "service", "monthly_price": 9.5, "limits": {"data": {"units": "gb", "n": "unlimited", "over_rate": 0.1}, "sms": {"units": "t", "n": 300}}, '
        '"additional_tarriffs": [{"kind": "fee", "amount": 3}, {"kind": "tax", "amount": {"percent_of_service": 0.05}}]}',
    ])
    out = {r.id: r for r in normalize_documents(landing(spark, [("docs/products-0.json", docs)])).collect()}
    assert set(out) == {"a-1", "00ff", "p-2"}
    assert out["a-1"].types == ["tablet"] and out["a-1"].for_ids is None and out["a-1"].warranty_years == 1
    assert out["00ff"].types == ["accessory", "cable"] and out["00ff"].for_ids == ["a-1"]
    lim = out["p-2"].limits
    assert lim["data"].unlimited and lim["data"].n is None and lim["sms"].n == 300 and not lim["sms"].unlimited
    assert [(t.kind, t.amount, t.percent_of_service) for t in out["p-2"].tariffs] == [
        ("fee", 3.0, None), ("tax", None, 0.05)]


def test_a_malformed_document_fails_the_job(spark):
    broken = landing(spark, [("docs/products-0.json", '{"_id": "a-1"}\nnot json {')])  # made up
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        normalize_documents(broken).collect()


def test_put_cells_adds_versions(spark):
    from furrow.plans.cells import put_cells
    rows = spark.createDataFrame([("e1", "Ann", "40", "Dev"), ("e2", "Bo", None, "Ops")],
                                 "key string, name string, age string, role string")
    fams = {"personal_data": ["name", "age"], "professional_data": ["role"]}
    cells = put_cells(None, rows, "key", fams, 1)
    assert cells.count() == 5  # e2 has no age cell
    cells = put_cells(cells, rows.filter("key = 'e1'"), "key", {"personal_data": ["age"]}, 2)
    snap = {(r.row_key, r.qualifier): (r.version, r.value) for r in snapshot(cells).collect()}
    assert snap[("e1", "age")] == (2, "40") and cells.count() == 6
