"""Record files, photo files, table snapshots and the JSON export."""

import datetime as dt
import itertools
import json
import os
import tempfile
from decimal import Decimal as D
from urllib.parse import urlencode

from siteworks.operators import finance, projects
from siteworks.session import checkpoint_root
from siteworks.sources.media import photo_content, photo_files
from siteworks.sources.records import LEDGER_FIELDS, RECORD_FILE, load_ledger_files, typed_records
from siteworks.sources.snapshots import budget_documents, create_table_snapshots
from tests.frames import bundle, table


# Made-up values for the test, as text, with what each column holds then (an Exception: it does not fit).
SENT = {
    "chantier_id": [("7", 7), ("", None), ("7.0", 7), ("7.5", ValueError), ("x", ValueError), (None, None)],
    "montant": [("12.5", D("12.50")), ("12,5", ValueError), ("", None), ("-3", D("-3.00")), ("1e3", D("1000.00"))],
    "date": [("2026-02-28", dt.date(2026, 2, 28)), ("2026-02-30", ValueError), ("", None), ("28/02/2026", ValueError)],
    "description": [("", ""), ("été & co = 50 %", "été & co = 50 %"), ("0", "0"), (None, None)],
}


def test_the_same_values_sent_as_json_or_form_give_the_same_row(spark):
    records = [dict(zip(SENT, values)) for values in itertools.product(*SENT.values())]
    want = [tuple(None if v is ValueError else v for _, v in r.values())
            + (sorted(c for c, (_, v) in r.items() if v is ValueError),) for r in records]
    bodies = [{c: sent for c, (sent, _) in r.items()} for r in records]
    sent = {"json": [json.dumps(b) for b in bodies],
            "form": [urlencode({c: v for c, v in b.items() if v is not None}) for b in bodies]}
    for fmt, texts in sent.items():
        rows = typed_records(spark.createDataFrame(list(enumerate(texts)), RECORD_FILE), fmt, LEDGER_FIELDS)
        got = sorted(rows.select("seq", *SENT, "erreurs").collect())
        assert [tuple(r)[1:] for r in got] == want


def test_unreadable_json_records(spark):
    # Made-up bodies for the test: numbers as such, a list as text, cut off, no object, text behind the object.
    bodies = ['{"chantier_id": 2, "montant": 12.5, "extra": true, "etape_id": null}', '{"description": ["a"]}',
              '{"chantier_id": 3', "[1]", '{"chantier_id": 3} x', '{"chantier_id": 3}}', '{"chantier_id": 3}]', "", None,
              ' {"chantier_id":\n 4} ']
    rows = typed_records(spark.createDataFrame(list(enumerate(bodies)), RECORD_FILE), "json", LEDGER_FIELDS)
    got = sorted(rows.select("seq", "valide", "chantier_id", "montant", "description", "erreurs").collect())
    assert [r.seq for r in got if r.valide] == [0, 1, 9]
    assert got[0][2:] == (2, D("12.50"), None, []) and got[1][2:] == (None, None, None, ["description"])
    assert all(r[2:] == (None, None, None, []) for r in got if not r.valide) and got[9].chantier_id == 4


def test_load_ledger_files_sets_unreadable_records_apart(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    # Made-up records for the test; one holds a line break and is cut off.
    for fmt, lines in {"json": [(1, '{"montant": 5}'), (2, '{"montant":\n 5')], "form": [(3, "montant=6")], "none": []}.items():
        spark.createDataFrame(lines, RECORD_FILE).write.json(f"{folder}/{fmt}")
    got = {r.seq: (r.valide, r.montant) for r in load_ledger_files(spark, f"{folder}/json", f"{folder}/form").collect()}
    assert got == {1: (True, 5), 2: (False, None), 3: (True, 6)}
    apart = spark.read.parquet(f"{checkpoint_root(spark)}/siteworks/load_ledger_files/*/quarantaine.parquet").collect()
    assert [tuple(r) for r in apart] == [(2, '{"montant":\n 5')]
    assert load_ledger_files(spark, f"{folder}/none", f"{folder}/none").count() == 0


def test_photo_content_reports_missing_files(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(folder, "a.jpg"), "wb") as fh:
        fh.write(b"\xff\xd8made-up image bytes")
    photos = table(spark, "photos", [{"id": 1, "etape_id": 1, "url": "/uploads/a.jpg"},
                                     {"id": 2, "etape_id": 1, "url": "/uploads/b.jpg"}])
    got = {r.id: r.fichier_present for r in photo_content(photos, photo_files(spark, folder)).collect()}
    assert got == {1: True, 2: False}


def test_create_table_snapshots_second_run_creates_nothing(spark, data_dir):
    target = tempfile.mkdtemp(prefix="stored-") + "/tables"
    first = {r.table: (r.lignes, r.cree) for r in create_table_snapshots(spark, f"{data_dir}/sf0.001", target).collect()}
    second = {r.table: (r.lignes, r.cree) for r in create_table_snapshots(spark, f"{data_dir}/sf0.001", target).collect()}
    assert all(c for _, c in first.values()) and not any(c for _, c in second.values())
    assert {k: n for k, (n, _) in first.items()} == {k: n for k, (n, _) in second.items()}


def test_budget_documents_keep_nulls_and_exact_numbers(spark):
    t = bundle(spark, chantiers=[{"id": 1, "nom": "a", "adresse": "x", "budget": D("0.10")}],
               depenses=[{"id": 1, "chantier_id": 1, "montant": D("0.03"), "categorie": None}])
    doc = json.loads(budget_documents(finance.project_budget(t, nested=True)).collect()[0].document, parse_float=D)
    assert doc["budget"]["pourcentage_utilise"] == D("30.00")
    assert doc["depenses_par_categorie"][0]["categorie"] is None and doc["revenus_par_source"] == []


def test_list_contractors_with_collation(spark):
    t = bundle(spark, intervenants=[{"id": 1, "nom": "b", "prenom": "x"}, {"id": 2, "nom": "B", "prenom": "x"},
                                    {"id": 3, "nom": "a", "prenom": "x"}])
    assert [r.id for r in projects.list_contractors(t).collect()] == [2, 3, 1]
    assert [r.id for r in projects.list_contractors(t, collation="UNICODE_CI").collect()][0] == 3


def test_export_json_keeps_null_fields(spark):
    from siteworks.sources.snapshots import export_json

    folder = tempfile.mkdtemp(prefix="export-") + "/out"
    df = spark.createDataFrame([(1, None, [(1, None)])], "a bigint, b string, c array<struct<x:int,y:string>>")
    export_json(df, folder)
    line = json.loads(spark.read.text(folder).collect()[0].value)
    assert line == {"a": 1, "b": None, "c": [{"x": 1, "y": None}]}


def test_budget_json_export_round_trip(spark, data_dir):
    from siteworks.plans import jobs
    from siteworks.sources.tables import load_tables

    folder = f"{data_dir}/sf0.01"
    docs = {r.chantier_id: json.loads(r.document, parse_float=D) for r in jobs.budget_json_export(spark, folder).collect()}
    detail = finance.project_budget(load_tables(spark, folder), nested=True).collect()
    assert len(docs) == len(detail)
    for row in detail:
        doc = docs[row.chantier_id]
        assert doc["chantier_id"] == row.chantier_id
        for key in ("alloue", "utilise", "revenu", "solde", "pourcentage_utilise", "reste"):
            assert D(doc["budget"][key]) == row[key]
        assert (doc["nb_depenses"], doc["nb_revenus"]) == (row.nb_depenses, row.nb_revenus)
        want = [{k: (None if v is None else v) for k, v in e.asDict().items()} for e in row.depenses_par_categorie]
        got = [{k: (D(v) if isinstance(v, (int, D)) and k != "nb_depenses" else v) for k, v in e.items()}
               for e in doc["depenses_par_categorie"]]
        assert got == want
