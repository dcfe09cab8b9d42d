"""Hand-worked cases for request rules, feeds, stored tables and project reports.

The requests, accounts and files below are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from siteworks.operators import (
    access, activity, admin, crews, deletes, files, finance, ledger_checks, projects, quality, search,
)
from siteworks.plans import jobs
from siteworks.sources.snapshots import create_table_snapshots
from siteworks.sources.tables import load_tables, table_path
from tests.compare import rows_of
from tests.frames import T0, bundle
from tests.test_changes import PROJECTS, USERS, by_seq, req


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_deleted_entries_leave_their_ledger_only(spark):
    log = [req(1, "DELETE", "/api/budget/depenses/7"), req(2, "DELETE", "/api/depenses/7"),
           req(3, "DELETE", "/api/budget/revenus/9"), req(4, "DELETE", "/api/budget/revenus/7", actor=3)]
    t = bundle(spark, utilisateurs=USERS, api_requests=log, depenses=[{"id": 7}, {"id": 7}, {"id": 9}], revenus=[{"id": 7}])
    changes = deletes.delete_ledger_entries(t)
    out = by_seq(changes.result)
    assert [out[i].motif for i in (1, 2, 3, 4)] == [None, "introuvable", "introuvable", "acces"]
    assert [r.id for r in changes.tables["depenses"].collect()] == [9]
    assert [r.id for r in changes.tables["revenus"].collect()] == [7]


def test_access_decisions_by_hand_without_reading_bodies(spark, data_dir):
    log = [req(1, "POST", "/api/auth/register", "{}", actor=None), req(2, "PUT", "/api/admin/role/3", "{}", actor=2),
           req(3, "POST", "/api/depenses", "{}", actor=3), req(4, "POST", "/api/depenses", "{}", actor=2),
           req(5, "POST", "/api/etapes", "{}", actor=4), req(6, "POST", "/api/etapes", "{}", actor=99), req(7, "POST", "/api/etapes", "{}", actor=3)]
    out = by_seq(access.access_decisions(bundle(spark, utilisateurs=USERS, api_requests=log)))
    assert [out[i].decision for i in range(1, 8)] == [200, 403, 403, 200, 403, 401, 200]
    t = load_tables(spark, f"{data_dir}/sf0.001")
    assert "body" not in _plan(access.access_decisions(t)).split("Relation")[0]
    assert "message" not in _plan(activity.unread_notification_counts(t)).split("Relation")[0]


def test_feed_and_unread_count_with_copies_ties_and_unknown_times(spark):
    old, new = T0 - dt.timedelta(days=1), T0
    notes = [{"id": 1, "utilisateur_id": 1, "lu": False, "created_at": old}] * 200
    notes += [{"id": i, "utilisateur_id": 1, "lu": i == 3, "created_at": new} for i in (4, 3, 2)]
    notes += [{"id": 9, "utilisateur_id": 1, "lu": None, "created_at": None}]
    t = bundle(spark, utilisateurs=USERS, notifications=notes)
    assert [(r.id, r.rang) for r in activity.latest_notifications(t, 4).orderBy("rang").collect()] == [(9, 1), (2, 2), (3, 3), (4, 4)]
    counts = {r.utilisateur_id: r.non_lues for r in activity.unread_notification_counts(t, 4).collect()}
    assert counts[1] == 3 and counts[2] == 0
    log = [req(1, "PUT", "/api/notifications/tous/lus")]
    marked = admin.mark_all_notifications_read(bundle(spark, utilisateurs=USERS, notifications=notes, api_requests=log))
    assert marked.result.first().nb == 4


def test_largest_entries_with_unknown_amounts_ties_and_copies(spark):
    entries = [{"id": 5, "chantier_id": 10, "montant": D("9")}] * 300
    entries += [{"id": i, "chantier_id": 77, "montant": D("9")} for i in (3, 4)] + [{"id": 8, "montant": None}, {"id": 1, "montant": D("1")}]
    top = finance.top_expenses(bundle(spark, chantiers=PROJECTS, depenses=entries), 4).collect()
    assert [(r.id, r.chantier) for r in top] == [(8, None), (3, None), (4, None), (5, "p")]


def test_backslash_at_the_end_escapes_the_closing_wildcard():
    assert search.like_pattern("ab\\") == "%ab\\%"
    assert search.like_pattern("a\\\\b") == "%a\\\\b%"


def test_stored_tables_are_created_once_and_unfinished_ones_replaced(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.create_table_snapshots(spark, folder).collect()
    assert not any(r.cree for r in jobs.create_table_snapshots(spark, folder).collect())
    target = tempfile.mkdtemp(prefix="stored-")
    os.makedirs(table_path(target, "photos"))
    assert [r.cree for r in create_table_snapshots(spark, folder, target, ("photos",)).collect()] == [True]
    assert spark.read.parquet(table_path(target, "photos")).count() == load_tables(spark, folder).photos.count()


def test_stage_lists_equal_the_stage_report(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    pages = finance.stage_budget_for_project(t)
    known = t.etapes.join(t.chantiers.select(F.col("id").alias("chantier_id")), "chantier_id", "left_semi").select("id")
    listed = pages.select(F.explode("etapes").alias("e")).select("e.*")
    assert rows_of(listed) == rows_of(finance.stage_budget(t).join(known, "id", "left_semi").drop("chantier"))
    rows = [{"id": 1, "chantier_id": 10, "ordre": None}, {"id": 2, "chantier_id": 10, "ordre": 2}, {"id": 3, "chantier_id": 10, "ordre": 1}]
    small = bundle(spark, chantiers=[*PROJECTS, {"id": 11}], etapes=rows, depenses=[{"id": 1, "etape_id": 2, "montant": D("3")}])
    found = {r.chantier_id: r for r in finance.stage_budget_for_project(small).collect()}
    assert [e.id for e in found[10].etapes] == [3, 2, 1] and found[10].solde == -3 and found[11].etapes == []


def test_last_month_of_the_cash_curve_equals_the_budget(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    curve = finance.project_cash_curve(t).groupBy("chantier_id").agg(
        F.max_by(F.struct("cumul_depenses", "cumul_revenus", "solde", "reste"), F.struct(F.col("mois").isNull(), "mois")).alias("v"))
    budget = finance.project_budget(t).join(curve.select("chantier_id"), "chantier_id", "left_semi")
    assert rows_of(curve.select("chantier_id", "v.*")) == rows_of(
        budget.select("chantier_id", F.col("utilise").alias("cumul_depenses"), F.col("revenu").alias("cumul_revenus"), "solde", "reste"))


def test_photos_get_their_latest_file_and_unused_files_are_found(spark):
    late = T0 + dt.timedelta(days=1)
    uploads = spark.createDataFrame(
        [(1, "/a.png", T0, b"one"), (2, "/a.png", late, b"two"), (3, "/b.png", None, b""), (4, "/c.png", T0, b"one"), (4, "/c.png", T0, b"one")],
        "id long, path string, modificationTime timestamp, content binary")
    photos = [{"id": 1, "etape_id": 5, "url": "/a.png"}, {"id": 2, "url": "/b.png"}, {"id": 3, "url": "/A.png"}, {"id": 4, "url": "/a.png"}]
    t = bundle(spark, photos=photos)
    found = {r.id: (r.trouve, r.taille, r.contenu) for r in files.photo_content(t, uploads).collect()}
    assert found == {1: (True, 3, b"two"), 2: (True, 0, b""), 3: (False, None, None), 4: (True, 3, b"two")}
    audit = {r.id: (r.utilise, r.premier_id, r.taille) for r in files.audit_stored_files(t, uploads).collect()}
    assert audit == {1: (False, 1, 3), 2: (True, 2, 3), 3: (True, 3, 0), 4: (False, 1, 3)}


def test_projects_named_by_requests(spark):
    log = [req(1, "PUT", "/api/chantiers/10", "{}"), req(2, "DELETE", "/api/chantiers/99"), req(3, "PUT", "/api/etapes/11", "{}")]
    t = bundle(spark, chantiers=[*PROJECTS, {"id": 11}], api_requests=log)
    assert [r.id for r in projects.requested_projects(t).collect()] == [10]


def test_posts_sent_again_within_a_minute(spark):
    body = '{"chantier_id": 10, "montant": 5, "categorie": "a"}'
    start = dt.datetime(2026, 1, 1, 12, 59, 0)
    after = {1: 0, 2: 60, 3: 120, 4: 181, 5: 181, 6: 3000}
    log = [req(seq, "POST", "/api/budget/depenses", body) | {"received_at": start + dt.timedelta(seconds=s)}
           for seq, s in after.items()]
    log.append(log[1])
    log.append(req(7, "POST", "/api/budget/depenses", body.replace("5", "6")) | {"received_at": start})
    t = bundle(spark, utilisateurs=USERS, chantiers=PROJECTS, api_requests=log)
    found = {(r.seq, r.premier_seq, r.registre, r.montant) for r in ledger_checks.repeated_ledger_posts(t).collect()}
    assert found == {(2, 1, "depense", D("5")), (3, 1, "depense", D("5")), (5, 4, "depense", D("5"))}


def test_merged_contractors_keep_their_lowest_id_and_links(spark):
    people = [{"id": 4, "nom": "Élan", "prenom": "Zoé", "email": "z@x"},
              {"id": 2, "nom": " elan", "prenom": "ZOE", "email": "Z@X ", "telephone": "1"},
              {"id": 9, "nom": "elan", "prenom": "zoé", "telephone": "1", "email": ""},
              {"id": 3, "nom": "elan", "prenom": "zoe", "email": ""}, {"id": 1, "nom": "autre", "prenom": "zoe", "telephone": "1"}]
    links = [{"etape_id": 7, "intervenant_id": i} for i in (4, 9, 3)]
    merged = crews.merge_contractors(bundle(spark, intervenants=people, etape_intervenants=links))
    assert {tuple(r) for r in merged.result.collect()} == {(4, 2, 3), (2, 2, 3), (9, 2, 3), (3, 3, 1), (1, 1, 1)}
    assert {r.id for r in merged.tables["intervenants"].collect()} == {1, 2, 3}
    assert sorted(tuple(r) for r in merged.tables["etape_intervenants"].collect()) == [(7, 2), (7, 3)]
    assert crews.merge_contractors(bundle(spark)).result.count() == 0


def test_each_constraint_by_hand(spark):
    t = bundle(
        spark, utilisateurs=[{"id": 1, "nom": "n" * 101, "prenom": "p", "email": "e", "role": "chef_projet"}],
        chantiers=[{"id": 10, "nom": "n", "createur_id": 1}, {"id": 11, "nom": "n", "adresse": "a", "createur_id": 5}],
        depenses=[{"id": 7, "chantier_id": 12, "montant": D("1")}] * 2, etape_intervenants=[{"etape_id": 3, "intervenant_id": 4}])
    found = {tuple(r) for r in quality.validate_constraints(t).collect()}
    assert found == {
        ("utilisateurs", 1, None, "longueur", "nom"), ("utilisateurs", 1, None, "valeur", "role"),
        ("chantiers", 10, None, "requis", "adresse"), ("chantiers", 11, None, "reference", "createur_id"),
        ("depenses", 7, None, "doublon", "id"), ("depenses", 7, None, "reference", "chantier_id"),
        ("etape_intervenants", 3, 4, "reference", "etape_id"), ("etape_intervenants", 3, 4, "reference", "intervenant_id"),
    }


def test_removed_photos_and_documents_are_listed_for_purging(spark):
    t = bundle(
        spark, utilisateurs=USERS, chantiers=PROJECTS,
        api_requests=[req(1, "DELETE", "/api/chantiers/10"), req(2, "DELETE", "/api/photos/3"), req(3, "DELETE", "/api/photos/99"),
                      req(4, "DELETE", "/api/etapes/6")],
        etapes=[{"id": 5, "chantier_id": 10}, {"id": 6, "chantier_id": 99}],
        photos=[{"id": 1, "etape_id": 5, "url": "/uploads/1"}, {"id": 3, "etape_id": 6, "url": "/uploads/3"}],
        chantier_documents=[{"id": 8, "chantier_id": 10, "url": "/uploads/docs/8"}, {"id": 9, "chantier_id": 99, "url": "/uploads/docs/9"}])
    project = deletes.delete_projects(t)
    assert sorted(r.url for r in project.purge.collect()) == ["/uploads/1", "/uploads/docs/8"]
    assert [r.id for r in project.tables["photos"].collect()] == [3]
    assert [r.url for r in deletes.delete_stages(t).purge.collect()] == ["/uploads/3"]
    photo = deletes.delete_photos(t)
    assert [r.url for r in photo.purge.collect()] == ["/uploads/3"]
    assert [r.id for r in photo.tables["photos"].collect()] == [1]
    assert [(r.seq, r.motif) for r in photo.quarantine.collect()] == [(3, "introuvable")]
