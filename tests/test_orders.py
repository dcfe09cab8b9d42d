"""Listings come back in their stated order (NULL placement included)."""

import datetime as dt

import pytest

from siteworks.plans import jobs

LOW = dt.datetime.min


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def _check(rows, key):
    assert rows == sorted(rows, key=key)


def test_list_projects_newest_first(spark, folder):
    rows = jobs.list_projects(spark, folder).collect()
    _check(rows, lambda r: (r.created_at is not None, -(r.created_at - LOW).total_seconds() if r.created_at else 0, r.id))


def test_list_users_newest_first(spark, folder):
    rows = jobs.list_users(spark, folder).collect()
    _check(rows, lambda r: (r.created_at is not None, -(r.created_at - LOW).total_seconds() if r.created_at else 0, r.id))


def test_pending_users_oldest_first(spark, folder):
    rows = jobs.pending_users(spark, folder).collect()
    assert all(r.statut == "en_attente" for r in rows)
    _check(rows, lambda r: (r.created_at is None, r.created_at or LOW, r.id))


def test_list_contractors_by_code_points(spark, folder):
    rows = jobs.list_contractors(spark, folder).collect()
    _check(rows, lambda r: (r.nom is None, r.nom or "", r.prenom is None, r.prenom or "", r.id))


def test_stage_photos_by_stage_newest_first(spark, folder):
    rows = jobs.stage_photos(spark, folder).collect()
    _check(rows, lambda r: (r.etape_id, r.created_at is not None,
                            -(r.created_at - LOW).total_seconds() if r.created_at else 0, r.id))


def test_expense_ledger_newest_first(spark, folder):
    rows = jobs.expense_ledger(spark, folder).collect()
    _check(rows, lambda r: (r.date is not None, -r.date.toordinal() if r.date else 0, r.id))


def test_stages_with_crew_order(spark, folder):
    rows = jobs.stages_with_crew(spark, folder).collect()
    created = {r.id: r.created_at for r in spark.read.parquet(f"{folder}/etapes.parquet").collect()}
    _check(rows, lambda r: (r.chantier_id is None, r.chantier_id or 0, r.ordre is None, r.ordre or 0,
                            created[r.id] is None, created[r.id] or LOW, r.id))


def test_ranked_reports_order(spark, folder):
    cats = jobs.expenses_by_category(spark, folder).collect()
    _check(cats, lambda r: (r.total is not None, -(r.total or 0)))
    months = jobs.monthly_cash_trend(spark, folder).collect()
    _check(months, lambda r: (r.mois is not None, -r.mois.toordinal() if r.mois else 0))
    top = jobs.top_expenses(spark, folder).collect()
    _check(top, lambda r: (r.montant is not None, -(r.montant or 0), r.id))


def test_stage_comments_by_stage_newest_first(spark, folder):
    rows = jobs.stage_comments(spark, folder).collect()
    _check(rows, lambda r: (r.etape_id is None, r.etape_id or 0, r.created_at is not None,
                            -(r.created_at - LOW).total_seconds() if r.created_at else 0, r.id))
