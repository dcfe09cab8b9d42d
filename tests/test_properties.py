"""Properties that hold on the whole tables: totals, cascades, idempotence, plans."""

import pytest
from pyspark.sql import functions as F

from siteworks.operators import admin, deletes, finance
from siteworks.plans import jobs
from siteworks.sources.tables import load_tables
from tests.compare import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.01")


def test_breakdowns_sum_to_project_totals(tables):
    budget = {r.chantier_id: (r.utilise, r.nb_depenses) for r in finance.project_budget(tables).collect()}
    sums = (
        finance.project_expense_breakdown(tables)
        .groupBy("chantier_id").agg(F.sum("total_depenses").alias("t"), F.sum("nb_depenses").alias("n"))
        .collect()
    )
    for r in sums:
        if r.chantier_id in budget:
            assert budget[r.chantier_id] == (r.t, r.n)


def test_results_do_not_depend_on_partitioning(spark, tables):
    one = tables.replace(depenses=tables.depenses.repartition(1), revenus=tables.revenus.repartition(1))
    many = tables.replace(depenses=tables.depenses.repartition(13, "categorie"), revenus=tables.revenus.repartition(7))
    for fn in (finance.project_budget, finance.stage_budget, finance.monthly_cash_trend, finance.top_expenses):
        assert rows_of(fn(one)) == rows_of(fn(many))


def test_project_deletion_leaves_no_orphans(tables):
    changes = deletes.delete_projects(tables)
    new = tables.replace(**changes.tables)
    removed = changes.result.where(F.col("resultat") == "applique").select(F.col("cible").alias("chantier_id"))
    assert new.etapes.join(removed, "chantier_id", "left_semi").count() == 0
    assert new.depenses.join(removed, "chantier_id", "left_semi").count() == 0
    gone_stages = tables.etapes.join(removed, "chantier_id", "left_semi").select(F.col("id").alias("etape_id"))
    for name in ("etape_intervenants", "photos", "commentaires", "depenses", "revenus"):
        assert new.get(name).join(gone_stages, "etape_id", "left_semi").count() == 0


def test_mark_all_read_twice_marks_nothing_new(tables):
    first = admin.mark_all_notifications_read(tables)
    again = admin.mark_all_notifications_read(tables.replace(notifications=first.tables["notifications"]))
    assert again.result.where((F.col("resultat") == "applique") & (F.col("nb") != 0)).count() == 0


def test_plans_have_no_python_or_cartesian_product(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = [n for n in dir(jobs) if not n.startswith("_")]
    read_jobs = [getattr(jobs, n) for n in names if callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
                 and getattr(getattr(jobs, n), "__name__", "") == "job"]
    assert len(read_jobs) >= 30
    for job in read_jobs:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert bad not in plan
