"""Hand-worked cases of the budget and ledger reports."""

from decimal import Decimal as D

from siteworks.operators import finance
from tests.frames import bundle


def _budget(spark, chantiers, depenses=(), revenus=()):
    t = bundle(spark, chantiers=chantiers, depenses=list(depenses), revenus=list(revenus))
    return {r["chantier_id"]: r.asDict() for r in finance.project_budget(t).collect()}


def test_budget_use_and_balance(spark):
    out = _budget(
        spark,
        [{"id": 1, "nom": "a", "adresse": "x", "budget": D("1000")}],
        [{"id": i, "chantier_id": 1, "montant": D(m)} for i, m in enumerate(["100", "50", "200"])],
        [{"id": i, "chantier_id": 1, "montant": D(m)} for i, m in enumerate(["200", "30", "20"])],
    )[1]
    assert (out["utilise"], out["revenu"], out["solde"], out["reste"]) == (D("350"), D("250"), D("-100"), D("650"))
    assert out["pourcentage_utilise"] == D("35.00")
    assert (out["nb_depenses"], out["nb_revenus"]) == (3, 3)


def test_zero_budget_total_hides_budget(spark):
    out = _budget(spark, [{"id": 1, "nom": "a", "adresse": "x", "budget": D("500"), "budget_total": D("0")}],
                  [{"id": 1, "chantier_id": 1, "montant": D("80")}])[1]
    assert (out["alloue"], out["reste"], out["pourcentage_utilise"]) == (D("0"), D("-80"), D("0"))


def test_no_budget_no_entries_gives_zeros(spark):
    out = _budget(spark, [{"id": 1, "nom": "a", "adresse": "x"}])[1]
    assert out["alloue"] == 0 and out["utilise"] == 0 and out["nb_depenses"] == 0 and out["pourcentage_utilise"] == 0


def test_percentage_rounds_half_away_from_zero(spark):
    out = _budget(spark, [{"id": 1, "nom": "a", "adresse": "x", "budget": D("800")}],
                  [{"id": 1, "chantier_id": 1, "montant": D("1")}])[1]
    assert out["pourcentage_utilise"] == D("0.13")
    neg = _budget(spark, [{"id": 1, "nom": "a", "adresse": "x", "budget": D("800")}],
                  [{"id": 1, "chantier_id": 1, "montant": D("-1")}])[1]
    assert neg["pourcentage_utilise"] == D("-0.13")


def test_copies_count_once_and_null_amounts_count(spark):
    rows = [{"id": 7, "chantier_id": 1, "montant": D("10")}] * 3 + [{"id": 8, "chantier_id": 1, "montant": None}]
    out = _budget(spark, [{"id": 1, "nom": "a", "adresse": "x", "budget": D("100")}], rows)[1]
    assert (out["utilise"], out["nb_depenses"]) == (D("10"), 2)


def test_stage_budget_correct_and_fanout(spark):
    t = bundle(
        spark,
        chantiers=[{"id": 1, "nom": "a", "adresse": "x"}],
        etapes=[{"id": 5, "chantier_id": 1, "titre": "s"}],
        depenses=[{"id": i, "chantier_id": 1, "etape_id": 5, "montant": D(m)} for i, m in enumerate(["100", "50"])],
        revenus=[{"id": i, "chantier_id": 1, "etape_id": 5, "montant": D(m)} for i, m in enumerate(["200", "30", "20"])],
    )
    right = finance.stage_budget(t).collect()[0]
    assert (right.total_depenses, right.total_revenus, right.solde) == (D("150"), D("250"), D("100"))
    inflated = finance.stage_budget(t, fanout=True).collect()[0]
    assert (inflated.total_depenses, inflated.total_revenus, inflated.solde) == (D("450"), D("500"), D("50"))
    assert (inflated.nb_depenses, inflated.nb_revenus) == (2, 3)


def test_breakdown_null_amount(spark):
    t = bundle(spark, depenses=[{"id": 1, "chantier_id": 1, "categorie": "x", "montant": None}])
    a2 = finance.project_expense_breakdown(t).collect()[0]
    a4 = finance.project_expense_stats(t).collect()[0]
    assert (a2.nb_depenses, a2.total_depenses) == (1, 0)
    assert (a4["count"], a4.total) == (1, None)


def test_top_entries_null_first(spark):
    t = bundle(
        spark,
        chantiers=[{"id": 1, "nom": "a", "adresse": "x"}],
        depenses=[{"id": i, "chantier_id": 1, "montant": m} for i, m in [(1, D("10")), (2, None), (3, D("30"))]],
    )
    got = [r.montant for r in finance.top_expenses(t).collect()]
    assert got == [None, D("30"), D("10")]


def test_monthly_trend_null_month_first(spark):
    import datetime as dt

    rows = [{"id": i, "chantier_id": 1, "montant": D("1"), "date": dt.date(2020, i, 1)} for i in range(1, 13)]
    rows += [{"id": 13, "chantier_id": 1, "montant": D("1"), "date": dt.date(2021, 1, 5)},
             {"id": 14, "chantier_id": 1, "montant": D("1"), "date": None}]
    got = [r.mois for r in finance.monthly_cash_trend(bundle(spark, depenses=rows)).collect()]
    assert got[0] is None and got[1] == dt.date(2021, 1, 1) and len(got) == 12


def test_finance_report_on_empty_ledgers(spark):
    row = finance.finance_report(bundle(spark)).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_depenses == 0 and r.total_revenus == 0 and r.depenses_par_categorie == [] and r.top_5_depenses == []


def test_key_filters_restrict_results(spark, data_dir):
    from siteworks.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.001")
    some = finance.project_budget(t, ids=[1, 2, 3]).collect()
    assert sorted(r.chantier_id for r in some) == [1, 2, 3]
    full = {r.chantier_id: r for r in finance.project_budget(t).collect()}
    assert all(full[r.chantier_id] == r for r in some)
    by_frame = finance.project_budget(t, ids=spark.createDataFrame([(2,)], "k bigint")).collect()
    assert [r.chantier_id for r in by_frame] == [2]
