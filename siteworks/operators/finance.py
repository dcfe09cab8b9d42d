"""Budget, ledger and cash-flow reports over the expense and revenue ledgers.

Every report answers for all projects (or stages) in one job. Ledger rows that
share an id are identical copies, so each ledger is reduced to one row per id
first, keeping only the columns the report needs. Aggregates are computed on the
ledgers *before* they are joined to projects or stages: the joins then see one
row per key, and partial (map-side) aggregation collapses hot projects before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteworks.functions.expr import (
    distinct_by,
    first_rows,
    one_row,
    left_join_spread,
    restrict,
    newest_first,
    oldest_first,
    percent_half_away,
    sum_or_zero,
)
from siteworks.model import MONEY, TOTAL
from siteworks.sources.tables import Tables

LEDGERS = {"depenses": "categorie", "revenus": "source"}


def _entries(t: Tables, ledger: str, *cols: str) -> DataFrame:
    """One row per ledger entry id, with the given columns."""
    return distinct_by(t.get(ledger), "id", *cols)


def _ledger_totals(t: Tables, ledger: str, key: str, total: str, count: str) -> DataFrame:
    return (
        _entries(t, ledger, key, "montant")
        .groupBy(key)
        .agg(sum_or_zero(F.col("montant")).alias(total), F.count(F.lit(1)).alias(count))
    )


def _budget_columns(alloue: Column, utilise: Column, revenu: Column) -> list[Column]:
    return [
        alloue.alias("alloue"),
        utilise.alias("utilise"),
        revenu.alias("revenu"),
        (revenu - utilise).cast(TOTAL).alias("solde"),
        (alloue - utilise).cast(TOTAL).alias("reste"),
        percent_half_away(utilise, alloue).alias("pourcentage_utilise"),
    ]


def _breakdown(t: Tables, ledger: str, key: str, n: str, total: str, largest: str) -> DataFrame:
    return (
        _entries(t, ledger, "chantier_id", key, "montant")
        .groupBy("chantier_id", key)
        .agg(
            F.count(F.lit(1)).alias(n),
            sum_or_zero(F.col("montant")).alias(total),
            F.coalesce(F.max("montant"), F.lit(0)).cast(MONEY).alias(largest),
        )
    )


def project_expense_breakdown(t: Tables, ids=None) -> DataFrame:
    """Per project and category: entry count, total (NULL as 0) and largest amount."""
    return restrict(_breakdown(t, "depenses", "categorie", "nb_depenses", "total_depenses", "max_depense"), "chantier_id", ids)


def project_revenue_breakdown(t: Tables, ids=None) -> DataFrame:
    """Per project and source: entry count, total (NULL as 0) and largest amount."""
    return restrict(_breakdown(t, "revenus", "source", "nb_revenus", "total_revenus", "max_revenu"), "chantier_id", ids)


def project_expense_stats(t: Tables, ids=None) -> DataFrame:
    """Per project and category: total (NULL when every amount is NULL) and count."""
    return (
        restrict(_entries(t, "depenses", "chantier_id", "categorie", "montant"), "chantier_id", ids)
        .groupBy("chantier_id", "categorie")
        .agg(F.sum("montant").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("count"))
    )


def _breakdown_lists(t: Tables, ledger: str, ids) -> DataFrame:
    """Per project: the ledger's breakdown as a sorted list, with the total and count.

    The total and count are sums over the breakdown rows, so one copy-removing
    shuffle of the ledger serves both the list and the totals.
    """
    if ledger == "depenses":
        rows = project_expense_breakdown(t, ids)
        fields, total, n, name = ["categorie", "nb_depenses", "total_depenses", "max_depense"], "utilise", "nb_depenses", "depenses_par_categorie"
    else:
        rows = project_revenue_breakdown(t, ids)
        fields, total, n, name = ["source", "nb_revenus", "total_revenus", "max_revenu"], "revenu", "nb_revenus", "revenus_par_source"
    # One element per category or source, sorted by it (NULL first) so the
    # document is the same on every run.
    return rows.groupBy("chantier_id").agg(
        F.sum(fields[2]).cast(TOTAL).alias(total),
        F.sum(fields[1]).cast("bigint").alias(n),
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name),
    )


def project_budget(t: Tables, nested: bool = False, ids=None) -> DataFrame:
    """Budget use and balance of every project.

    alloue is the first non-NULL of budget_total, budget and 0 (a budget_total of
    0 hides budget); utilise and revenu sum the ledgers; pourcentage_utilise is
    100 * utilise / alloue, rounded half away from zero, 0 unless alloue > 0.
    With ``nested`` the per-category and per-source breakdowns are added as lists
    (and the totals are taken from them). ``ids`` restricts the projects (None: all).
    """
    projects = restrict(
        t.chantiers.select(
            F.col("id").alias("chantier_id"),
            F.coalesce("budget_total", "budget", F.lit(0).cast(MONEY)).cast(MONEY).alias("alloue"),
        ),
        "chantier_id", ids,
    )
    if nested:
        spent = _breakdown_lists(t, "depenses", ids)
        earned = _breakdown_lists(t, "revenus", ids)
    else:
        spent = _ledger_totals(t, "depenses", "chantier_id", "utilise", "nb_depenses")
        earned = _ledger_totals(t, "revenus", "chantier_id", "revenu", "nb_revenus")
    zero = F.lit(0).cast(TOTAL)
    joined = projects.join(spent, "chantier_id", "left").join(earned, "chantier_id", "left")
    utilise = F.coalesce("utilise", zero)
    revenu = F.coalesce("revenu", zero)
    columns = [
        "chantier_id",
        *_budget_columns(F.col("alloue"), utilise, revenu),
        F.coalesce("nb_depenses", F.lit(0)).cast("bigint").alias("nb_depenses"),
        F.coalesce("nb_revenus", F.lit(0)).cast("bigint").alias("nb_revenus"),
    ]
    if nested:
        lists = spent.schema["depenses_par_categorie"].dataType, earned.schema["revenus_par_source"].dataType
        columns += [
            F.coalesce("depenses_par_categorie", F.array().cast(lists[0])).alias("depenses_par_categorie"),
            F.coalesce("revenus_par_source", F.array().cast(lists[1])).alias("revenus_par_source"),
        ]
    return joined.select(*columns)


def stage_budget(t: Tables, fanout: bool = False, ids=None) -> DataFrame:
    """Expense and revenue totals, distinct entry counts and balance of every stage.

    Entries count by etape_id alone. With ``fanout`` the totals reproduce the
    tracking service's inflated figures, where joining both ledgers to the stage
    before summing multiplies each total by the other ledger's entry count.
    ``ids`` restricts the stages (None: all).
    """
    return _stage_totals(t, fanout, ids).select("id", "etape", "chantier", *STAGE_TOTALS)


STAGE_TOTALS = ["total_depenses", "total_revenus", "nb_depenses", "nb_revenus", "solde"]


def _stage_totals(t: Tables, fanout: bool = False, ids=None) -> DataFrame:
    """The columns of the stage report with each stage's project and place in it."""
    spent = _ledger_totals(t, "depenses", "etape_id", "e", "nd").where(F.col("etape_id").isNotNull())
    earned = _ledger_totals(t, "revenus", "etape_id", "r", "nr").where(F.col("etape_id").isNotNull())
    names = t.chantiers.select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier"))
    stages = t.etapes.select(
        F.col("id").alias("etape_id"), F.col("titre").alias("etape"), "chantier_id", "ordre", "created_at"
    )
    zero = F.lit(0).cast(TOTAL)
    joined = (
        stages.join(names, "chantier_id", "left")
        .join(spent, "etape_id", "left")
        .join(earned, "etape_id", "left")
    )
    e, r = F.coalesce("e", zero), F.coalesce("r", zero)
    nd = F.coalesce("nd", F.lit(0)).cast("bigint")
    nr = F.coalesce("nr", F.lit(0)).cast("bigint")
    if fanout:
        e = (e * F.greatest(nr, F.lit(1))).cast(TOTAL)
        r = (r * F.greatest(nd, F.lit(1))).cast(TOTAL)
    return restrict(joined, "etape_id", ids).select(
        F.col("etape_id").alias("id"),
        "etape",
        "chantier",
        "chantier_id",
        "ordre",
        "created_at",
        e.alias("total_depenses"),
        r.alias("total_revenus"),
        nd.alias("nb_depenses"),
        nr.alias("nb_revenus"),
        (r - e).cast(TOTAL).alias("solde"),
    )


def stage_budget_for_project(t: Tables) -> DataFrame:
    """Each project's stages in page order with their budgets, and the totals over them.

    A list holds one project's stages, by ordre, creation time and id (NULL last).
    Entries without a stage are in no total.
    """
    keys = [F.col("ordre").isNull(), F.col("ordre"), F.col("created_at").isNull(), F.col("created_at"), F.col("id")]
    sums = ["total_depenses", "total_revenus", "solde"]
    stages = _stage_totals(t).groupBy("chantier_id").agg(
        _ordered_list(keys, ["id", "etape", *STAGE_TOTALS], "etapes"), *[F.sum(c).alias(c) for c in sums])
    projects = t.chantiers.select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier"))
    none = F.array().cast(stages.schema["etapes"].dataType)
    return projects.join(stages, "chantier_id", "left").select(
        "chantier_id", "chantier", F.coalesce("etapes", none).alias("etapes"),
        *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in sums])


def project_cash_curve(t: Tables) -> DataFrame:
    """Each project's expenses and revenues by month, their running totals and what remains of the budget.

    Months without entries are not filled; undated entries form a last month of
    their own. Entries are summed by month first, so a running total passes over
    one row a month, however many entries a project has.
    """
    spent, earned = (_entries(t, ledger, "chantier_id", "date", "montant").select(
        "chantier_id", F.trunc("date", "month").alias("mois"), F.lit(ledger).alias("registre"), "montant")
        for ledger in ("depenses", "revenus"))
    months = spent.unionByName(earned).groupBy("chantier_id", "mois").agg(*[
        sum_or_zero(F.when(F.col("registre") == ledger, F.col("montant"))).alias(ledger) for ledger in ("depenses", "revenus")])
    projects = t.chantiers.select(
        F.col("id").alias("chantier_id"), F.coalesce("budget_total", "budget", F.lit(0)).alias("alloue"))
    so_far = Window.partitionBy("chantier_id").orderBy(oldest_first("mois"))
    running = months.join(projects, "chantier_id").select(
        "*", *[F.sum(c).over(so_far).cast(TOTAL).alias(f"cumul_{c}") for c in ("depenses", "revenus")])
    return running.select(
        "chantier_id", "mois", "depenses", "revenus", "cumul_depenses", "cumul_revenus",
        (F.col("cumul_revenus") - F.col("cumul_depenses")).cast(TOTAL).alias("solde"),
        (F.col("alloue") - F.col("cumul_depenses")).cast(TOTAL).alias("reste"))


def _portfolio_by(t: Tables, ledger: str, key: str) -> DataFrame:
    return (
        _entries(t, ledger, key, "montant")
        .groupBy(key)
        .agg(F.sum("montant").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("nb"))
    )


def expenses_by_category(t: Tables) -> DataFrame:
    """Portfolio-wide expense total and count per category, largest total first."""
    return _portfolio_by(t, "depenses", "categorie").orderBy(
        newest_first("total"), F.col("categorie").asc_nulls_first()
    )


def revenues_by_source(t: Tables) -> DataFrame:
    """Portfolio-wide revenue total and count per source, largest total first."""
    return _portfolio_by(t, "revenus", "source").orderBy(
        newest_first("total"), F.col("source").asc_nulls_first()
    )


def cash_movements(t: Tables) -> DataFrame:
    """Both ledgers as one list of (type, id, date, montant), duplicates of amount kept."""
    exp = _entries(t, "depenses", "date", "montant").select(F.lit("depense").alias("type"), "id", "date", "montant")
    rev = _entries(t, "revenus", "date", "montant").select(F.lit("revenu").alias("type"), "id", "date", "montant")
    return exp.unionByName(rev)


def monthly_totals(t: Tables) -> DataFrame:
    """Expense and revenue totals of every calendar month with entries (NULL date: one group)."""
    return (
        cash_movements(t)
        .groupBy(F.trunc("date", "month").alias("mois"))
        .agg(
            sum_or_zero(F.when(F.col("type") == "depense", F.col("montant"))).alias("depenses"),
            sum_or_zero(F.when(F.col("type") == "revenu", F.col("montant"))).alias("revenus"),
        )
    )


def monthly_cash_trend(t: Tables, months: int = 12) -> DataFrame:
    """The latest ``months`` calendar months that have entries, newest first.

    Gaps are not filled and today's date plays no part; the NULL-date group ranks
    above every month.
    """
    return monthly_totals(t).orderBy(newest_first("mois")).limit(months)


def _top_entries(t: Tables, ledger: str, k: int) -> DataFrame:
    cols = ["id", "chantier_id", "etape_id", "description", "montant", LEDGERS[ledger], "date"]
    order = [newest_first("montant"), F.col("id")]
    best = first_rows(t.get(ledger).select(*cols), k, order).orderBy(*order).limit(k)
    # Names are looked up for the k chosen entries only.
    chosen = F.broadcast(best.select(F.col("chantier_id").alias("id")).distinct())
    names = t.chantiers.join(chosen, "id", "left_semi").select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier"))
    return best.join(names, "chantier_id", "left").select(*cols, "chantier").orderBy(*order)


def top_expenses(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` largest expenses (NULL amounts rank first) with their project's name."""
    return _top_entries(t, "depenses", k)


def top_revenues(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` largest revenues (NULL amounts rank first) with their project's name."""
    return _top_entries(t, "revenus", k)


def _ordered_list(keys: list[Column], fields: list[str], name: str) -> Column:
    """Aggregate rows into one list sorted by ``keys`` (a global agg over a small result)."""
    sort_struct = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], F.struct(*fields).alias("v"))
    return F.transform(F.sort_array(F.collect_list(sort_struct)), lambda s: s["v"]).alias(name)


def finance_report(t: Tables, k: int = 5, months: int = 12) -> DataFrame:
    """One-row portfolio report: category and source totals, top entries, trend, totals.

    Each part is aggregated first (one row per category, source, month or top
    entry), so the final single-row lists hold small results only.
    """

    def by_total(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
        keys = [F.col("total").isNotNull().cast("int"), -F.col("total"), F.col(key).isNotNull().cast("int"), F.col(key)]
        return df.agg(_ordered_list(keys, fields, name), F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("sum"))

    cats = by_total(_portfolio_by(t, "depenses", "categorie"), "categorie", ["categorie", "total", "nb"], "depenses_par_categorie")
    srcs = by_total(_portfolio_by(t, "revenus", "source"), "source", ["source", "total", "nb"], "revenus_par_source")

    def top_list(df: DataFrame, key: str, name: str) -> DataFrame:
        keys = [F.col("montant").isNotNull().cast("int"), -F.col("montant"), F.col("id")]
        fields = ["id", "chantier_id", "etape_id", "description", "montant", key, "date", "chantier"]
        return df.agg(_ordered_list(keys, fields, name))

    top_exp = top_list(top_expenses(t, k), "categorie", "top_5_depenses")
    top_rev = top_list(top_revenues(t, k), "source", "top_5_revenus")
    trend_rows = monthly_cash_trend(t, months)
    trend = trend_rows.agg(
        _ordered_list(
            [F.col("mois").isNotNull().cast("int"), F.datediff(F.lit("2000-01-01").cast("date"), F.col("mois"))],
            ["mois", "depenses", "revenus"],
            "tendance_mensuelle",
        )
    )
    return (
        one_row(
            cats.withColumnRenamed("sum", "total_depenses"),
            srcs.withColumnRenamed("sum", "total_revenus"),
            top_exp,
            top_rev,
            trend,
        )
        .select(
            "depenses_par_categorie", "revenus_par_source", "top_5_depenses", "top_5_revenus",
            "tendance_mensuelle", "total_depenses", "total_revenus",
        )
    )


def _listing(t: Tables, ledger: str, filters: dict[str, object]) -> DataFrame:
    key = LEDGERS[ledger]
    entries = _entries(t, ledger, "chantier_id", "etape_id", "description", "montant", key, "date")
    for column, value in filters.items():
        if value is not None and value != "":
            entries = entries.where(F.col(column) == F.lit(value))
    names = t.chantiers.select(F.col("id").alias("chantier_id"), F.col("nom").alias("chantier"))
    titles = t.etapes.select(F.col("id").alias("etape_id"), F.col("titre").alias("etape"))
    # Entries without a stage are common: keep them off a single NULL-key partition.
    return (
        left_join_spread(entries.join(names, "chantier_id", "left"), titles, "etape_id", "etape_id")
        .select("id", "chantier_id", "etape_id", "description", "montant", key, "date", "chantier", "etape")
        .orderBy(newest_first("date"), "id")
    )


def expense_ledger(t: Tables, chantier_id=None, etape_id=None, categorie=None) -> DataFrame:
    """Expenses with project name and stage title, optionally filtered, newest first.

    A NULL or empty filter value means no filter; given ones must all match.
    """
    return _listing(t, "depenses", {"chantier_id": chantier_id, "etape_id": etape_id, "categorie": categorie})


def revenue_ledger(t: Tables, chantier_id=None, source=None) -> DataFrame:
    """Revenues with project name and stage title, optionally filtered, newest first."""
    return _listing(t, "revenus", {"chantier_id": chantier_id, "source": source})


def project_expense_listing(t: Tables, ids=None) -> DataFrame:
    """Every project's expenses, newest first, each carrying its project's total.

    The per-project total is aggregated separately and joined back, instead of a
    window partitioned by project: a project holding a large share of the entries
    is then summed by many tasks, not sorted by one.
    """
    cols = ["chantier_id", "etape_id", "description", "montant", "categorie", "date"]
    entries = restrict(_entries(t, "depenses", *cols), "chantier_id", ids)
    totals = entries.groupBy("chantier_id").agg(sum_or_zero(F.col("montant")).alias("total"))
    return (
        entries.join(totals, "chantier_id", "left")
        .select("id", *cols, "total")
        .orderBy("chantier_id", newest_first("date"), "id")
    )
