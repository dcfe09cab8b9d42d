"""Runnable jobs: each takes a session and the folder holding the tracking
tables, and returns the job's result as a DataFrame.

Read jobs return their plan unexecuted. Change jobs compute their decisions,
then write the result rows, the new snapshots of every affected table, the
quarantine of refused requests and any purge list to a fresh run folder under
the session's checkpoint folder, and return the written result. Nothing that is
being read is ever overwritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.operators import accounts, activity, crews, files, finance, history, ledger_checks, projects, search
from siteworks.operators.access import access_decisions as _access_decisions
from siteworks.operators.access import project_access_audit as _project_access_audit
from siteworks.operators.changes import ChangeSet
from siteworks.session import checkpoint_root, materialize, run_folder, staging
from siteworks.sources.tables import Tables, load_tables, read_snapshot, table_path, write_snapshot

# Term used by the search jobs when run over a whole table set.
DEFAULT_TERM = "nord"
# Outputs of a change job written at the same time.
WRITERS = 4


def _read(fn: Callable[[Tables], DataFrame], doc: str | None = None) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(load_tables(spark, root))

    job.__doc__ = doc or fn.__doc__
    return job


def write_change_set(spark: SparkSession, job: str, changes: ChangeSet) -> tuple[str, DataFrame]:
    """Write every output of a change job to a new run folder; return it and the result.

    The outputs are independent Spark jobs, so they are submitted side by side
    from a few driver threads and share the executors.
    """
    folder = run_folder(spark, job)
    writes = [(changes.result, folder, "resultat")]
    writes += [(df, f"{folder}/snapshot", name) for name, df in changes.tables.items()]
    if changes.quarantine is not None:
        writes.append((changes.quarantine, folder, "quarantaine"))
    if changes.purge is not None:
        writes.append((changes.purge, folder, "purge"))
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        for done in [pool.submit(write_snapshot, *w) for w in writes]:
            done.result()
    return folder, read_snapshot(spark, folder, "resultat")


def _change(job_name: str, fn: Callable[[Tables], ChangeSet]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        # Decided changes are staged once, feed every output, and are released
        # when all outputs are written.
        with staging(spark):
            return write_change_set(spark, job_name, fn(load_tables(spark, root)))[1]

    job.__doc__ = fn.__doc__
    return job


# Finance
project_budget = _read(finance.project_budget)
project_budget_detail = _read(
    lambda t: finance.project_budget(t, nested=True),
    "Each project's budget with its expense breakdown by category and revenue breakdown by source as lists.",
)
project_expense_breakdown = _read(finance.project_expense_breakdown)
project_revenue_breakdown = _read(finance.project_revenue_breakdown)
project_expense_stats = _read(finance.project_expense_stats)
stage_budget = _read(finance.stage_budget)
stage_budget_fanout = _read(
    lambda t: finance.stage_budget(t, fanout=True),
    "Stage totals as the tracking service reports them: each ledger multiplied by the other's entry count.",
)
stage_budget_for_project = _read(finance.stage_budget_for_project)
project_cash_curve = _read(finance.project_cash_curve)
expenses_by_category = _read(finance.expenses_by_category)
revenues_by_source = _read(finance.revenues_by_source)
monthly_cash_trend = _read(finance.monthly_cash_trend)
finance_report = _read(finance.finance_report)
top_expenses = _read(finance.top_expenses)
top_revenues = _read(finance.top_revenues)
cash_movements = _read(finance.cash_movements)
expense_ledger = _read(finance.expense_ledger)
revenue_ledger = _read(finance.revenue_ledger)
project_expense_listing = _read(finance.project_expense_listing)

# Progress and listings
project_progress = _read(projects.project_progress)
portfolio_dashboard = _read(projects.portfolio_dashboard)
requested_projects = _read(projects.requested_projects)
list_projects = _read(projects.list_projects)
stages_with_crew = _read(projects.stages_with_crew)
list_contractors = _read(projects.list_contractors)
crew_calendar = _read(crews.crew_calendar)
contractor_sheets = _read(crews.contractor_sheets)
merge_contractors = _change("merge_contractors", crews.merge_contractors)

# Activity
stage_photos = _read(activity.stage_photos)
stage_comments = _read(activity.stage_comments)
latest_notifications = _read(activity.latest_notifications)
unread_notification_counts = _read(activity.unread_notification_counts)

# Search
search_projects = _read(
    lambda t: search.search_projects(t, DEFAULT_TERM),
    "The ten projects with the smallest ids whose name, address or description contains the term.",
)
search_stages = _read(
    lambda t: search.search_stages(t, DEFAULT_TERM),
    "The ten stages of existing projects with the smallest ids whose title or description contains the term.",
)
search_contractors = _read(
    lambda t: search.search_contractors(t, DEFAULT_TERM),
    "The ten contractors with the smallest ids whose name, first name, role or company contains the term.",
)
global_search = _read(
    lambda t: search.global_search(t, DEFAULT_TERM),
    "The three searches together, tagged by entity, with the number of rows returned.",
)

# Accounts
list_users = _read(accounts.list_users)
pending_users = _read(accounts.pending_users)
user_status_counts = _read(accounts.user_status_counts)
masked_user_emails = _read(accounts.masked_user_emails)
login_eligibility = _read(accounts.login_eligibility)
match_accounts = _read(accounts.match_accounts)
access_decisions = _read(_access_decisions)
project_access_audit = _read(_project_access_audit)


def parse_api_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed change records of the request log; unparsable bodies go to quarantine."""
    from siteworks.sources.requests import request_records

    records, quarantine = request_records(load_tables(spark, root).api_requests)
    folder = run_folder(spark, "parse_api_requests")
    write_snapshot(records, folder, "requetes")
    write_snapshot(quarantine, folder, "quarantaine")
    return read_snapshot(spark, folder, "requetes")


def standardise_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Both ledgers as one with unified categories; entries with faults are written to a quarantine table."""
    folder = run_folder(spark, "standardise_ledgers")
    with staging(spark):
        entries = materialize(ledger_checks.standardise_ledgers(load_tables(spark, root)))
        sound = F.size("anomalies") == 0
        write_snapshot(entries.where(sound), folder, "registre")
        write_snapshot(entries.where(~sound), folder, "quarantaine")
    return read_snapshot(spark, folder, "registre").unionByName(read_snapshot(spark, folder, "quarantaine"))


def _stored(name: str, fn: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A report over decided requests, written as a table before what it staged is released."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        folder = run_folder(spark, name)
        with staging(spark):
            write_snapshot(fn(load_tables(spark, root)), folder, name)
        return read_snapshot(spark, folder, name)

    job.__doc__ = fn.__doc__
    return job


project_history = _stored("project_history", history.project_history)
ledger_with_project_state = _stored("ledger_with_project_state", history.ledger_with_project_state)


def repeated_ledger_posts(spark: SparkSession, root: str) -> DataFrame:
    """Expenses and revenues booked again because the same post came twice within a minute."""
    folder = run_folder(spark, "repeated_ledger_posts")
    with staging(spark):
        write_snapshot(ledger_checks.repeated_ledger_posts(load_tables(spark, root)), folder, "repetitions")
    return read_snapshot(spark, folder, "repetitions")


def photo_content(spark: SparkSession, root: str) -> DataFrame:
    """Every photo with the bytes of its stored file; photos without one are also written as a report."""
    photos = files.photo_content(load_tables(spark, root), spark.read.parquet(table_path(root, "uploads")))
    folder = run_folder(spark, "photo_content")
    write_snapshot(photos, folder, "photos")
    photos = read_snapshot(spark, folder, "photos")
    write_snapshot(photos.where(~F.col("trouve")).select("id", "etape_id", "url"), folder, "sans_fichier")
    return photos


def audit_stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Which stored files are used, and which hold the same picture; unused ones are also written as a purge list."""
    audit = files.audit_stored_files(load_tables(spark, root), spark.read.parquet(table_path(root, "uploads")))
    folder = run_folder(spark, "audit_stored_files")
    write_snapshot(audit, folder, "fichiers")
    audit = read_snapshot(spark, folder, "fichiers")
    write_snapshot(audit.where(~F.col("utilise")).select("id", "path"), folder, "purge")
    return audit


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    """The constraint report of all tracking tables, written as a table."""
    from siteworks.operators.quality import validate_constraints as report

    folder = run_folder(spark, "validate_constraints")
    with staging(spark):
        write_snapshot(report(load_tables(spark, root)), folder, "violations")
    return read_snapshot(spark, folder, "violations")


def create_table_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Create stored copies of all tracking tables, where absent, and report them."""
    from siteworks.sources.snapshots import create_table_snapshots as create

    # One target for each source folder, so a second run finds the tables of the first.
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return create(spark, root, f"{checkpoint_root(spark)}/siteworks/stored_tables/{source}")


def budget_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each project's budget page as a JSON document, also written as JSON lines."""
    from siteworks.sources.snapshots import budget_documents, export_json_lines

    docs = budget_documents(finance.project_budget(load_tables(spark, root), nested=True))
    folder = run_folder(spark, "budget_json_export")
    write_snapshot(docs, folder, "documents")
    docs = read_snapshot(spark, folder, "documents")
    export_json_lines(docs, f"{folder}/json")
    return docs


def stream_project_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-project ledger totals kept current by a stream over both ledgers."""
    from siteworks.streaming.ledger import run_totals_stream

    return run_totals_stream(spark, root, run_folder(spark, "stream_project_totals"), by="projet")


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger totals kept current by a stream over both ledgers."""
    from siteworks.streaming.ledger import run_totals_stream

    return run_totals_stream(spark, root, run_folder(spark, "stream_monthly_totals"), by="mois")


def stream_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Expense and revenue posts applied as the request log arrives as a stream."""
    from siteworks.streaming.ledger import run_ledger_ingest

    return run_ledger_ingest(spark, root, run_folder(spark, "stream_ledger_ingest"))


def stream_notification_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each user's fifty newest notifications, kept current while notifications and read marks arrive."""
    from siteworks.streaming.feed import run_notification_feed

    return run_notification_feed(spark, root, run_folder(spark, "stream_notification_feed"))
