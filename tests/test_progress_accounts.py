"""Hand-worked cases of progress, feeds, search and account operators."""

import datetime as dt

from siteworks.operators import activity, projects, search
from tests.frames import bundle


def test_progression_in_binary_doubles(spark):
    stages = []
    sid = 0
    for project, (done, total) in enumerate([(1, 8), (2, 3), (23, 40)], start=1):
        for i in range(total):
            sid += 1
            stages.append({"id": sid, "chantier_id": project, "titre": "s", "statut": "termine" if i < done else "en_cours"})
    t = bundle(spark, chantiers=[{"id": i, "nom": "p", "adresse": "a"} for i in range(1, 5)], etapes=stages)
    got = {r.chantier_id: r.progression for r in projects.project_progress(t).collect()}
    assert got == {1: 13, 2: 67, 3: 57, 4: 0}


def test_null_status_counts_in_total_only(spark):
    t = bundle(spark, chantiers=[{"id": 1, "nom": "p", "adresse": "a"}],
               etapes=[{"id": 1, "chantier_id": 1, "titre": "s", "statut": "termine"}, {"id": 2, "chantier_id": 1, "titre": "s"}])
    r = projects.project_progress(t).collect()[0]
    assert (r.total, r.termine, r.progression) == (2, 1, 50)


def test_dashboard_on_empty_tables(spark):
    rows = projects.portfolio_dashboard(bundle(spark)).collect()
    assert len(rows) == 1 and all(v == 0 for v in rows[0])


def test_crew_sorted_by_id_and_empty_list(spark):
    t = bundle(
        spark,
        etapes=[{"id": 1, "chantier_id": 1, "titre": "a"}, {"id": 2, "chantier_id": 1, "titre": "b"}],
        intervenants=[{"id": 3, "nom": "x", "prenom": "y"}, {"id": 7, "nom": "z", "prenom": "w"}],
        etape_intervenants=[{"etape_id": 2, "intervenant_id": 7}, {"etape_id": 2, "intervenant_id": 3},
                            {"etape_id": 2, "intervenant_id": 99}],
    )
    got = {r.id: [c.id for c in r.intervenants] for r in projects.stages_with_crew(t).collect()}
    assert got == {1: [], 2: [3, 7]}


def test_unread_among_fifty_newest(spark):
    base = dt.datetime(2026, 1, 1)
    notes = [{"id": i, "utilisateur_id": 1, "lu": True, "created_at": base + dt.timedelta(hours=i)} for i in range(55)]
    for i in range(5):
        notes[i]["lu"] = False  # the five oldest, outside the newest fifty
    notes[54]["lu"] = None
    t = bundle(spark, utilisateurs=[{"id": 1, "nom": "n", "prenom": "p", "email": "e"}, {"id": 2, "nom": "n", "prenom": "p", "email": "f"}],
               notifications=notes + notes[:3])
    got = {r.utilisateur_id: r.non_lues for r in activity.unread_notification_counts(t).collect()}
    assert got == {1: 1, 2: 0}
    latest = activity.latest_notifications(t).collect()
    assert len(latest) == 50 and sorted(r.rang for r in latest) == list(range(1, 51))


def test_search_case_folding_and_wildcards(spark):
    t = bundle(spark, chantiers=[{"id": 1, "nom": "École", "adresse": "a"}])
    hits = {q: search.search_projects(t, q).count() for q in ["éc", "ec", "c_l", "c\\o", "É"]}
    assert hits == {"éc": 1, "ec": 0, "c_l": 1, "c\\o": 1, "É": 0}


def test_global_search_total_counts_returned_rows(spark):
    t = bundle(
        spark,
        chantiers=[{"id": i, "nom": f"nord {i}", "adresse": "a"} for i in range(1, 13)],
        etapes=[{"id": 1, "chantier_id": 1, "titre": "Nord"}],
    )
    rows = search.global_search(t, "nord").collect()
    assert len(rows) == 11 and {r.total for r in rows} == {11}
