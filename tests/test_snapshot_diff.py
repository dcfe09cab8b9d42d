"""Differences between two snapshots of a ledger, worked out by hand and for random changes."""

import random

from siteworks.operators.snapshot_diff import changed_rows, compare_snapshots, differing_ranges
from siteworks.session import staging
from tests.frames import D, bundle, table


def entry(i, **values):
    return {"id": i, "chantier_id": 1, "etape_id": None, "montant": D("5.00"), "description": "a"} | values


def compared(spark, old, new):
    t = bundle(spark, chantiers=[{"id": 1, "nom": "a", "adresse": "x"}], etapes=[{"id": 4, "chantier_id": 1, "titre": "t"}])
    with staging(spark):
        rows = compare_snapshots(table(spark, "depenses", old), table(spark, "depenses", new), t, "depenses").collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.changement, r.colonnes, r.fautes) for r in rows}


def test_changes_by_hand(spark):
    old = [entry(1), entry(1), entry(2), entry(3), entry(4, chantier_id=9), entry(5, montant=None), entry(6, etape_id=4),
           entry(7, chantier_id=5, etape_id=None), entry(8, chantier_id=9)]
    new = [entry(1), entry(3, montant=None, description=None), entry(4, chantier_id=8), entry(5), entry(6, etape_id=5),
           entry(7, chantier_id=None, etape_id=5), entry(8, chantier_id=9, description="b"),
           entry(5000, chantier_id=7, montant=None), entry(5001), entry(5001)]
    assert compared(spark, old, new) == {
        2: ("retrait", [], []),
        3: ("modification", ["description", "montant"], ["montant"]),
        4: ("modification", ["chantier_id"], []),
        5: ("modification", ["montant"], []),
        6: ("modification", ["etape_id"], ["etape_id"]),
        7: ("modification", ["chantier_id", "etape_id"], ["etape_id"]),
        8: ("modification", ["description"], []),
        5000: ("ajout", [], ["chantier_id", "montant"]),
        5001: ("ajout", [], []),
    }


def test_a_snapshot_equals_itself(spark):
    rows = [entry(1), entry(1), entry(2, montant=None)]
    assert compared(spark, rows, rows[::-1]) == {} and compared(spark, [], []) == {}


def test_only_ranges_that_differ_are_compared(spark):
    rng = random.Random(1)
    old = {i: entry(i, description=rng.choice("abc")) for i in range(0, 40000, 7)}
    changed = rng.sample(sorted(old), 5)
    new = old | {i: old[i] | {"description": "d"} for i in changed}
    frames = [table(spark, "depenses", list(rows.values())) for rows in (old, new)]
    assert {r.plage for r in differing_ranges(*frames).collect()} == {i >> 10 for i in changed}
    assert sorted(r.id for r in changed_rows(*frames).collect()) == sorted(changed)
