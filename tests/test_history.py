"""Project versions and the state behind ledger entries, against plain Python."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from siteworks.operators import history
from tests.frames import bundle


def put(seq, project, day, hour=0, **body):
    """A made-up update request."""
    return {"seq": seq, "received_at": dt.datetime(2026, 1, day, hour), "actor_id": 1, "method": "PUT", "path": f"/api/chantiers/{project}",
            "content_type": "application/json", "body": json.dumps(body)}


def test_versions_by_hand(spark):
    t = bundle(
        spark, utilisateurs=[{"id": 1, "statut": "actif", "role": "utilisateur"}],
        chantiers=[{"id": 1, "nom": "a", "adresse": "b", "statut": "en_cours", "budget": D(5)}, {"id": 2, "nom": "c", "adresse": "d", "budget_total": D(7)}],
        api_requests=[put(1, 1, 5, nom="n", adresse="x", statut="termine"), put(2, 1, 3, nom="late", adresse="x", budget=9),
                      put(3, 1, 6, nom="refused"), put(4, 1, 7, nom="n", adresse="x"), put(5, 8, 1, nom="n", adresse="x")],
        depenses=[{"id": i, "chantier_id": p, "date": d and dt.date(2026, 1, d)} for i, p, d in
                  [(1, 1, 4), (1, 1, 4), (2, 1, 5), (3, 1, 6), (4, 1, 7), (5, 2, 7), (6, 9, 7), (7, 1, None)]],
        revenus=[{"id": 1, "chantier_id": 1, "date": dt.date(1990, 1, 1), "montant": D(3)}])
    day = lambda n: n and dt.datetime(2026, 1, n)
    rows = sorted((r.chantier_id, r.version, r.seq, r.debut, r.fin, r.nom, r.budget) for r in history.project_history(t).collect())
    assert rows == [(1, 1, None, None, day(5), "a", 5), (1, 2, 1, day(5), day(5), "n", None), (1, 3, 2, day(5), day(7), "late", 9),
                    (1, 4, 4, day(7), None, "n", None), (2, 1, None, None, None, "c", None)]
    found = {(r.registre, r.id): (r.version, r.statut, r.alloue) for r in history.ledger_with_project_state(t).collect()}
    # An update at midnight belongs to the new day, so the day before does not see it.
    assert found == {("depense", 1): (1, "en_cours", 5), ("depense", 2): (3, None, 9), ("depense", 3): (3, None, 9),
                     ("depense", 4): (4, None, 0), ("depense", 5): (1, None, 7), ("depense", 6): (None,) * 3,
                     ("depense", 7): (None,) * 3, ("revenu", 1): (1, "en_cours", 5)}
