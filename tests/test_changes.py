"""Change jobs on small request logs built in the tests.

The accounts and request bodies below are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from siteworks.operators import admin, deletes
from siteworks.operators.sequence import carry_forward
from tests.frames import T0, bundle

USERS = [
    {"id": 1, "nom": "Admin", "prenom": "A", "email": "admin@x.example", "role": "admin", "statut": "actif"},
    {"id": 2, "nom": "Chef", "prenom": "C", "email": "chef@x.example", "role": "chef_chantier", "statut": "actif"},
    {"id": 3, "nom": "User", "prenom": "U", "email": "user@x.example", "role": "utilisateur", "statut": "actif"},
    {"id": 4, "nom": "Susp", "prenom": "S", "email": "susp@x.example", "role": "admin", "statut": "suspendu"},
    {"id": 5, "nom": "Wait", "prenom": "W", "email": "wait@x.example", "role": "utilisateur", "statut": "en_attente"},
]
PROJECTS = [{"id": 10, "nom": "p", "adresse": "a", "createur_id": 2}]


def req(seq, method, path, body=None, actor=1, ctype="application/json"):
    return {"seq": seq, "received_at": T0 + dt.timedelta(minutes=seq), "actor_id": actor, "method": method,
            "path": path, "content_type": ctype if body is not None else None, "body": body}


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_account_jobs(spark):
    log = [
        req(1, "POST", "/api/admin/approuver/4"),
        req(2, "POST", "/api/admin/approuver/5"),
        req(3, "POST", "/api/admin/approuver/5"),
        req(4, "PUT", "/api/admin/reactiver/4"),
        req(5, "PUT", "/api/admin/suspendre/1"),
        req(6, "PUT", "/api/admin/role/1", '{"role": "utilisateur"}'),
        req(7, "PUT", "/api/admin/role/3", '{"role": "chef_chantier"}'),
        req(8, "PUT", "/api/admin/role/3", '{"role": "boss"}'),
    ]
    t = bundle(spark, utilisateurs=USERS, api_requests=log)
    approve = by_seq(admin.approve_users(t).result)
    assert approve[1].motif == "deja_traite" and approve[2].statut == "actif" and approve[3].motif == "deja_traite"
    assert by_seq(admin.reactivate_users(t).result)[4].statut == "actif"
    assert by_seq(admin.suspend_users(t).result)[5].motif == "soi_meme"
    roles = by_seq(admin.change_user_roles(t).result)
    assert roles[6].motif == "soi_meme" and roles[7].role == "chef_chantier" and roles[8].motif == "role_invalide"


def test_delete_users_rules(spark):
    log = [req(1, "DELETE", "/api/admin/utilisateurs/1"), req(2, "DELETE", "/api/admin/utilisateurs/2"),
           req(3, "POST", "/api/admin/rejeter/5"), req(4, "DELETE", "/api/admin/utilisateurs/5")]
    changes = deletes.delete_users(bundle(spark, utilisateurs=USERS, chantiers=PROJECTS, api_requests=log))
    out = by_seq(changes.result)
    assert [out[s].motif for s in (1, 2, 3, 4)] == ["soi_meme", "reference", None, "introuvable"]
    assert sorted(r.id for r in changes.tables["utilisateurs"].collect()) == [1, 2, 3, 4]


def test_carry_forward_equals_brute_force(spark):
    import random

    random.seed(7)
    rows = [(k, s, random.choice([None, None, random.randint(0, 99)])) for s in range(1, 400) for k in [s % 3]]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v bigint")
    got = {(r.k, r.seq): r.v_so_far for r in carry_forward(df, "k", "seq", ["v"], block=16).collect()}
    last = {}
    for k, s, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            last[k] = v
        assert got[(k, s)] == last.get(k)


def test_project_policy_decisions(spark):
    from siteworks.operators.access import policy_decisions

    t = bundle(spark, utilisateurs=USERS, chantiers=PROJECTS)
    asks = spark.createDataFrame(
        [(1, 1, "chantier", 99), (2, 2, "chantier", 99), (3, 4, "chantier", 10), (4, 3, "admin", None),
         (5, 2, "admin_ou_chef", None), (6, 77, "tous", None), (7, 3, "chantier", 10)],
        "seq bigint, user_id bigint, policy string, chantier_id bigint",
    )
    got = {r.seq: r.decision for r in policy_decisions(t, asks).collect()}
    assert got == {1: 200, 2: 404, 3: 403, 4: 403, 5: 200, 6: 401, 7: 200}


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=300),
    st.integers(1, 64),
)
def test_carry_forward_any_block_size(spark, events, block):
    # Generated events; key 0 is made hot by mapping most keys onto it.
    rows = [(0 if k < 2 else 1, seq, v) for seq, (k, v) in enumerate(events, start=1)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v bigint")
    got = {(r.k, r.seq): r.v_so_far for r in carry_forward(df, "k", "seq", ["v"], block=block).collect()}
    last = {}
    for k, s, v in rows:
        if v is not None:
            last[k] = v
        assert got[(k, s)] == last.get(k)
