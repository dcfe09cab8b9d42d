"""The replay of the whole request log, and each job of one kind, equal a plain Python run of one request after another."""

import copy
import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import parse_qsl

import pytest

from siteworks.model import SCHEMAS
from siteworks.operators import admin, replay
from siteworks.operators.replay import replay_request_log
from siteworks.operators.sequence import state_before
from siteworks.sources.tables import load_tables
from tests.frames import T0, bundle

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
PROJECT = ("non_commence", "en_cours", "termine", "suspendu")
LIMITS = {"nom": 100, "prenom": 100, "role": 100, "telephone": 20, "email": 150, "entreprise": 150, "specialite": 100}
ONCE = ("depenses", "revenus", "commentaires", "notifications")


def number(text):
    return Decimal(text) if text and NUMBER.fullmatch(text) else None


def money(text):
    value = number(text)
    return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def integer(text):
    return int(text) if text and re.fullmatch(r"[+-]?[0-9]+", text) else None


def day(text):
    return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None


def missing(text):
    return text in (None, "") or number(text) == 0


def unread(text, value):
    return text not in (None, "") and value is None


class Service:
    """The tracking service in memory: every handler changes the tables or returns a refusal."""

    def __init__(self, tables, actors=None):
        self.t = {name: {r["id"]: r for r in rows} if "id" in SCHEMAS[name].names else rows for name, rows in tables.items()}
        self.links = {(r["etape_id"], r["intervenant_id"]) for r in tables["etape_intervenants"]}
        self.top = {name: max(rows, default=0) for name, rows in self.t.items() if isinstance(rows, dict)}
        self.purge = []
        # Who sends requests: the accounts as they change, or fixed ones.
        self.actors = self.t["utilisateurs"] if actors is None else actors

    def run(self, req):
        path, method = req["path"], req["method"]
        ids = [int(n) for n in re.findall(r"[0-9]+", path)]
        route = method + " " + re.sub(r"[0-9]+", ":id", path)
        if route not in HANDLERS:
            return "refuse", "route", None
        if path != "/api/auth/register":
            actor = self.actors.get(req["actor_id"])
            ledger = path.startswith(("/api/budget/depenses", "/api/budget/revenus", "/api/depenses"))
            if (actor is None or actor["statut"] != "actif"
                    or (path.startswith("/api/admin/") and actor["role"] != "admin")
                    or (ledger and actor["role"] not in ("admin", "chef_chantier"))):
                return "refuse", "acces", None
        checks_body, handler = HANDLERS[route]
        body = self.parse(req)
        if checks_body and body is None:
            return "refuse", "format", None
        out = handler(self, req, ids, (lambda name: self.text((body or {}).get(name))), body or {})
        if isinstance(out, int) or out is None:
            return "applique", None, out
        return (out, None, None) if out == "sans_effet" else ("refuse", out, None)

    @staticmethod
    def parse(req):
        if req["body"] is None:
            return {}
        if (req["content_type"] or "").startswith("application/x-www-form-urlencoded"):
            return dict(reversed(parse_qsl(req["body"], keep_blank_values=True)))
        try:
            return json.loads(req["body"], parse_float=Decimal)
        except ValueError:
            return None

    @staticmethod
    def text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value, default=str).strip('"')

    def add(self, table, **row):
        self.top[table] += 1
        self.t[table][self.top[table]] = {c: row.get(c) for c in SCHEMAS[table].names} | {"id": self.top[table]}
        return self.top[table]

    def drop(self, table, keep):
        for key in [k for k, r in self.t[table].items() if not keep(r)]:
            row = self.t[table].pop(key)
            if table in ("photos", "chantier_documents"):
                self.purge.append(row["url"])

    def drop_stages(self, gone):
        self.drop("etapes", lambda r: r["id"] not in gone)
        self.drop("photos", lambda r: r["etape_id"] not in gone)
        self.drop("commentaires", lambda r: r["etape_id"] not in gone)
        self.links = {k for k in self.links if k[0] not in gone}
        for table in ("depenses", "revenus"):
            for row in self.t[table].values():
                if row["etape_id"] in gone:
                    row["etape_id"] = None

    def entry(self, req, ids, get, body, table, key, strict):
        nothing = lambda name: get(name) in (None, "") or (not isinstance(body.get(name), str) and missing(get(name)))
        if missing(get("chantier_id")) or missing(get("montant")) or (strict and nothing(key)):
            return "requis"
        stage = None if missing(get("etape_id")) else get("etape_id")
        date = None if missing(get("date")) else get("date")
        if None in (integer(get("chantier_id")), money(get("montant"))) or unread(stage, integer(stage)) or unread(date, day(date)):
            return "type"
        if integer(get("chantier_id")) not in self.t["chantiers"]:
            return "reference"
        return self.add(table, chantier_id=integer(get("chantier_id")), etape_id=integer(stage), montant=money(get("montant")),
                        description="" if nothing("description") else get("description"),
                        date=day(date) or req["received_at"].date(), **{key: "autre" if nothing(key) else get(key)})

    def new_project(self, req, ids, get, body):
        if get("nom") is None or get("adresse") is None:
            return "requis"
        if len(get("nom")) > 150 or (get("statut") or "en_cours") not in PROJECT:
            return "valeur"
        if any(get(c) is not None and day(get(c)) is None for c in ("date_debut", "date_fin_prevue")) or (
                get("budget") is not None and money(get("budget")) is None):
            return "type"
        return self.add("chantiers", nom=get("nom"), adresse=get("adresse"), description=get("description"),
                        statut=get("statut") or "non_commence", date_debut=day(get("date_debut")),
                        date_fin_prevue=day(get("date_fin_prevue")), budget=money(get("budget")), createur_id=req["actor_id"],
                        created_at=req["received_at"], updated_at=req["received_at"])

    def new_stage(self, req, ids, get, body):
        if missing(get("chantier_id")) or get("titre") is None:
            return "requis"
        if len(get("titre")) > 200 or (get("statut") or "en_cours") not in PROJECT[:3]:
            return "valeur"
        project, order = integer(get("chantier_id")), 1 if missing(get("ordre")) else integer(get("ordre"))
        if project is None or order is None or any(unread(get(c), day(get(c))) for c in ("date_debut", "date_fin")):
            return "type"
        if project not in self.t["chantiers"]:
            return "reference"
        return self.add("etapes", chantier_id=project, titre=get("titre"), description=get("description"), ordre=order,
                        statut=get("statut") or "non_commence", date_debut=day(get("date_debut")), date_fin=day(get("date_fin")),
                        created_at=req["received_at"], updated_at=req["received_at"])

    def contractor(self, req, ids, get, body):
        if ids and ids[0] not in self.t["intervenants"]:
            return "introuvable"
        if get("nom") is None or get("prenom") is None:
            return "requis"
        if any(len(get(c) or "") > n for c, n in LIMITS.items()):
            return "valeur"
        values = {c: get(c) for c in LIMITS}
        if ids:
            return self.t["intervenants"][ids[0]].update(values)
        return self.add("intervenants", **values, created_at=req["received_at"])

    def new_comment(self, req, ids, get, body):
        if get("contenu") is None or not get("contenu").strip(" \t\r\n\v\f﻿ 　  \x85    "):
            return "requis"
        if integer(get("etape_id")) not in self.t["etapes"]:
            return "reference"
        return self.add("commentaires", etape_id=integer(get("etape_id")), utilisateur_id=req["actor_id"],
                        contenu=get("contenu"), created_at=req["received_at"])

    def sign_up(self, req, ids, get, body):
        if not get("email") or not get("nom"):
            return "requis"
        email = get("email").strip().lower()
        if any(u["email"] == email for u in self.t["utilisateurs"].values()):
            return "doublon"
        return self.add("utilisateurs", email=email, nom=get("nom"), prenom=get("prenom") or "", statut="en_attente",
                        role="chef_chantier" if get("role") == "chef_chantier" else "utilisateur", email_verifie=True,
                        created_at=req["received_at"], updated_at=req["received_at"])

    def new_photo(self, req, ids, get, body):
        file = body.get("file") or {}
        name, mime = file.get("originalname"), file.get("mimetype") or ""
        ext = re.search(r"[^.](\.[^.]*)$", (name or "").rsplit("/", 1)[-1])
        ext = ext.group(1).lower() if ext else ""
        kinds = "jpeg|jpg|png|gif|webp"
        if name is None or not (re.search(kinds, ext) or re.search(kinds, mime.replace("image/", ""))) or file.get("size", 0) > 5 << 20:
            return "fichier"
        if missing(get("etape_id")):
            return "requis"
        if integer(get("etape_id")) not in self.t["etapes"]:
            return "reference"
        return self.add("photos", etape_id=integer(get("etape_id")), url=f"new {req['seq']}{ext or '.jpg'}",
                        description=get("description") or "", created_at=req["received_at"])

    def update_project(self, req, ids, get, body):
        if ids[0] not in self.t["chantiers"]:
            return "introuvable"
        if get("nom") is None or get("adresse") is None:
            return "requis"
        if get("statut") not in (None, *PROJECT) or len(get("nom")) > 150:
            return "valeur"
        days = {c: day(get(c)) for c in ("date_debut", "date_fin_prevue", "date_fin_reelle")}
        if unread(get("budget"), money(get("budget"))) or any(unread(get(c), d) for c, d in days.items()):
            return "type"
        self.t["chantiers"][ids[0]].update(days, nom=get("nom"), adresse=get("adresse"), description=get("description"),
                                           statut=get("statut"), budget=money(get("budget")), updated_at=req["received_at"])

    def update_stage(self, req, ids, get, body):
        if ids[0] not in self.t["etapes"]:
            return "introuvable"
        if get("titre") is None:
            return "requis"
        if get("statut") not in (None, *PROJECT[:3]) or len(get("titre")) > 200:
            return "valeur"
        days = {c: day(get(c)) for c in ("date_debut", "date_fin")}
        if unread(get("ordre"), integer(get("ordre"))) or any(unread(get(c), d) for c, d in days.items()):
            return "type"
        self.t["etapes"][ids[0]].update(days, titre=get("titre"), description=get("description"), statut=get("statut"),
                                        ordre=integer(get("ordre")), updated_at=req["received_at"])

    def patch(self, req, ids, get, body):
        if ids[0] not in self.t["depenses"]:
            return "introuvable"
        if (get("montant") is not None and money(get("montant")) is None) or unread(get("date"), day(get("date"))):
            return "type"
        sent = {"montant": money(get("montant")), "date": day(get("date")), "description": get("description"), "categorie": get("categorie")}
        self.t["depenses"][ids[0]].update({c: v for c, v in sent.items() if v is not None})

    def delete(self, req, ids, get, body, table):
        if ids[0] not in self.t[table]:
            return "introuvable"
        self.drop(table, lambda r: r["id"] != ids[0])
        if table == "chantiers":
            self.drop_stages({r["id"] for r in self.t["etapes"].values() if r["chantier_id"] == ids[0]})
            for child in ("chantier_documents", "depenses", "revenus"):
                self.drop(child, lambda r: r["chantier_id"] != ids[0])
        if table == "etapes":
            self.drop_stages({ids[0]})
        if table == "intervenants":
            self.links = {k for k in self.links if k[1] != ids[0]}

    def delete_comment(self, req, ids, get, body):
        if self.t["commentaires"].get(ids[0], {}).get("utilisateur_id") != req["actor_id"]:
            return "interdit"
        del self.t["commentaires"][ids[0]]

    def delete_user(self, req, ids, get, body):
        if ids[0] == req["actor_id"]:
            return "soi_meme"
        if ids[0] not in self.t["utilisateurs"]:
            return "introuvable"
        if any(r["createur_id"] == ids[0] for r in self.t["chantiers"].values()) or any(
                r["uploader_id"] == ids[0] for r in self.t["chantier_documents"].values()):
            return "reference"
        del self.t["utilisateurs"][ids[0]]
        for child in ("commentaires", "notifications"):
            self.drop(child, lambda r: r["utilisateur_id"] != ids[0])

    def account(self, req, ids, get, body, what):
        user = self.t["utilisateurs"].get(ids[0])
        if what == "role" and get("role") not in ("admin", "chef_chantier", "utilisateur"):
            return "role_invalide"
        if ids[0] == req["actor_id"] and (what == "suspendu" or (what == "role" and get("role") != "admin")):
            return "soi_meme"
        if user is None:
            return "introuvable"
        if what == "approuve" and user["statut"] != "en_attente":
            return "deja_traite"
        user.update({"role": get("role")} if what == "role" else {"statut": "suspendu" if what == "suspendu" else "actif"})

    def assign(self, req, ids, get, body):
        if ids[0] not in self.t["etapes"] or ids[1] not in self.t["intervenants"]:
            return "reference"
        if tuple(ids) in self.links:
            return "sans_effet"
        self.links.add(tuple(ids))

    def unassign(self, req, ids, get, body):
        if tuple(ids) not in self.links:
            return "sans_effet"
        self.links.remove(tuple(ids))

    def read(self, req, ids, get, body):
        notes = [r for r in self.t["notifications"].values() if r["utilisateur_id"] == req["actor_id"] and (not ids or r["id"] == ids[0])]
        for note in notes:
            note["lu"] = True
        return None if notes or not ids else "sans_effet"


def with_args(handler, **more):
    return lambda *args: handler(*args, **more)


# Route -> (whether its body must parse, handler).
HANDLERS = {
    "POST /api/budget/depenses": (True, with_args(Service.entry, table="depenses", key="categorie", strict=True)),
    "POST /api/depenses": (True, with_args(Service.entry, table="depenses", key="categorie", strict=False)),
    "POST /api/budget/revenus": (True, with_args(Service.entry, table="revenus", key="source", strict=True)),
    "POST /api/chantiers": (True, Service.new_project), "POST /api/etapes": (True, Service.new_stage),
    "POST /api/intervenants": (True, Service.contractor), "POST /api/commentaires": (True, Service.new_comment),
    "POST /api/auth/register": (True, Service.sign_up), "POST /api/photos": (True, Service.new_photo),
    "PUT /api/chantiers/:id": (True, Service.update_project), "PUT /api/etapes/:id": (True, Service.update_stage),
    "PUT /api/intervenants/:id": (True, Service.contractor), "PUT /api/budget/depenses/:id": (True, Service.patch),
    **{f"DELETE /api/{r}/:id": (False, with_args(Service.delete, table=t)) for r, t in {
        "chantiers": "chantiers", "etapes": "etapes", "intervenants": "intervenants", "photos": "photos", "depenses": "depenses",
        "budget/depenses": "depenses", "budget/revenus": "revenus"}.items()},
    "DELETE /api/commentaires/:id": (False, Service.delete_comment),
    "DELETE /api/admin/utilisateurs/:id": (False, Service.delete_user), "POST /api/admin/rejeter/:id": (False, Service.delete_user),
    "POST /api/admin/approuver/:id": (True, with_args(Service.account, what="approuve")),
    "PUT /api/admin/suspendre/:id": (True, with_args(Service.account, what="suspendu")),
    "PUT /api/admin/reactiver/:id": (True, with_args(Service.account, what="actif")),
    "PUT /api/admin/role/:id": (True, with_args(Service.account, what="role")),
    "POST /api/etapes/:id/intervenants/:id": (False, Service.assign),
    "DELETE /api/etapes/:id/intervenants/:id": (False, Service.unassign),
    "PUT /api/notifications/:id/lu": (False, Service.read), "PUT /api/notifications/tous/lus": (False, Service.read),
}


def check(tables):
    """Compare every verdict, every table and the purge list; new photo names are the job's own."""
    before = {name: [r.asDict() for r in tables.get(name).collect()] for name in SCHEMAS}
    log = {r["seq"]: r for r in before.pop("api_requests")}
    service = Service(before)
    want = {seq: service.run(log[seq]) for seq in sorted(log)}
    changes = replay_request_log(tables)
    got = {r.seq: (r.resultat, r.motif, r.id) for r in changes.result.collect()}
    assert {s: (got.get(s), w) for s, w in want.items() if got.get(s) != w} == {}
    assert len(got) == changes.result.count() == len(want)
    known = {r["url"] for r in before["photos"] + before["chantier_documents"]}
    for name, df in changes.tables.items():
        rows = [r.asDict() for r in df.collect()]
        if name == "etape_intervenants":
            assert {tuple(r.values()) for r in rows} == service.links
            continue
        if name == "photos":
            rows = [r | {"url": r["url"] if r["url"] in known else "new"} for r in rows]
        expected = {k: r | {"url": r["url"] if r["url"] in known else "new"} if name == "photos" else r
                    for k, r in service.t[name].items()}
        assert {r["id"]: r for r in rows} == expected, name
        assert len(rows) == len(expected)
    assert sorted(r.url if r.url in known else "new" for r in changes.purge.collect()) == sorted(
        u if u in known else "new" for u in service.purge)
    assert changes.quarantine.count() == sum(w[0] == "refuse" for w in want.values())
    return want


def test_given_log(spark, data_dir):
    check(load_tables(spark, f"{data_dir}/sf0.01"))


def random_log(rng, n):
    """Made-up requests over so few ids that they keep deciding each other's fate."""
    some = lambda: rng.randint(1, 7)
    bodies = {
        "POST /api/budget/depenses": lambda: {"chantier_id": some(), "montant": 5, "categorie": rng.choice(["a", 0, "0"]), "etape_id": some()},
        "POST /api/budget/revenus": lambda: {"chantier_id": str(some()), "montant": "7.5", "source": "client"},
        "POST /api/chantiers": lambda: {"nom": "n", "adresse": "a"},
        "POST /api/etapes": lambda: {"chantier_id": some(), "titre": "t"},
        "POST /api/intervenants": lambda: {"nom": "n", "prenom": "p"},
        "POST /api/commentaires": lambda: {"etape_id": some(), "contenu": "c"},
        "POST /api/auth/register": lambda: {"email": f" U{some()}@x.fr", "nom": "n", "role": "chef_chantier"},
        "POST /api/photos": lambda: {"etape_id": some(), "file": {"originalname": "a.PNG", "mimetype": "image/png", "size": 9}},
        "PUT /api/chantiers/:id": lambda: {"nom": "m", "adresse": "b", "budget": rng.choice([1, "x"])},
        "PUT /api/etapes/:id": lambda: {"titre": "u"}, "PUT /api/intervenants/:id": lambda: {"nom": "q", "prenom": "r"},
        "PUT /api/budget/depenses/:id": lambda: {"montant": rng.choice([0, None, 3])},
        "PUT /api/admin/role/:id": lambda: {"role": rng.choice(["admin", "admin", "chef_chantier", "roi"])},
    }
    for seq in range(1, n + 1):
        route = rng.choice([*HANDLERS, "PUT /api/admin/reactiver/:id", "PUT /api/admin/role/:id", "POST /api/inconnu"])
        method, path = re.sub(":id", lambda _: str(some()), route).split(" ")
        body = json.dumps(bodies[route]()) if route in bodies else None
        yield {"seq": seq, "received_at": T0 + dt.timedelta(minutes=seq), "actor_id": rng.choice([None, 1, 1, 2, 2, 3, some()]),
               "method": method, "path": path, "content_type": body and "application/json", "body": body}


def small_tables(spark, seed):
    """Few rows and a made-up log over their ids."""
    log = list(random_log(random.Random(seed), 500))
    return bundle(
        spark, api_requests=log + log[::7],
        utilisateurs=[{"id": i, "nom": "n", "prenom": "p", "email": f"u{i}@x.fr", "role": "admin", "statut": s}
                      for i, s in enumerate(["actif", "actif", "en_attente", "suspendu"], 1)],
        chantiers=[{"id": i, "nom": "n", "adresse": "a", "createur_id": i} for i in (1, 2, 3)],
        etapes=[{"id": i, "chantier_id": i, "titre": "t"} for i in (1, 2)],
        intervenants=[{"id": 1, "nom": "n", "prenom": "p"}],
        etape_intervenants=[{"etape_id": 1, "intervenant_id": 1}],
        photos=[{"id": i, "etape_id": 1, "url": f"/uploads/{i}"} for i in (1, 2)],
        chantier_documents=[{"id": 1, "chantier_id": 2, "nom": "d", "url": "/uploads/docs/1", "uploader_id": 4}],
        depenses=[{"id": i, "chantier_id": 1, "etape_id": 2} for i in (1, 1, 2)], revenus=[{"id": 1, "chantier_id": 2}],
        commentaires=[{"id": 1, "etape_id": 1, "utilisateur_id": 2, "contenu": "c"}],
        notifications=[{"id": i, "utilisateur_id": i} for i in (1, 2, 3)])


@pytest.mark.parametrize("seed", range(2))
def test_requests_that_decide_each_other(spark, seed):
    outcomes = {(r, m) for r, m, _ in check(small_tables(spark, seed)).values()}
    assert {m for r, m in outcomes if r == "refuse"} >= {"acces", "introuvable", "reference", "route"}


def test_only_requests_whose_keys_changed_are_decided_again(spark, monkeypatch):
    """The second suspension is refused, which the last request depends on; the comments depend on neither."""
    asking = []

    def counted(df, *args):
        asking.append(df.where("question is not null").select("seq").distinct().count())
        return state_before(df, *args)

    monkeypatch.setattr(replay, "state_before", counted)
    sent = [(1, "PUT", "/api/admin/suspendre/2", None), (2, "PUT", "/api/admin/suspendre/3", None),
            *[(1, "POST", "/api/commentaires", '{"etape_id": 1, "contenu": "c"}')] * 30,
            (3, "POST", "/api/chantiers", '{"nom": "n", "adresse": "a"}')]
    want = check(bundle(
        spark, etapes=[{"id": 1, "chantier_id": 1, "titre": "t"}], chantiers=[{"id": 1, "nom": "n", "adresse": "a"}],
        utilisateurs=[{"id": i, "nom": "n", "prenom": "p", "email": f"u{i}@x.fr", "role": "admin", "statut": "actif"} for i in (1, 2, 3)],
        api_requests=[{"seq": seq, "received_at": T0, "actor_id": actor, "method": method, "path": path,
                       "content_type": body and "application/json", "body": body}
                      for seq, (actor, method, path, body) in enumerate(sent, 1)]))
    assert [want[seq][0] for seq in (1, 2, 33)] == ["applique", "refuse", "applique"]
    assert asking == [33, 1]


def test_empty_log(spark):
    changes = replay_request_log(bundle(spark, chantiers=[{"id": 1, "nom": "n", "adresse": "a"}]))
    assert changes.result.isEmpty()
    assert changes.tables["chantiers"].count() == 1
