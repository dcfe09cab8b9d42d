"""The whole request log applied in arrival order, all kinds of request together.

Each request is decided on the tables as the earlier ones left them: its actor's
role and status, the rows it names, the emails in use and the next free ids all
depend on which earlier requests were accepted. Rather than one request after
another, all are decided at once, and some of them again:

1. Every request asks for the state of a few keys. The first verdicts take them
   as the tables have them.
2. Given the verdicts so far, every accepted request leaves dated events on the
   keys it changes ("stage 12 is gone", "account 7 is suspended"). One blocked scan
   over events and questions in ``seq`` order answers all questions anew.
3. From then on, only requests that ask for a key whose events changed are decided
   again, from the timelines of the keys they ask for. When there are none, or none
   gets another verdict, all verdicts are final.

A request depends on earlier ones only, so the first ``n`` requests are settled
after ``n`` rounds at the latest and the result is the one of a sequential run;
in practice rounds are as many as the longest chain of requests that decide each
other. Rounds work on the log and on the rows it names, never on whole tables.

A refused creation moves the ids of all later rows of its table. Rounds follow only
the ids that some request names; all others are counted once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by
from siteworks.model import USER_ROLES
from siteworks.operators import forms
from siteworks.operators.access import decision_for
from siteworks.operators.changes import APPLIED, NO_EFFECT, REFUSED, REQUEST_COLS, ChangeSet, first_failure, quarantine_of
from siteworks.operators.forms import Form
from siteworks.operators.sequence import last_per_key, running_count_and_max, state_before
from siteworks.operators.updates import PATCHABLE, overwritten, patched
from siteworks.session import materialize
from siteworks.sources.requests import field, parse_requests
from siteworks.sources.tables import Tables

# Requests that name their target in the path: (method, route) -> (what they do, table of the target).
TARGETED = {
    ("DELETE", "/api/chantiers/:id"): ("retire", "chantiers"),
    ("DELETE", "/api/etapes/:id"): ("retire", "etapes"),
    ("DELETE", "/api/intervenants/:id"): ("retire", "intervenants"),
    ("DELETE", "/api/budget/depenses/:id"): ("retire", "depenses"),
    ("DELETE", "/api/depenses/:id"): ("retire", "depenses"),
    ("DELETE", "/api/budget/revenus/:id"): ("retire", "revenus"),
    ("DELETE", "/api/photos/:id"): ("retire", "photos"),
    ("DELETE", "/api/commentaires/:id"): ("retire", "commentaires"),
    ("DELETE", "/api/admin/utilisateurs/:id"): ("retire", "utilisateurs"),
    ("POST", "/api/admin/rejeter/:id"): ("retire", "utilisateurs"),
    ("POST", "/api/admin/approuver/:id"): ("approuve", "utilisateurs"),
    ("PUT", "/api/admin/suspendre/:id"): ("suspend", "utilisateurs"),
    ("PUT", "/api/admin/reactiver/:id"): ("reactive", "utilisateurs"),
    ("PUT", "/api/admin/role/:id"): ("role", "utilisateurs"),
    ("POST", "/api/etapes/:id/intervenants/:id"): ("affecte", "etapes"),
    ("DELETE", "/api/etapes/:id/intervenants/:id"): ("desaffecte", "etapes"),
    ("PUT", "/api/notifications/:id/lu"): ("lu", "notifications"),
    ("PUT", "/api/notifications/tous/lus"): ("tous_lus", None),
}
# Tables that requests add rows to.
GROWING = ("depenses", "revenus", "chantiers", "etapes", "intervenants", "commentaires", "utilisateurs", "photos")
STATUS_AFTER = {"approuve": "actif", "suspend": "suspendu", "reactive": "actif"}
CREATES, OVERWRITES, PATCHES = "cree", "remplace", "corrige"

# What is known of a key: whether its row exists, an account's status and role, and
# the rows it belongs to (stage, project, author or creator, email).
STATE = {
    "vivant": "boolean", "statut": "string", "role": "string", "etape": "bigint", "chantier": "bigint",
    "auteur": "bigint", "email": "string",
}
# What a round finds out about a request: its verdict, and what its target belongs to.
FOUND = {"motif": "string", "resultat": "string", "etape": "bigint", "chantier": "bigint", "auteur": "bigint", "email": "string"}
BEGINNING = -1


def _key(kind: str | Column, *parts: Column) -> Column:
    """Name of a timeline, NULL when a part is."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return reduce(lambda out, part: F.concat(out, F.lit(":"), part.cast("string")), parts, kind)


def _classified(log: DataFrame, created: list[Form], replaced: list[Form], patch: Form) -> DataFrame:
    """Each request with what it does, to which row, and the faults it shows by itself.

    ``avant`` are faults checked before the tables are looked at, ``apres`` those after.
    """
    malformed = (~F.col("valide"), "format")

    def pick(default: Column, *cases: tuple[Column, Column]) -> Column:
        out = F.when(F.lit(False), default)
        for cond, value in cases:
            out = out.when(cond, value)
        return out.otherwise(default)

    nothing = F.lit(None).cast("string")
    by_path = [(F.col("method") == m) & (F.col("route") == r) for m, r in TARGETED]
    geste = pick(nothing, *[(f.matches(), F.lit(CREATES)) for f in created],
                 *[(f.matches(), F.lit(OVERWRITES)) for f in replaced], (patch.matches(), F.lit(PATCHES)),
                 *[(c, F.lit(g)) for c, (g, _) in zip(by_path, TARGETED.values())])
    table = pick(nothing, *[(f.matches(), F.lit(f.table)) for f in (*created, *replaced, patch)],
                 *[(c, F.lit(t)) for c, (_, t) in zip(by_path, TARGETED.values())])
    own = F.col("cible").eqNullSafe(F.col("actor_id"))
    role = field("role")
    bad_role = (~F.coalesce(role.isin(*USER_ROLES), F.lit(False)), "role_invalide")
    before = pick(
        nothing, *[(f.matches(), first_failure(malformed, *f.rules)) for f in created],
        (F.col("geste").isin(OVERWRITES, PATCHES, "approuve", "reactive"), first_failure(malformed)),
        (F.col("geste") == "suspend", first_failure(malformed, (own, "soi_meme"))),
        (F.col("geste") == "role", first_failure(malformed, bad_role, (own & (role != "admin"), "soi_meme"))),
        ((F.col("geste") == "retire") & (F.col("table") == "utilisateurs"), first_failure((own, "soi_meme"))),
    )
    after = pick(nothing, *[(f.matches(), first_failure(*f.rules)) for f in (*replaced, patch)])
    named = pick(F.when(F.col("geste") != CREATES, F.col("cible")),
                 *[(f.matches(), f.refers[0]) for f in created if f.refers])
    named_in = pick(F.when(F.col("geste") != CREATES, F.col("table")),
                    *[(f.matches(), F.lit(f.refers[1])) for f in created if f.refers])
    sign_up = next(f for f in created if f.table == "utilisateurs")
    return log.withColumn("geste", geste).withColumn("table", table).select(
        "seq", "actor_id", "path", "geste", "table", "cible2", before.alias("avant"), after.alias("apres"),
        named_in.alias("ref_table"), named.alias("ref_id"),
        F.when(sign_up.matches(), sign_up.stored["email"]).alias("nouvel_email"),
        F.when(sign_up.matches(), sign_up.stored["role"]).otherwise(role).alias("nouveau_role"),
    )


def _state(**known: Column) -> list[Column]:
    return [known.get(c, F.lit(None)).cast(dtype).alias(c) for c, dtype in STATE.items()]


def _named(asked: DataFrame) -> DataFrame:
    """(ref_table, ref_id) of every row that a request names."""
    return asked.select("ref_table", "ref_id").unionByName(
        asked.where(F.col("geste") == "affecte").select(F.lit("intervenants").alias("ref_table"), F.col("cible2").alias("ref_id"))
    ).unionByName(asked.select(F.lit("utilisateurs").alias("ref_table"), F.col("actor_id").alias("ref_id"))
                  ).where("ref_id is not null").distinct()


def _at_the_start(t: Tables, asked: DataFrame, named: DataFrame) -> DataFrame:
    """The state of every key that the log names, as the tables have it before the first request."""
    def wanted(table: str) -> DataFrame:
        ids = named.where(F.col("ref_table") == table).select(F.col("ref_id").alias("id"))
        return t.get(table).join(ids, "id", "left_semi")

    alive, projects = F.lit(True), t.etapes.select(F.col("id").alias("etape_id"), F.col("chantier_id").alias("_project"))
    facts = [
        wanted(name).select(_key(name, F.col("id")).alias("cle"), *_state(vivant=alive, **known))
        for name, known in {
            "chantiers": {}, "intervenants": {}, "etapes": {"chantier": F.col("chantier_id")},
            "depenses": {"chantier": F.col("chantier_id")}, "revenus": {"chantier": F.col("chantier_id")},
            "notifications": {"auteur": F.col("utilisateur_id")},
            "utilisateurs": {"statut": F.col("statut"), "role": F.col("role"), "email": F.col("email")},
        }.items()
    ]
    for name, author in (("photos", F.lit(None)), ("commentaires", F.col("utilisateur_id"))):
        rows = wanted(name).join(projects, "etape_id", "left")
        facts.append(rows.select(_key(name, F.col("id")).alias("cle"), *_state(
            vivant=alive, etape=F.col("etape_id"), chantier=F.col("_project"), auteur=author)))
    emails = asked.select(F.col("nouvel_email").alias("email")).where("email is not null").distinct()
    facts.append(t.utilisateurs.join(emails, "email", "left_semi").select(
        _key("email", F.col("email")).alias("cle"), *_state(vivant=alive)))
    pairs = asked.where(F.col("geste").isin("affecte", "desaffecte")).select(
        F.col("ref_id").alias("etape_id"), F.col("cible2").alias("intervenant_id")).distinct()
    facts.append(t.etape_intervenants.join(pairs, ["etape_id", "intervenant_id"], "left_semi").select(
        _key("lien", F.col("etape_id"), F.col("intervenant_id")).alias("cle"), *_state(vivant=alive)))
    return reduce(DataFrame.unionByName, facts).withColumn("nb", F.lit(0).cast("bigint"))


def _highest_ids(t: Tables) -> DataFrame:
    """(table, plus_haut): the highest id of every table that requests add rows to, 0 for an empty one."""
    return reduce(DataFrame.unionByName, [
        t.get(name).agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("plus_haut")).select(F.lit(name).alias("table"), "plus_haut")
        for name in GROWING])


def _new_ids(reqs: DataFrame, highest: DataFrame) -> DataFrame:
    """(seq, table, id) of every row that the accepted requests create."""
    made = reqs.where((F.col("resultat") == APPLIED) & (F.col("geste") == CREATES)).select("seq", "table")
    return running_count_and_max(made, "table", "seq", "seq").join(F.broadcast(highest), "table").select(
        "seq", "table", (F.col("plus_haut") + F.col("place")).alias("id"))


def _mentions(t: Tables, asked: DataFrame) -> DataFrame:
    """How often each project mentions an account that a request wants removed, as creator or uploader."""
    users = asked.where((F.col("geste") == "retire") & (F.col("table") == "utilisateurs")).select(
        F.col("ref_id").alias("compte")).distinct()
    return (
        t.chantiers.select(F.col("id").alias("chantier_id"), F.col("createur_id").alias("compte"))
        .unionByName(t.chantier_documents.select("chantier_id", F.col("uploader_id").alias("compte")))
        .join(users, "compte", "left_semi").groupBy("chantier_id", "compte").agg(F.count(F.lit(1)).alias("nb"))
    )


def _questions(reqs: DataFrame) -> DataFrame:
    """(seq, cle, question): the keys each request asks about, and what for; at most eight a request."""
    c, did = F.col, lambda *g: F.col("geste").isin(*g)

    def ask(question: str, key: Column, when: Column | None = None) -> Column:
        asks = key.isNotNull() if when is None else when & key.isNotNull()
        return F.when(asks, F.struct(key.alias("cle"), F.lit(question).alias("question")))

    crew = did("affecte", "desaffecte")
    return reqs.select("seq", F.explode(F.array_compact(F.array(
        ask("acteur", _key("utilisateurs", c("actor_id"))),
        ask("cible", _key(c("ref_table"), c("ref_id"))),
        ask("cible2", _key("intervenants", c("cible2")), crew),
        ask("lien", _key("lien", c("ref_id"), c("cible2")), crew),
        ask("etape", _key("etapes", c("etape"))),
        ask("chantier", _key("chantiers", c("chantier"))),
        ask("email", _key("email", c("nouvel_email"))),
        ask("mentions", _key("mentions", c("ref_id")), did("retire") & (c("table") == "utilisateurs")),
    ))).alias("_q")).select("seq", "_q.*")


def _events(reqs: DataFrame, mentions: DataFrame) -> DataFrame:
    """What each accepted request leaves behind on the keys it changes, but for the rows it creates."""
    c, did = F.col, lambda *g: F.col("geste").isin(*g)
    ok = c("resultat") == APPLIED
    new, gone = ok & did(CREATES), ok & did("retire")
    account, project = c("table") == "utilisateurs", c("table") == "chantiers"

    def row(when: Column, key: Column, nb: int = 0, **known: Column) -> Column:
        state = F.struct(key.alias("cle"), *_state(**known), F.lit(nb).cast("bigint").alias("nb"))
        return F.when(when & key.isNotNull(), state)

    link = _key("lien", c("ref_id"), c("cible2"))
    left = reqs.where(c("resultat") != REFUSED).select("seq", F.explode(F.array_compact(F.array(
        row(new, _key("email", c("nouvel_email")), vivant=F.lit(True)),
        row(new & project, _key("mentions", c("actor_id")), nb=1),
        row(gone, _key(c("ref_table"), c("ref_id")), vivant=F.lit(False)),
        row(gone & account, _key("email", c("email")), vivant=F.lit(False)),
        row(gone & project, _key("mentions", c("auteur")), nb=-1),
        row(ok & did(*STATUS_AFTER), _key("utilisateurs", c("ref_id")),
            statut=F.coalesce(*[F.when(did(g), F.lit(s)) for g, s in STATUS_AFTER.items()])),
        row(ok & did("role"), _key("utilisateurs", c("ref_id")), role=c("nouveau_role")),
        row(did("affecte"), link, vivant=F.lit(True)),
        row(did("desaffecte"), link, vivant=F.lit(False)),
    ))).alias("_e")).select("seq", "_e.*")
    freed = reqs.where(gone & project).select("seq", c("ref_id").alias("chantier_id")).join(mentions, "chantier_id").select(
        "seq", _key("mentions", c("compte")).alias("cle"), *_state(), (-c("nb")).alias("nb"))
    return left.unionByName(freed)


def _births(reqs: DataFrame, highest: DataFrame, called: DataFrame) -> DataFrame:
    """The events of created rows, for those whose ids (``called``) the log names."""
    c = F.col
    account, in_project = c("table") == "utilisateurs", c("table").isin("etapes", "depenses", "revenus")
    ids = _new_ids(reqs, highest).join(called, ["table", "id"]).select("seq", "id")
    return reqs.join(ids, "seq").select("seq", _key(c("table"), c("id")).alias("cle"), *_state(
        vivant=F.lit(True), chantier=F.when(in_project, c("ref_id")).otherwise(c("chantier")),
        etape=F.when(c("table").isin("photos", "commentaires"), c("ref_id")),
        auteur=F.when(c("table").isin("chantiers", "commentaires"), c("actor_id")),
        statut=F.when(account, F.lit("en_attente")), role=F.when(account, c("nouveau_role")), email=c("nouvel_email"),
    ), F.lit(0).cast("bigint").alias("nb"))


def _with_verdict(reqs: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests with a new verdict from the answers to their questions; ``_old`` is what was found before."""
    reqs = reqs.join(answers.groupBy("seq").agg(
        F.map_from_entries(F.collect_list(F.struct("question", F.struct(*STATE, "nb")))).alias("reponses")), "seq", "left")
    c, did = F.col, lambda *g: F.col("geste").isin(*g)

    def of(question: str, what: str) -> Column:
        return F.try_element_at(c("reponses"), F.lit(question))[what]

    def exists(question: str) -> Column:
        return F.coalesce(of(question, "vivant"), F.lit(False))

    def removed(question: str) -> Column:
        return ~F.coalesce(of(question, "vivant"), F.lit(True))

    above_gone = removed("etape") | removed("chantier")
    target = exists("cible") & ~above_gone
    linked = exists("lien") & ~removed("cible") & ~removed("cible2") & ~above_gone
    mine = of("cible", "auteur").eqNullSafe(c("actor_id"))
    account = c("table") == "utilisateurs"
    decision = decision_for(c("path"), of("acteur", "vivant"), of("acteur", "statut"), of("acteur", "role"))
    motif = first_failure(
        (c("geste").isNull(), "route"),
        (decision != 200, "acces"),
        (c("avant").isNotNull(), "avant"),
        (did(CREATES) & c("ref_table").isNotNull() & ~target, "reference"),
        (did("affecte") & ~(target & exists("cible2")), "reference"),
        (did(CREATES) & exists("email"), "doublon"),
        (did("retire") & (c("table") == "commentaires") & ~(target & mine), "interdit"),
        (did(OVERWRITES, PATCHES, "retire", "role", *STATUS_AFTER) & ~target, "introuvable"),
        (did("approuve") & ~of("cible", "statut").eqNullSafe("en_attente"), "deja_traite"),
        (did("retire") & account & (of("mentions", "nb") > 0), "reference"),
    )
    idle = (did("affecte") & linked) | (did("desaffecte") & ~linked) | (did("lu") & ~(target & mine))
    reqs = reqs.withColumn("_state", motif).withColumn("_idle", idle)
    reqs = reqs.withColumn("_motif", F.when(c("_state") == "avant", c("avant")).otherwise(F.coalesce("_state", "apres")))
    found = {
        "motif": c("_motif"),
        "resultat": F.when(c("_motif").isNotNull(), F.lit(REFUSED)).when(c("_idle"), F.lit(NO_EFFECT)).otherwise(F.lit(APPLIED)),
    }
    found |= {what: of("cible", what) for what in FOUND if what not in found}
    kept = [name for name in reqs.columns if name not in FOUND and not name.startswith("_") and name != "reponses"]
    return reqs.select(*kept, *[value.alias(name) for name, value in found.items()], F.struct(*FOUND).alias("_old"))


def _decide(t: Tables, asked: DataFrame) -> DataFrame:
    """Final verdict of every request, and the ids of created rows, by rounds to a fixed point."""
    named, highest = materialize(_named(asked)), materialize(_highest_ids(t))
    mentions = materialize(_mentions(t, asked))
    start = _at_the_start(t, asked, named).unionByName(mentions.select(
        _key("mentions", F.col("compte")).alias("cle"), *_state(), "nb"))
    start = materialize(start.groupBy("cle").agg(*[F.max(name).alias(name) for name in STATE], F.sum("nb").alias("nb")))
    called = materialize(named.withColumnsRenamed({"ref_table": "table", "ref_id": "id"}).join(F.broadcast(highest), "table")
                         .where("id > plus_haut").select("table", "id"))

    reqs = asked.select("*", *[F.lit(None).cast(dtype).alias(c) for c, dtype in FOUND.items()])
    answers = _questions(reqs).join(start, "cle", "left").withColumn("nb", F.coalesce("nb", F.lit(0)))
    first = materialize(_with_verdict(reqs, answers).drop("_old"))

    def answered(questions: DataFrame, events: DataFrame) -> DataFrame:
        timeline = start.withColumn("seq", F.lit(BEGINNING).cast("bigint")).unionByName(events)
        if redo is not None:
            timeline = timeline.join(questions.select("cle").distinct(), "cle", "left_semi")
        timeline = timeline.unionByName(questions, allowMissingColumns=True)
        # The events of a few keys are picked out of all of them once.
        timeline = timeline if redo is None else materialize(timeline)
        return state_before(timeline, "cle", "seq", list(STATE), "nb").where(F.col("question").isNotNull())

    # ``again`` has the requests whose verdict is not the first one, as they are now.
    reqs, again, redo = first, first.limit(0), None
    first_events = materialize(_events(first, mentions))
    births = materialize(_births(reqs, highest, called))
    while True:
        asking = reqs if redo is None else materialize(reqs.join(redo, "seq", "left_semi"))
        events = first_events.join(again.select("seq"), "seq", "left_anti").unionByName(_events(again, mentions)).unionByName(births)
        decided = _with_verdict(asking, answered(_questions(asking), events))
        changed = materialize(decided.where(~F.struct(*FOUND).eqNullSafe(F.col("_old"))))
        if changed.isEmpty():
            break
        again = materialize(again.join(changed, "seq", "left_anti").unionByName(changed.drop("_old")))
        reqs = first.join(again.select("seq"), "seq", "left_anti").unionByName(again)
        born = births
        if not changed.where(F.col("geste") == CREATES).isEmpty():
            births = materialize(_births(reqs, highest, called))
        # Keys whose events differ from those before, from the first difference on.
        before = changed.select(*[c for c in changed.columns if c not in FOUND and c != "_old"], "_old.*")
        now, then = _events(changed, mentions).unionByName(births), _events(before, mentions).unionByName(born)
        moved = materialize(
            now.withColumn("_n", F.lit(1)).unionByName(then.withColumn("_n", F.lit(-1)))
            .groupBy("seq", "cle", *STATE, "nb").agg(F.sum("_n").alias("_n")).where("_n <> 0")
            .groupBy("cle").agg(F.min("seq").alias("_from")))
        elsewhere = ~F.struct("etape", "chantier").eqNullSafe(F.struct("_old.etape", "_old.chantier"))
        redo = materialize(_questions(reqs).join(moved, "cle").where(F.col("seq") > F.col("_from")).select("seq")
                           .unionByName(changed.where(elsewhere).select("seq")).distinct())
        if redo.isEmpty():
            break
    return reqs.join(_new_ids(reqs, highest).select("seq", "id"), "seq", "left")


def replay_request_log(t: Tables) -> ChangeSet:
    """Every logged request of any kind, applied in ``seq`` order; all tables in their final state.

    Each request has the outcome its own job states, on the tables as earlier
    requests left them; other routes are refused with 'route'. A new row takes
    the id above the highest its table has held. Ledger entries, comments and
    notifications come out once each. Entries keep a stage they named after it
    was removed, as nothing checks it, and lose one that is removed later.
    """
    log = materialize(parse_requests(t.api_requests).drop("doc"))
    with_doc = log.withColumn("doc", F.when(~F.col("format").eqNullSafe("form"), F.try_parse_json("body")))
    created, replaced, patch = forms.creations(), forms.overwrites(), forms.expense_patch()
    asked = materialize(_classified(with_doc, created, replaced, patch))
    decided = _decide(t, asked)
    done = materialize(log.join(decided.drop("actor_id", "path", "cible2", "etape", "chantier"), "seq"))
    applied = done.where(F.col("resultat") == APPLIED).withColumn(
        "doc", F.when(~F.col("format").eqNullSafe("form"), F.try_parse_json("body")))

    def with_new(name: str) -> DataFrame:
        """A table with its created rows; ``_ne`` is the request that created one."""
        base = t.get(name)
        if name in ("depenses", "revenus", "commentaires"):
            base = distinct_by(base, "id")
        rows = base.withColumn("_ne", F.lit(BEGINNING).cast("bigint"))
        for form in created:
            if form.table == name:
                values = {**form.stored, "id": F.col("id"), "_ne": F.col("seq")}
                rows = rows.unionByName(applied.where(form.matches()).select(*[
                    values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema.fields]))
        return rows

    def gone(name: str, key: str = "id") -> DataFrame:
        return applied.where((F.col("geste") == "retire") & (F.col("table") == name)).select(
            F.col("ref_id").alias(key), F.col("seq").alias("_mort"))

    def last_sent(form: Form) -> DataFrame:
        sent = applied.where(form.matches()).select("seq", "cible", F.struct(*[v.alias(c) for c, v in form.stored.items()]).alias("_new"))
        return last_per_key(sent, "cible", "seq", ["_new"])

    updates = {f.table: f for f in replaced}
    grown = {name: with_new(name) for name in GROWING}

    def final(name: str) -> DataFrame:
        rows = grown[name].join(gone(name), "id", "left_anti")
        return overwritten(rows, last_sent(updates[name]), list(updates[name].stored)) if name in updates else rows

    every_stage = grown["etapes"].select("id", "chantier_id")
    dead_stages = materialize(every_stage.join(gone("etapes"), "id").select("id", "_mort").unionByName(
        every_stage.join(gone("chantiers", "chantier_id"), "chantier_id").select("id", "_mort")
    ).groupBy(F.col("id").alias("etape_id")).agg(F.min("_mort").alias("_mort")))
    dead_users = gone("utilisateurs", "utilisateur_id")

    patches = last_per_key(applied.where(patch.matches()).select("seq", "cible", *[v.alias(c) for c, v in patch.stored.items()]),
                           "cible", "seq", list(PATCHABLE))

    def ledger(name: str) -> DataFrame:
        rows = final(name).join(gone("chantiers", "chantier_id"), "chantier_id", "left_anti")
        staged = rows.where("etape_id is not null").join(dead_stages, "etape_id", "left").withColumn(
            "etape_id", F.when(~F.coalesce(F.col("_mort") > F.col("_ne"), F.lit(False)), F.col("etape_id")))
        return staged.select(*rows.columns).unionByName(rows.where("etape_id is null"))

    photos = grown["photos"]
    removed_photos = photos.join(gone("photos"), "id", "left_semi").select("id", "url").unionByName(
        photos.join(dead_stages, "etape_id", "left_semi").select("id", "url")).distinct()
    removed_files = t.chantier_documents.join(gone("chantiers", "chantier_id"), "chantier_id", "left_semi")

    accounts = last_per_key(applied.where(F.col("geste").isin("role", *STATUS_AFTER)).select(
        "seq", F.col("ref_id").alias("cible"), F.when(F.col("geste") == "role", F.col("nouveau_role")).alias("role"),
        F.coalesce(*[F.when(F.col("geste") == g, F.lit(s)) for g, s in STATUS_AFTER.items()]).alias("statut")),
        "cible", "seq", ["role", "statut"])

    pair = ["etape_id", "intervenant_id"]
    touched = last_per_key(done.where(F.col("geste").isin("affecte", "desaffecte") & (F.col("resultat") != REFUSED)).select(
        "seq", F.struct(F.col("ref_id").alias("etape_id"), F.col("cible2").alias("intervenant_id")).alias("lien"), "geste"),
        "lien", "seq", ["geste"]).select("lien.*", "geste")
    links = t.etape_intervenants.join(touched, pair, "left_anti").unionByName(
        touched.where(F.col("geste") == "affecte").select(*pair))

    read = applied.where(F.col("geste") == "lu").select(F.col("cible").alias("id")).distinct().withColumn("_lu", F.lit(True))
    readers = applied.where(F.col("geste") == "tous_lus").select(
        F.col("actor_id").alias("utilisateur_id")).distinct().withColumn("_tous", F.lit(True))
    notes = distinct_by(t.notifications, "id").join(dead_users, "utilisateur_id", "left_anti")
    notes = notes.join(read, "id", "left").join(readers, "utilisateur_id", "left").withColumn(
        "lu", F.when(F.coalesce("_lu", "_tous", F.lit(False)), F.lit(True)).otherwise(F.col("lu")))

    tables = {
        "chantiers": final("chantiers"),
        "etapes": final("etapes").join(dead_stages.withColumnRenamed("etape_id", "id"), "id", "left_anti"),
        "intervenants": final("intervenants"),
        "etape_intervenants": links.join(dead_stages, "etape_id", "left_anti").join(
            gone("intervenants", "intervenant_id"), "intervenant_id", "left_anti"),
        "photos": final("photos").join(dead_stages, "etape_id", "left_anti"),
        "chantier_documents": t.chantier_documents.join(gone("chantiers", "chantier_id"), "chantier_id", "left_anti"),
        "depenses": patched(ledger("depenses"), patches, list(PATCHABLE)),
        "revenus": ledger("revenus"),
        "commentaires": final("commentaires").join(dead_stages, "etape_id", "left_anti").join(
            dead_users, "utilisateur_id", "left_anti"),
        "notifications": notes,
        "utilisateurs": patched(final("utilisateurs"), accounts, ["role", "statut"]),
    }
    return ChangeSet(
        done.select("seq", "resultat", "motif", "id"),
        {name: rows.select(*t.get(name).columns) for name, rows in tables.items()},
        quarantine_of(done.select(*REQUEST_COLS, "motif")),
        removed_photos.select("url").unionByName(removed_files.select("url")),
    )
