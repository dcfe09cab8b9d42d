"""The request forms: what each creation or update must hold, and what it stores.

A form speaks of one request alone. Whether its actor may send it and whether
the rows it names exist depends on the tables, and is decided by the job that
applies it (one kind of request at a time, or the whole log in order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteworks.functions.expr import is_blank, js_trim
from siteworks.model import MONEY, PROJECT_STATUSES, STAGE_STATUSES, TIME
from siteworks.sources.requests import (
    as_date, as_integer, as_number, field, is_empty, is_falsy, is_missing, unreadable,
)

MAX_PHOTO_BYTES = 5 * 1024 * 1024
# File types accepted for photos, matched anywhere in the extension or MIME subtype.
IMAGE_TYPES = r"jpeg|jpg|png|gif|webp"
DEFAULT_PHOTO_EXT = ".jpg"

CONTRACTOR_FIELDS = {
    "nom": 100, "prenom": 100, "role": 100, "telephone": 20, "email": 150, "entreprise": 150, "specialite": 100,
}


@dataclass(frozen=True)
class Form:
    """One kind of request: its routes, the table it changes, its faults and the values it stores.

    ``rules`` are (condition, reason) pairs in the order they are checked;
    ``refers`` is the (id, table) of a row that must exist, NULL naming none.
    """

    method: str
    routes: tuple[str, ...]
    table: str
    rules: tuple[tuple[Column, str], ...]
    stored: dict[str, Column]
    refers: tuple[Column, str] | None = None

    def matches(self) -> Column:
        """Whether a parsed request is of this kind."""
        return (F.col("method") == self.method) & F.col("route").isin(*self.routes)


def _received() -> Column:
    return F.col("received_at").cast(TIME)


def _ledger_post(table: str, key: str, routes: dict[str, bool]) -> Form:
    """A ledger entry; ``routes`` maps each route to whether it requires ``key``."""
    chantier_txt, montant_txt = field("chantier_id"), field("montant")
    etape_txt, date_txt = field("etape_id"), field("date")
    chantier, montant = as_integer(chantier_txt), as_number(montant_txt, "decimal(15,2)")
    etape = F.when(~is_missing(etape_txt), as_integer(etape_txt))
    date = F.when(~is_missing(date_txt), as_date(date_txt))
    strict = F.col("route").isin(*[r for r, required in routes.items() if required])
    return Form(
        "POST", tuple(routes), table,
        (
            (is_missing(chantier_txt) | is_missing(montant_txt) | (strict & is_falsy(key)), "requis"),
            (unreadable(chantier_txt, chantier) | unreadable(montant_txt, montant)
             | unreadable(etape_txt, etape) | unreadable(date_txt, date), "type"),
        ),
        {
            "chantier_id": chantier, "etape_id": etape,
            "description": F.when(is_falsy("description"), F.lit("")).otherwise(field("description")),
            "montant": montant.cast(MONEY),
            key: F.when(is_falsy(key), F.lit("autre")).otherwise(field(key)),
            "date": F.coalesce(date, F.to_date("received_at")),
        },
        (chantier, "chantiers"),
    )


def expense() -> Form:
    """A new expense. The budget route requires a category; the other defaults it to 'autre'."""
    return _ledger_post("depenses", "categorie", {"/api/budget/depenses": True, "/api/depenses": False})


def revenue() -> Form:
    """A new revenue; the source is required."""
    return _ledger_post("revenus", "source", {"/api/budget/revenus": True})


def _status(text: Column, allowed: tuple[str, ...]) -> tuple[Column, Column]:
    """(stored status, invalid flag): NULL or '' become 'non_commence'."""
    value = F.when(is_empty(text), F.lit("non_commence")).otherwise(text)
    return value, ~is_empty(text) & ~text.isin(*allowed)


def project() -> Form:
    """A new project: default status, creator taken from the actor."""
    nom, adresse = field("nom"), field("adresse")
    d1_txt, d2_txt, budget_txt = field("date_debut"), field("date_fin_prevue"), field("budget")
    statut, bad_statut = _status(field("statut"), PROJECT_STATUSES)
    d1, d2, budget = as_date(d1_txt), as_date(d2_txt), as_number(budget_txt)
    return Form(
        "POST", ("/api/chantiers",), "chantiers",
        (
            (nom.isNull() | adresse.isNull(), "requis"),
            ((F.length(nom) > 150) | bad_statut, "valeur"),
            (unreadable(d1_txt, d1, False) | unreadable(d2_txt, d2, False) | unreadable(budget_txt, budget, False), "type"),
        ),
        {
            "nom": nom, "adresse": adresse, "description": field("description"), "statut": statut,
            "date_debut": d1, "date_fin_prevue": d2, "budget": budget.cast(MONEY),
            "createur_id": F.col("actor_id"), "created_at": _received(), "updated_at": _received(),
        },
    )


def stage() -> Form:
    """A new stage: default status and order, in an existing project."""
    chantier_txt, titre, ordre_txt = field("chantier_id"), field("titre"), field("ordre")
    d1_txt, d2_txt = field("date_debut"), field("date_fin")
    chantier, ordre = as_integer(chantier_txt), as_integer(ordre_txt, "int")
    statut, bad_statut = _status(field("statut"), STAGE_STATUSES)
    d1, d2 = as_date(d1_txt), as_date(d2_txt)
    return Form(
        "POST", ("/api/etapes",), "etapes",
        (
            (is_missing(chantier_txt) | titre.isNull(), "requis"),
            ((F.length(titre) > 200) | bad_statut, "valeur"),
            (unreadable(chantier_txt, chantier) | (~is_missing(ordre_txt) & ordre.isNull())
             | unreadable(d1_txt, d1) | unreadable(d2_txt, d2), "type"),
        ),
        {
            "chantier_id": chantier, "titre": titre, "description": field("description"), "statut": statut,
            "ordre": F.when(is_missing(ordre_txt), F.lit(1)).otherwise(ordre).cast("int"),
            "date_debut": d1, "date_fin": d2, "created_at": _received(), "updated_at": _received(),
        },
        (chantier, "chantiers"),
    )


def _contractor_too_long() -> Column:
    """Any contractor field over its length limit, in characters."""
    return F.greatest(*[F.coalesce(F.length(field(name)) > limit, F.lit(False)) for name, limit in CONTRACTOR_FIELDS.items()])


def _contractor_rules() -> tuple[tuple[Column, str], ...]:
    return (field("nom").isNull() | field("prenom").isNull(), "requis"), (_contractor_too_long(), "valeur")


def contractor() -> Form:
    """A new contractor, stored as sent."""
    stored = {name: field(name) for name in CONTRACTOR_FIELDS} | {"created_at": _received()}
    return Form("POST", ("/api/intervenants",), "intervenants", _contractor_rules(), stored)


def comment() -> Form:
    """A comment on an existing stage: blank text is refused, the actor is the author."""
    contenu, etape = field("contenu"), as_integer(field("etape_id"))
    return Form(
        "POST", ("/api/commentaires",), "commentaires",
        ((contenu.isNull() | is_blank(contenu), "requis"),),
        {"etape_id": etape, "utilisateur_id": F.col("actor_id"), "contenu": contenu, "created_at": _received()},
        (etape, "etapes"),
    )


def sign_up() -> Form:
    """A new account: normalised email, restricted role, pending approval."""
    email, nom = field("email"), field("nom")
    return Form(
        "POST", ("/api/auth/register",), "utilisateurs",
        ((is_empty(email) | is_empty(nom), "requis"),),
        {
            "email": F.lower(js_trim(email)), "nom": nom, "prenom": F.coalesce(field("prenom"), F.lit("")),
            "role": F.when(field("role") == "chef_chantier", F.lit("chef_chantier")).otherwise(F.lit("utilisateur")),
            "statut": F.lit("en_attente"), "email_verifie": F.lit(True),
            "created_at": _received(), "updated_at": _received(),
        },
    )


def _extension(name: Column) -> Column:
    """Lower-cased extension with its dot ('' when none), as a file-name parser gives it."""
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(base, r"[^.](\.[^.]*)$", 1))


def photo() -> Form:
    """An uploaded image of up to 5 MiB for an existing stage.

    The file passes when its lower-cased extension or its MIME type (without
    'image/') contains a known image type; it is never opened. The stored name
    is derived from the request, so a retried task writes the same name.
    """
    name, mime, etape_txt = field("file.originalname"), field("file.mimetype"), field("etape_id")
    ext, etape = _extension(name), as_integer(etape_txt)
    type_ok = F.coalesce(ext.rlike(IMAGE_TYPES), F.lit(False)) | F.coalesce(
        F.regexp_replace(mime, "^(.*?)image/", "$1").rlike(IMAGE_TYPES), F.lit(False)
    )
    too_big = F.coalesce(as_number(field("file.size"), "bigint") > MAX_PHOTO_BYTES, F.lit(False))
    seq = F.col("seq").cast("string")
    unique = F.concat_ws("-", seq, F.substring(F.sha2(F.concat_ws("/", seq, name), 256), 1, 12))
    return Form(
        "POST", ("/api/photos",), "photos",
        ((name.isNull() | ~type_ok | too_big, "fichier"), (is_missing(etape_txt), "requis")),
        {
            "etape_id": etape,
            "url": F.concat(F.lit("/uploads/"), unique, F.when(ext == "", F.lit(DEFAULT_PHOTO_EXT)).otherwise(ext)),
            "description": F.coalesce(field("description"), F.lit("")), "created_at": _received(),
        },
        (etape, "etapes"),
    )


def creations() -> list[Form]:
    """Every form that adds a row."""
    return [expense(), revenue(), project(), stage(), contractor(), comment(), sign_up(), photo()]


def project_update() -> Form:
    """All editable fields of a project; omitted ones become NULL, so omitting nom or adresse is refused."""
    nom, adresse, statut = field("nom"), field("adresse"), field("statut")
    dates = {c: (field(c), as_date(field(c))) for c in ("date_debut", "date_fin_prevue", "date_fin_reelle")}
    budget = as_number(field("budget"))
    return Form(
        "PUT", ("/api/chantiers/:id",), "chantiers",
        (
            (nom.isNull() | adresse.isNull(), "requis"),
            ((statut.isNotNull() & ~statut.isin(*PROJECT_STATUSES)) | (F.length(nom) > 150), "valeur"),
            (unreadable(field("budget"), budget) | F.greatest(*[unreadable(txt, val) for txt, val in dates.values()]), "type"),
        ),
        {
            "nom": nom, "adresse": adresse, "description": field("description"), "statut": statut,
            **{c: val for c, (_, val) in dates.items()}, "budget": budget.cast(MONEY), "updated_at": _received(),
        },
    )


def stage_update() -> Form:
    """All editable fields of a stage; the stage stays in its project whatever the body says."""
    titre, statut, ordre = field("titre"), field("statut"), as_integer(field("ordre"), "int")
    d1, d2 = as_date(field("date_debut")), as_date(field("date_fin"))
    return Form(
        "PUT", ("/api/etapes/:id",), "etapes",
        (
            (titre.isNull(), "requis"),
            ((statut.isNotNull() & ~statut.isin(*STAGE_STATUSES)) | (F.length(titre) > 200), "valeur"),
            (unreadable(field("ordre"), ordre) | unreadable(field("date_debut"), d1) | unreadable(field("date_fin"), d2), "type"),
        ),
        {
            "titre": titre, "description": field("description"), "statut": statut, "ordre": ordre,
            "date_debut": d1, "date_fin": d2, "updated_at": _received(),
        },
    )


def contractor_update() -> Form:
    """All fields of a contractor; no timestamp changes."""
    return Form("PUT", ("/api/intervenants/:id",), "intervenants", _contractor_rules(), {c: field(c) for c in CONTRACTOR_FIELDS})


def expense_patch() -> Form:
    """Corrections of an expense: a NULL or absent field keeps the current value."""
    montant, date = as_number(field("montant")), as_date(field("date"))
    return Form(
        "PUT", ("/api/budget/depenses/:id",), "depenses",
        ((unreadable(field("montant"), montant, False) | unreadable(field("date"), date), "type"),),
        {"description": field("description"), "montant": montant.cast(MONEY), "categorie": field("categorie"), "date": date},
    )


def overwrites() -> list[Form]:
    """Every form that replaces the editable fields of a row."""
    return [project_update(), stage_update(), contractor_update()]
