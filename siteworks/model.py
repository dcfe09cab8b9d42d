"""Declared schemas and constraints of the construction-tracking tables.

Every table is read with an explicit schema, never inferred. Table, column and
status names are the French ones of the tracking service, so its exported data
loads unchanged. Ids are BIGINT, money is DECIMAL(15,2), dates are DATE and
times are TIMESTAMP without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(15, 2)
TOTAL = T.DecimalType(38, 2)
TEXT = T.StringType()
DATE = T.DateType()
TIME = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "utilisateurs": _schema(
        ("id", ID), ("nom", TEXT), ("prenom", TEXT), ("email", TEXT), ("role", TEXT),
        ("statut", TEXT), ("email_verifie", T.BooleanType()), ("created_at", TIME),
        ("updated_at", TIME),
    ),
    "chantiers": _schema(
        ("id", ID), ("nom", TEXT), ("adresse", TEXT), ("description", TEXT), ("statut", TEXT),
        ("date_debut", DATE), ("date_fin_prevue", DATE), ("date_fin_reelle", DATE),
        ("budget", MONEY), ("budget_total", MONEY), ("createur_id", ID),
        ("created_at", TIME), ("updated_at", TIME),
    ),
    "intervenants": _schema(
        ("id", ID), ("nom", TEXT), ("prenom", TEXT), ("role", TEXT), ("telephone", TEXT),
        ("email", TEXT), ("entreprise", TEXT), ("specialite", TEXT), ("created_at", TIME),
    ),
    "etapes": _schema(
        ("id", ID), ("chantier_id", ID), ("titre", TEXT), ("description", TEXT),
        ("statut", TEXT), ("ordre", T.IntegerType()), ("date_debut", DATE), ("date_fin", DATE),
        ("created_at", TIME), ("updated_at", TIME),
    ),
    "etape_intervenants": _schema(("etape_id", ID), ("intervenant_id", ID)),
    "photos": _schema(
        ("id", ID), ("etape_id", ID), ("url", TEXT), ("description", TEXT), ("created_at", TIME),
    ),
    "chantier_documents": _schema(
        ("id", ID), ("chantier_id", ID), ("nom", TEXT), ("url", TEXT), ("type", TEXT),
        ("taille", T.IntegerType()), ("uploader_id", ID), ("created_at", TIME),
    ),
    "depenses": _schema(
        ("id", ID), ("chantier_id", ID), ("etape_id", ID), ("description", TEXT),
        ("montant", MONEY), ("categorie", TEXT), ("date", DATE),
    ),
    "revenus": _schema(
        ("id", ID), ("chantier_id", ID), ("etape_id", ID), ("description", TEXT),
        ("montant", MONEY), ("source", TEXT), ("date", DATE),
    ),
    "commentaires": _schema(
        ("id", ID), ("etape_id", ID), ("utilisateur_id", ID), ("contenu", TEXT),
        ("created_at", TIME),
    ),
    "notifications": _schema(
        ("id", ID), ("utilisateur_id", ID), ("lu", T.BooleanType()), ("type", TEXT),
        ("message", TEXT), ("created_at", TIME),
    ),
    "api_requests": _schema(
        ("seq", ID), ("received_at", TIME), ("actor_id", ID), ("method", TEXT), ("path", TEXT),
        ("content_type", TEXT), ("body", TEXT),
    ),
}

TRACKING_TABLES = tuple(SCHEMAS)

# Allowed values of the enumerated columns.
PROJECT_STATUSES = ("non_commence", "en_cours", "termine", "suspendu")
STAGE_STATUSES = ("non_commence", "en_cours", "termine")
USER_ROLES = ("admin", "chef_chantier", "utilisateur")
USER_STATUSES = ("actif", "en_attente", "suspendu")

# Required columns per table (NOT NULL in the declared schema or required by the service).
REQUIRED = {
    "utilisateurs": ("nom", "prenom", "email"),
    "chantiers": ("nom", "adresse"),
    "intervenants": ("nom", "prenom"),
    "etapes": ("chantier_id", "titre"),
    "photos": ("etape_id", "url"),
    "chantier_documents": ("chantier_id", "nom", "url"),
    "depenses": ("chantier_id", "montant"),
    "revenus": ("chantier_id", "montant"),
}

# Maximum text lengths, in characters.
MAX_LENGTH = {
    "utilisateurs": {"nom": 100, "prenom": 100, "email": 150},
    "intervenants": {"nom": 100, "prenom": 100, "email": 150},
    "chantiers": {"nom": 150},
    "etapes": {"titre": 200},
    "photos": {"url": 500},
    "chantier_documents": {"url": 500},
}

# Closed enumerations (NULL passes).
ALLOWED = {
    "chantiers": {"statut": PROJECT_STATUSES},
    "etapes": {"statut": STAGE_STATUSES},
    "utilisateurs": {"role": USER_ROLES, "statut": USER_STATUSES},
}

# Foreign keys: (table, column) -> referenced table (on its id). NULL passes.
REFERENCES = {
    ("chantiers", "createur_id"): "utilisateurs",
    ("etapes", "chantier_id"): "chantiers",
    ("etape_intervenants", "etape_id"): "etapes",
    ("etape_intervenants", "intervenant_id"): "intervenants",
    ("photos", "etape_id"): "etapes",
    ("chantier_documents", "chantier_id"): "chantiers",
    ("chantier_documents", "uploader_id"): "utilisateurs",
    ("depenses", "chantier_id"): "chantiers",
    ("depenses", "etape_id"): "etapes",
    ("revenus", "chantier_id"): "chantiers",
    ("revenus", "etape_id"): "etapes",
    ("commentaires", "etape_id"): "etapes",
    ("commentaires", "utilisateur_id"): "utilisateurs",
    ("notifications", "utilisateur_id"): "utilisateurs",
}
