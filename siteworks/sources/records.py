"""Files of JSON or form-encoded records as typed rows.

A record file is a JSON-lines file whose lines hold a number ``seq``, the record's
label, and ``corps``, the record exactly as it was sent. So records with line breaks
stay in one piece, and a record that can't be read is kept unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteworks.model import SCHEMAS
from siteworks.session import run_folder
from siteworks.sources.requests import as_date, as_number, form_text, unreadable
from siteworks.sources.tables import read_snapshot, write_snapshot

RECORD_FILE = "seq bigint, corps string"
# The columns of both ledgers, as they are sent.
LEDGER_FIELDS = {name: SCHEMAS[table][name].dataType for table, name in (
    ("depenses", "chantier_id"), ("depenses", "etape_id"), ("depenses", "description"), ("depenses", "montant"),
    ("depenses", "categorie"), ("revenus", "source"), ("depenses", "date"))}


def whole_json(text: Column) -> Column:
    """A JSON document as VARIANT, NULL when the text is none or goes on behind it.

    The parser stops at the end of the first value. Put into a list and into an object,
    a text with anything behind that value fails in at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"_":'), text, F.lit("}")))
    return F.when(held.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def _as_sent(text: Column, dtype: T.DataType) -> Column:
    """The value of a text sent for a column of this type, NULL when it does not fit."""
    if isinstance(dtype, T.DateType):
        return as_date(text)
    if isinstance(dtype, T.LongType):
        number = as_number(text, "decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast(dtype))
    return as_number(text, dtype)


def typed_records(records: DataFrame, fmt: str, fields: dict[str, T.DataType]) -> DataFrame:
    """Records (seq, corps) in format 'json' or 'form' with their ``fields`` as typed columns.

    Absent and null fields are NULL and unknown ones are ignored. Numbers and dates may be
    sent as text, where empty text is NULL. A value that does not fit its column is NULL and
    the column is listed in ``erreurs``. ``valide`` is false for a JSON record that does not
    parse or is no object; all its fields are NULL. A field sent twice counts once: the last
    of a JSON object, the first of a form.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if fmt == "json":
        parsed = records.withColumn("_doc", whole_json(F.col("corps")))
        is_object = F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False))
    else:
        parsed, is_object = records, F.lit(True)
    parsed = parsed.withColumn("valide", is_object)

    def sent(name: str) -> Column:
        if fmt == "form":
            return form_text(F.col("corps"), name)
        return F.when(F.col("valide"), F.try_variant_get("_doc", f"$.{name}", "string"))

    texts = parsed.select("seq", "corps", "valide", *(["_doc"] if fmt == "json" else []),
                          *[sent(name).alias(f"_{name}") for name in fields])
    values, wrong = {}, {}
    for name, dtype in fields.items():
        text = F.col(f"_{name}")
        if not isinstance(dtype, T.StringType):
            values[name] = _as_sent(text, dtype)
            wrong[name] = unreadable(text, values[name])
        elif fmt == "json":
            # A list or an object is no text.
            kind = F.schema_of_variant(F.try_variant_get("_doc", f"$.{name}", "variant"))
            wrong[name] = text.isNotNull() & kind.rlike("^(OBJECT|ARRAY)")
            values[name] = F.when(~wrong[name], text)
        else:
            values[name], wrong[name] = text, F.lit(False)
    errors = F.array_compact(F.array(*[F.when(wrong[name], F.lit(name)) for name in sorted(fields)]))
    return texts.select("seq", "corps", "valide", *[values[name].alias(name) for name in fields], errors.alias("erreurs"))


def read_records(spark: SparkSession, folder: str, fmt: str, fields: dict[str, T.DataType]) -> DataFrame:
    """The record files of a folder as typed rows (see ``typed_records``), with each record as sent in ``corps``."""
    return typed_records(spark.read.schema(RECORD_FILE).json(folder), fmt, fields)


def load_ledger_files(spark: SparkSession, json_folder: str, form_folder: str) -> DataFrame:
    """Expense and revenue records of two folders of record files, written as one typed table.

    Records that can't be read are also written, unchanged, to a quarantine table beside it.
    """
    rows = read_records(spark, json_folder, "json", LEDGER_FIELDS).unionByName(
        read_records(spark, form_folder, "form", LEDGER_FIELDS))
    folder = run_folder(spark, "load_ledger_files")
    write_snapshot(rows.drop("corps"), folder, "enregistrements")
    write_snapshot(rows.where(~F.col("valide")).select("seq", "corps"), folder, "quarantaine")
    return read_snapshot(spark, folder, "enregistrements")
