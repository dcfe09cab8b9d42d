"""The write-request log as typed change records.

The tracking service logs every write request it receives: arrival order
(``seq``), time, authenticated actor, method, path, content type and raw body.
Redelivered rows repeat a ``seq`` with identical content, so each ``seq`` is kept
once. Bodies are JSON, or form-encoded for some expense and revenue posts; photo
uploads carry their file metadata as JSON. Parsing stays in built-in
expressions: JSON through the VARIANT type (``try_parse_json``), forms by
splitting on ``&`` and URL-decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteworks.functions.expr import distinct_by

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"


def _kind(content_type: Column) -> Column:
    ct = F.lower(F.trim(content_type))
    return (
        F.when(ct.startswith(JSON_TYPE), "json")
        .when(ct.startswith(FORM_TYPE), "form")
        .when(content_type.isNull(), "aucun")
    )


def _form_pairs(body: Column) -> Column:
    return F.split(body, "&")


def _form_value(body: Column, name: str) -> Column:
    """What stands behind the first ``name=`` of a form body (NULL if absent)."""
    prefix = f"{name}="
    hit = F.try_element_at(F.filter(_form_pairs(body), lambda p: p.startswith(prefix)), F.lit(1))
    return F.substr(hit, F.lit(len(prefix) + 1))


def form_field(body: Column, name: str) -> Column:
    """URL-decoded value of the first ``name=`` pair of a form body (NULL if absent)."""
    return F.try_url_decode(_form_value(body, name))


def form_text(body: Column, name: str) -> Column:
    """Like ``form_field``, but a value that can't be URL-decoded is kept as sent."""
    return F.coalesce(form_field(body, name), _form_value(body, name))


def _form_ok(body: Column) -> Column:
    """False when a pair of the form cannot be URL-decoded."""
    return F.forall(
        _form_pairs(body),
        lambda p: F.try_url_decode(p).isNotNull(),
    )


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """One typed row per distinct ``seq`` of the request log.

    Adds ``route`` (the path with each run of digits replaced by ``:id``),
    ``cible`` and ``cible2`` (first and second numbers of the path), ``format``
    ('json', 'form', 'aucun' when there is no content type, NULL otherwise),
    ``doc`` (the body as VARIANT when it is JSON-like), and ``valide`` (false when
    a body exists but does not parse as its format). Photo uploads
    (``multipart/form-data``) carry their metadata as JSON and are parsed as such.
    JSON objects that repeat a key are legal (the last value counts), which the
    session must allow when the plan runs.
    """
    api_requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    req = distinct_by(api_requests, "seq")
    numbers = F.regexp_extract_all(F.col("path"), F.lit(r"[0-9]+"), 0)
    kind = _kind(F.col("content_type"))
    is_form = kind == "form"
    doc = F.when(~is_form | kind.isNull(), F.try_parse_json("body"))
    body_ok = (
        F.when(F.col("body").isNull(), True)
        .when(is_form, _form_ok(F.col("body")))
        .otherwise(F.col("doc").isNotNull())
    )
    return (
        req.withColumn("route", F.regexp_replace("path", r"[0-9]+", ":id"))
        .withColumn("cible", F.try_element_at(numbers, F.lit(1)).try_cast("bigint"))
        .withColumn("cible2", F.try_element_at(numbers, F.lit(2)).try_cast("bigint"))
        .withColumn("format", kind)
        .withColumn("doc", doc)
        .withColumn("valide", body_ok)
    )


def field(name: str) -> Column:
    """Text of body field ``name`` (``a.b`` for nested JSON), NULL when absent or null.

    JSON numbers and booleans come back as their text; form values URL-decoded.
    """
    from_json = F.try_variant_get(F.col("doc"), f"$.{name}", "string")
    if "." in name:
        return from_json
    return F.when(F.col("format") == "form", form_field(F.col("body"), name)).otherwise(from_json)


PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def as_number(text: Column, dtype: str = "decimal(15,2)") -> Column:
    """The value of a text holding a plain number (``12,5`` is not one), else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))


def as_integer(text: Column, dtype: str = "bigint") -> Column:
    """The value of a text holding an integer (JSON ``7`` or ``"7"``), else NULL."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(dtype))


def as_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def unreadable(text: Column, parsed: Column, empty_is_none: bool = True) -> Column:
    """A value was sent but could not be read as its type.

    Empty text counts as no value, or with ``empty_is_none`` off as an unreadable one.
    """
    sent = text.isNotNull() & (text != "") if empty_is_none else text.isNotNull()
    return sent & parsed.isNull()


def is_empty(text: Column) -> Column:
    """A text is missing: NULL or empty. ``"0"`` is a text like any other."""
    return text.isNull() | (text == "")


def is_missing(text: Column) -> Column:
    """An id, amount or date is missing in the service's sense: NULL, empty text or the number 0."""
    return is_empty(text) | (text.rlike(PLAIN_NUMBER) & (text.try_cast("double") == 0))


def is_falsy(name: str) -> Column:
    """Text field ``name`` is missing: NULL, empty, or sent as the number 0 (the text "0" is a value)."""
    sent = F.to_json(F.try_variant_get(F.col("doc"), f"$.{name}", "variant"))
    return is_empty(field(name)) | F.coalesce(~sent.startswith('"') & is_missing(field(name)), F.lit(False))


PARSED_COLUMNS = ("seq", "received_at", "actor_id", "method", "route", "cible", "cible2", "format", "valide")


def request_records(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log as typed change records, and the quarantine of unparsable bodies.

    Records keep each request once with its route, target ids, body format and
    validity; the quarantine holds the requests whose body does not parse, as
    received.
    """
    parsed = parse_requests(api_requests)
    records = parsed.select(*PARSED_COLUMNS)
    quarantine = parsed.where(~F.col("valide")).select(
        "seq", "received_at", "actor_id", "method", "path", "content_type", "body"
    )
    return records, quarantine
