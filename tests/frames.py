"""Small typed tables built in tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from siteworks.model import SCHEMAS
from siteworks.sources.tables import tables_from


def table(spark, name, rows):
    """A table with the declared schema; rows are dicts, absent columns NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def bundle(spark, **rows):
    """A table bundle where every tracking table exists (empty unless given)."""
    frames = {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return tables_from(spark, **frames)


D = Decimal
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
