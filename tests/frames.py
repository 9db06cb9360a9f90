"""Building small source tables by hand for edge-case tests."""

from __future__ import annotations

import datetime as dt
import decimal

from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import Sources


def _coerce(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "decimal":
        return decimal.Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name == "timestamp_ntz" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables: list[dict]) -> Sources:
    """A source bundle where unspecified tables are empty."""
    frames = {name: frame(spark, name, rows) for name, rows in tables.items()}
    for name in SCHEMAS:
        frames.setdefault(name, frame(spark, name, []))
    return Sources.from_frames(spark, **frames)


def codes(code_list: str, *pairs, **extra) -> list[dict]:
    out = []
    for p in pairs:
        row = {"code_list": code_list, "code_id": p[0], "code_name": p[1]}
        if len(p) > 2:
            row["parent_id"] = p[2]
        if len(p) > 3:
            row["is_terminal_level"] = p[3]
        if len(p) > 4:
            row["country_code"] = p[4]
        row.update(extra)
        out.append(row)
    return out
