"""Compare a Spark DataFrame with a reference SQL statement run in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["order_messages", "archive_lines", "item_catalogue", "served_totals", "served_changes"]


def _spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c).cast("bigint")
        elif isinstance(f.dataType, (T.DecimalType, T.FloatType)):
            c = c.cast("double")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).select(*columns).collect()]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    sel = []
    for name, typ in zip(rel.columns, [str(t) for t in rel.types]):
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif typ == "DATE":
            sel.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        elif typ.startswith("DECIMAL") or typ in ("HUGEINT", "FLOAT"):
            sel.append(f"CAST({q} AS DOUBLE) AS {q}")
        elif typ == "BLOB":
            sel.append(f"hex({q}) AS {q}")
        else:
            sel.append(q)
    out = con.sql(f"SELECT {', '.join(sel)} FROM ({sql}) AS z")
    return list(out.columns), [tuple(r) for r in out.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Rows of ``df`` equal the SQL's rows (as multisets) on the SQL's columns.

    Columns the SQL leaves out (run-time clocks) are not compared.
    """
    columns, expected = duck_rows(sql, tables_dir)
    missing = [c for c in columns if c not in df.columns]
    assert not missing, f"missing columns {missing}"
    actual = _spark_rows(df, columns)
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    only_a, only_e = a - e, e - a
    assert not only_a and not only_e, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_e.values())} only in SQL, e.g. {list(only_e)[:3]}")
    return len(actual)
