"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd

TABLES = ("queue_messages", "topic_records", "max_messages", "max_records")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, dt.date):
        return (value - dt.date(1970, 1, 1)).days * 86_400_000_000
    if hasattr(value, "item"):
        return value.item()
    return value


def normalized(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(frame) -> list[tuple]:
    return normalized([tuple(r) for r in frame.collect()])


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    df = duckdb_rows(folder, sql)
    df = df[columns]
    return normalized(list(df.astype(object).itertuples(index=False, name=None)))


def assert_same_rows(frame, folder: str, sql: str) -> None:
    got = spark_rows(frame)
    want = sql_rows(folder, sql, frame.columns)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:5]
        missing = [r for r in want if r not in got_set][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly in Spark: {extra}\nonly in SQL: {missing}"
        )


def plan_of(frame, capsys) -> str:
    """The physical plan of ``frame``, as ``explain`` prints it."""
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def shuffled(frame, capsys) -> str:
    """The part of the plan below its last shuffle."""
    return plan_of(frame, capsys).rpartition("Exchange")[2]
