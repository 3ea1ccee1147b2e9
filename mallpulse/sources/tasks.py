"""Analysis tasks: parse each task's JSON filter conditions into typed, validated columns.

A task names a date range (inclusive, required), a user profile (age range,
professions, gender), cities, and session qualifiers (search keywords,
clicked categories), plus a target page flow. An empty string or a missing
key means "no restriction". The city key may be spelled ``city`` or
``cities``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT = r"\A[+-]?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def _tokens(c: Column) -> Column:
    """Comma tokens trimmed of blanks, empties dropped; null when none remain."""
    toks = F.filter(F.transform(F.split(c, ",", -1), lambda t: F.trim(t)), lambda t: t != "")
    return F.when(F.size(toks) > 0, toks)


def _parse_ints(toks: Column, typ: str) -> tuple[Column, Column]:
    """(parsed array or null, True when some token failed to parse)."""
    parsed = F.transform(toks, lambda t: F.when(t.rlike(_INT), t.try_cast(typ)))
    bad = F.coalesce(F.exists(parsed, lambda v: v.isNull()), F.lit(False))
    return F.when(~bad, parsed), bad


def _parse_int(c: Column) -> tuple[Column, Column]:
    parsed = F.when(c.rlike(_INT), c.try_cast("int"))
    return parsed, c.isNotNull() & parsed.isNull()


def _parse_date(c: Column) -> Column:
    return F.when(c.rlike(_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def task_conditions(tasks: DataFrame) -> DataFrame:
    """One row per task with its conditions typed, and ``valid`` telling whether it can run."""
    m = F.from_json(F.col("task_param"), "map<string,string>")
    raw = tasks.select("task_id", m.alias("m"))

    def key(name: str) -> Column:
        return _blank_to_null(F.col("m")[name])

    start_raw, end_raw = key("startDate"), key("endDate")
    start_date, end_date = _parse_date(start_raw), _parse_date(end_raw)
    start_age, bad_start = _parse_int(key("startAge"))
    end_age, bad_end = _parse_int(key("endAge"))
    city_raw = F.coalesce(key("city"), key("cities"))
    city_ids, bad_city = _parse_ints(_tokens(city_raw), "bigint")
    page_flow, bad_flow = _parse_ints(_tokens(key("targetPageFlow")), "bigint")
    bad_numbers = bad_start | bad_end | bad_city | bad_flow
    valid = (start_date.isNotNull() & end_date.isNotNull() & (end_date >= start_date)
             & ~bad_numbers
             & ~F.coalesce(start_age > end_age, F.lit(False)))
    return raw.select(
        "task_id",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        start_date.alias("start_date"), end_date.alias("end_date"),
        start_age.alias("start_age"), end_age.alias("end_age"),
        _tokens(key("professionals")).alias("professionals"),
        city_ids.alias("city_ids"),
        key("gender").alias("gender"),
        _tokens(key("keywords")).alias("keywords"),
        _tokens(key("categoryIds")).alias("category_ids"),
        page_flow.alias("page_flow"))


@dataclass(frozen=True)
class TaskConditions:
    """One task's parsed conditions, as plain values for building filters."""

    task_id: str
    valid: bool
    start_date: object = None
    end_date: object = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    city_ids: tuple[int, ...] | None = None
    gender: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[str, ...] | None = None
    page_flow: tuple[int, ...] | None = None

    @property
    def has_profile(self) -> bool:
        return any(v is not None for v in (self.start_age, self.end_age, self.professionals, self.gender))


def load_task(tasks: DataFrame, task_id: str) -> TaskConditions:
    """Parse the conditions of one task (a single row of the small task table)."""
    rows = task_conditions(tasks.filter(F.col("task_id") == task_id)).collect()
    if not rows:
        return TaskConditions(task_id=task_id, valid=False)
    r = rows[0].asDict()

    def tup(v):
        return tuple(v) if v is not None else None

    return TaskConditions(
        task_id=task_id, valid=bool(r["valid"]), start_date=r["start_date"], end_date=r["end_date"],
        start_age=r["start_age"], end_age=r["end_age"], professionals=tup(r["professionals"]),
        city_ids=tup(r["city_ids"]), gender=r["gender"], keywords=tup(r["keywords"]),
        category_ids=tup(r["category_ids"]), page_flow=tup(r["page_flow"]))


def default_task_id(tasks: DataFrame) -> str | None:
    """The earliest filed task, used when a job is run without naming one."""
    row = tasks.orderBy(F.col("created_at").asc(), F.col("task_id").asc()).select("task_id").first()
    return row["task_id"] if row else None
