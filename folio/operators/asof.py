"""What was known at a moment: running totals up to a point in time, per key.

A plain window would gather all rows of a key in one task, and one hotel or address may have a third of them.
So time is cut into days. Each day starts from the total of the days before it, and a task sees one key's day.
Keys with few rows need no such cut, which would only add a row for each of their days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.expressions import MICROS_PER_DAY


# A value is frequent if it has more than this share of all rows.
FREQUENT = 1 / 1000


def frequent_values(rows: DataFrame, columns: list[str]) -> dict[str, list]:
    """Per column its frequent values, and perhaps a few that are nearly so."""
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.expr(f"approx_top_k({c}, {round(1 / FREQUENT)}, {round(10 / FREQUENT)})").alias(c) for c in columns]).first()
    return {c: [top["item"] for top in found[c] or () if top["item"] is not None and top["count"] > found.rows * FREQUENT] for c in columns}


def known_before(asks: DataFrame, marks: DataFrame, key: str, values: list[str], total: Callable[[str], Column] = F.sum, by_day: Column | None = None) -> DataFrame:
    """``asks`` with the totals of ``values`` over the marks of the same key that lie before it.

    Both have ``key`` and ``at`` (microseconds), and ``asks`` some column more. The totals are NULL where nothing came before, as for a NULL key.
    ``by_day`` tells which keys have so many rows that they are cut into days; by default all are."""
    day = F.floor(F.col("at") / MICROS_PER_DAY)
    day = (day if by_day is None else F.when(F.coalesce(by_day, F.lit(True)), day)).alias("__day")
    nothing = [F.lit(None).cast(marks.schema[v].dataType).alias(v) for v in values]
    usable = marks.filter(F.col(key).isNotNull()).select(key, "at", *values, day)
    asked = asks.withColumn("__ask", F.struct(*[c for c in asks.columns if c not in (key, "at")])).select(key, "at", *nothing, day, "__ask")

    days = usable.filter("__day IS NOT NULL").groupBy(key, "__day").agg(*[total(v).alias(v) for v in values])
    days = days.unionByName(asked.filter(F.col(key).isNotNull() & F.col("__day").isNotNull()).select(key, "__day", *nothing)).groupBy(key, "__day").agg(*[total(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, (F.col("__day") * MICROS_PER_DAY - 1).alias("at"), *[total(v).over(earlier).alias(v) for v in values], "__day")

    before = Window.partitionBy(key, "__day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = usable.unionByName(carried).withColumn("__ask", F.lit(None).cast(asked.schema["__ask"].dataType)).unionByName(asked)
    totals = {v: F.when(F.col(key).isNotNull(), total(v).over(before)) for v in values}
    return rows.withColumns(totals).filter("__ask IS NOT NULL").select(*[c if c in (key, "at") else f"__ask.{c}" for c in asks.columns], *values)
