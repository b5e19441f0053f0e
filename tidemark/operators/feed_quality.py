"""What is wrong with a feed's deliveries: missing, empty, late and restated days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import null_if_nan, safe_div
from tidemark.operators.timeseries import spread
from tidemark.sources.schemas import ONCHAIN_MEASURES

#: Seconds after midnight UTC of the next day at which the daily report runs.
REPORT_SECONDS = 16 * 3600 + 10 * 60


def delivered_days(raw: DataFrame) -> DataFrame:
    """(asset, series, date, is_null, is_late, is_restated) for every day that has a delivery.

    Null: the latest delivery has no value.  Late: the first value came after
    the daily report of the next day.  Restated: deliveries differ in value.
    All three come from one partial aggregate over the deliveries.
    """
    values = raw.select("asset", F.col("time").alias("date"), "loaded_at", *[null_if_nan(m).alias(m) for m in ONCHAIN_MEASURES])
    rows = values.unpivot(["asset", "date", "loaded_at"], ONCHAIN_MEASURES, "series", "value")
    days = rows.groupBy("asset", "series", "date").agg(
        F.max_by("value", "loaded_at").alias("current"),
        F.min(F.when(F.col("value").isNotNull(), F.col("loaded_at"))).alias("first_loaded"),
        (F.min("value") != F.max("value")).alias("differs"),
    )
    due = F.timestamp_seconds((F.unix_date("date") + 1).cast("long") * 86400 + REPORT_SECONDS)
    return days.select(
        "asset",
        "series",
        "date",
        F.col("current").isNull().alias("is_null"),
        F.coalesce(F.col("first_loaded") > due, F.lit(False)).alias("is_late"),
        F.coalesce("differs", F.lit(False)).alias("is_restated"),
    )


def quality_counts(days: DataFrame) -> DataFrame:
    """Per asset and series, the days delivered, missing in between, null, late and restated."""
    span = F.date_diff(F.max("date"), F.min("date")) + 1
    return days.groupBy("asset", "series").agg(
        F.count("*").alias("days"),
        (span - F.count("*")).cast("long").alias("missing_days"),
        F.count_if("is_null").alias("null_days"),
        F.count_if("is_late").alias("late_days"),
        F.count_if("is_restated").alias("restated_days"),
    )


def affected_days(days: DataFrame) -> DataFrame:
    """(asset, series, date, problem): every day with something wrong, the missing ones included."""
    found = F.filter(
        F.array(*[F.when(F.col(f"is_{p}"), F.lit(p)) for p in ("null", "late", "restated")]), lambda p: p.isNotNull()
    )
    wrong = days.select("asset", "series", "date", F.explode(found).alias("problem"))
    spans = days.groupBy("asset", "series").agg(F.sequence(F.min("date"), F.max("date")).alias("all"))
    calendar = spans.select("asset", "series", F.explode("all").alias("date"))
    missing = calendar.join(days, ["asset", "series", "date"], "left_anti").withColumn("problem", F.lit("missing"))
    return wrong.unionByName(missing)


def published_values(raw: DataFrame) -> DataFrame:
    """(asset, series, date, published_value): what each day's report knew, where it knew anything.

    A delivery is current from the first report after its arrival until the
    next delivery of its day.  A report shows the latest day with a current
    value.  No day is looked at beyond the next one that had its value in
    time and never lost it, so a value is repeated only over real gaps.
    """
    first_report = f"(unix_micros(loaded_at) - {REPORT_SECONDS}000000 + 86399999999) div 86400000000 - 1"
    deliveries = raw.dropDuplicates(["asset", "time", "loaded_at"]).select(
        "asset",
        F.unix_date("time").alias("day"),
        F.expr(first_report).cast("int").alias("known"),
        "loaded_at",
        *[null_if_nan(m).alias(m) for m in ONCHAIN_MEASURES],
    )
    of_day = Window.partitionBy("asset", "day").orderBy("loaded_at")
    deliveries = deliveries.withColumns(
        {"replaced": F.lead("known").over(of_day), "first_known": F.first("known").over(of_day)}
    ).drop("loaded_at")
    ids = ["asset", "day", "known", "replaced", "first_known"]
    rows = spread(deliveries.unpivot(ids, ONCHAIN_MEASURES, "series", "value"), ["asset", "series"])
    series = Window.partitionBy("asset", "series")
    always = F.min(F.col("value").isNotNull()).over(Window.partitionBy("asset", "series", "day"))
    rows = rows.withColumns({"_always": always, "_end": F.max("day").over(series)})
    sure = F.when(F.col("_always") & (F.col("first_known") <= F.col("day")), F.col("day"))
    later = series.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_sure", F.min(sure).over(later)).where(F.col("value").isNotNull())
    first, last = F.greatest("day", "known"), F.least(F.col("replaced") - 1, F.col("_sure") - 1, "_end")
    shown = rows.where(first <= last).select("asset", "series", "day", "value", F.explode(F.sequence(first, last)).alias("on"))
    return shown.groupBy("asset", "series", F.date_from_unix_date("on").alias("date")).agg(
        F.max_by("value", "day").alias("published_value")
    )


def published_revisions(filled: DataFrame, raw: DataFrame) -> DataFrame:
    """Days whose published value differs from ``filled``, the forward-filled values known now."""
    keys = ["asset", "series", "date"]
    rows = spread(filled, keys).join(spread(published_values(raw), keys), keys, "left")
    published, current = F.col("published_value"), F.col("value_filled")
    return rows.where(~published.eqNullSafe(current)).select(
        "asset",
        "series",
        "date",
        "published_value",
        current.alias("current_value"),
        (F.lit(100.0) * safe_div(current - published, published)).alias("change_pct"),
    )
