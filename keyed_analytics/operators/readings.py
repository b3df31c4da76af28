"""Daily energy readings: one reading per meter and day, complete series, revisions and audits.

Stored rows name their day as text, in two notations and sometimes with a time of day, and a day
can be stored several times. ``daily_readings`` settles both; the other operators build on it or
compare the table with its change feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyed_analytics.functions.dates import is_valid_day
from keyed_analytics.operators.merge import READING_KEY, latest_by_key, reduce_changes
from keyed_analytics.operators.ranges import broadcast_if_small
from keyed_analytics.session import work_root


def day_of(date_text: Column) -> Column:
    """The real date that the first ten characters name, as yyyy-MM-dd or yyyy/MM/dd; otherwise null."""
    start = F.substring(date_text, 1, 10)
    dashed = F.when(start.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.translate(start, "/", "-")).otherwise(start)
    return F.when(is_valid_day(dashed), dashed.try_cast("date"))


def daily_readings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One reading per meter and day from stored rows; returns ``(readings, quarantine)``.

    A day's reading ``(mp_id, day, energy_kwh)`` is that of its latest ``updated_at``, then the larger
    energy, null lowest, whatever salt it is stored under. Rows without a real date go to the
    quarantine with reason ``no_date``.
    """
    dated = rows.withColumn("day", day_of(F.col("data_date")))
    readings = latest_by_key(dated.where("day IS NOT NULL").select("mp_id", "day", "energy_kwh", "updated_at"),
                             ["mp_id", "day"], ["updated_at", "energy_kwh"])
    bad = dated.where("day IS NULL").drop("day").withColumn("reason", F.lit("no_date"))
    return readings.select("mp_id", "day", "energy_kwh"), bad


def newest_readings(readings: DataFrame) -> DataFrame:
    """The newest day of each meter that has a reading, with that reading."""
    return (readings.where("energy_kwh IS NOT NULL").groupBy("mp_id")
            .agg(F.max("day").alias("day"), F.max_by("energy_kwh", "day").alias("energy_kwh")))


def filled_series(readings: DataFrame) -> DataFrame:
    """Each meter's readings with a row for every day from its first to its last one.

    Days without a reading get a value on the straight line between the readings around them and
    ``estimated`` true. A meter's years are worked on separately: a day's next reading is in its own
    year or the first of the meter's next year with readings.
    """
    known = readings.where("energy_kwh IS NOT NULL").withColumn("_year", F.year("day"))
    firsts = known.groupBy("mp_id", "_year").agg(F.min(F.struct("day", "energy_kwh")).alias("_first"))
    by_meter = Window.partitionBy("mp_id").orderBy("_year")  # one row for each year
    following = firsts.select("mp_id", "_year", F.lead("_first").over(by_meter).alias("_later"))
    in_year = Window.partitionBy("mp_id", "_year").orderBy("day")
    spans = (known.withColumn("_next", F.lead(F.struct("day", "energy_kwh")).over(in_year))
             .join(following, ["mp_id", "_year"])
             .select("mp_id", F.col("day").alias("_from"), F.col("energy_kwh").alias("_kwh"), F.coalesce("_next", "_later").alias("_next")))
    length = F.coalesce(F.date_diff("_next.day", "_from"), F.lit(1))
    at = F.col("_at")
    between = F.col("_kwh") + (F.col("_next.energy_kwh") - F.col("_kwh")) * at / length
    return (spans.withColumn("_at", F.explode(F.sequence(F.lit(0), length - 1)))
            .select("mp_id", F.date_add("_from", at).alias("day"),
                    F.when(at == 0, F.col("_kwh")).otherwise(between).alias("energy_kwh"), (at > 0).alias("estimated")))


def unmatched_readings(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keys of the change feed whose stored reading is missing or differs from their latest change.

    Null equals null and NaN equals NaN. Both sides are reduced to one row per key before they are joined.
    """
    expected = reduce_changes(changes).withColumnRenamed("energy_kwh", "expected_kwh")
    held = latest_by_key(stored.select(*READING_KEY, "energy_kwh", "updated_at"), READING_KEY, ["updated_at", "energy_kwh"])
    both = expected.join(held.select(*READING_KEY, F.struct("energy_kwh").alias("_held")), list(READING_KEY), "left")
    return (both.where(~F.struct(F.col("expected_kwh").alias("energy_kwh")).eqNullSafe(F.col("_held")))
            .select(*READING_KEY, F.when(F.col("_held").isNull(), "missing").otherwise("different").alias("finding"),
                    "expected_kwh", F.col("_held.energy_kwh").alias("stored_kwh"), "seq"))


#: Changes of one key that are put in order by one task; a key with more is cut into ranges of ``seq``.
CHANGES_AT_ONCE = 1_000_000
#: Groups of keys that are counted before single keys are.
KEY_GROUPS = 65_536


def keys_with_more(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    """The keys that more than ``most`` rows have.

    Rows are counted by a hash of their key first, which needs little memory and hardly any shuffle. Single
    keys are counted only in groups that have more than ``most`` rows.
    """
    grouped = rows.select(*key, F.pmod(F.xxhash64(*key), F.lit(KEY_GROUPS)).alias("_group"))
    full = grouped.groupBy("_group").count().where(F.col("count") > most).select("_group")
    return (grouped.join(F.broadcast(full), "_group", "left_semi")  # at most KEY_GROUPS numbers
            .groupBy(*key).count().where(F.col("count") > most).select(*key))


def reading_revisions(changes: DataFrame, most_at_once: int = CHANGES_AT_ONCE) -> DataFrame:
    """Every value that each reading has had: one row per change that gave it another one, numbered by ``seq``.

    ``next_seq`` is the seq of the key's next revision, null for the last. Copies of a change count once: in
    order they follow each other, and a copy doesn't alter the value.
    Keys with more than ``most_at_once`` changes are cut into ranges of that many ``seq`` values. Ranges
    are ordered by themselves, then told what the range before and after them holds.
    """
    key = list(READING_KEY)
    rows = changes.select(*key, (F.col("energy_kwh") + 0.0).alias("energy_kwh"), "seq", "changed_at", "source")  # -0.0 becomes 0.0
    work_root(changes.sparkSession)
    large = keys_with_more(changes, key, most_at_once).checkpoint().withColumn("_large", F.lit(True))  # few keys, used several times
    cut = (rows.join(broadcast_if_small(large), key, "left")
           .withColumn("_range", F.when(F.col("_large"), F.floor(F.col("seq") / most_at_once))))
    in_range, by_range = Window.partitionBy(*key, "_range").orderBy("seq", "energy_kwh"), Window.partitionBy(*key).orderBy("_range")

    def with_ranges(rows: DataFrame, edges: DataFrame) -> DataFrame:
        """Join figures of the ranges of large keys; other keys have one range and none."""
        return rows.join(edges, [*key, "_range"], "left")

    value = F.struct("energy_kwh")
    last = (cut.where("_range IS NOT NULL").groupBy(*key, "_range").agg(F.max_by(value, "seq").alias("_last"))
            .select(*key, "_range", F.lag("_last").over(by_range).alias("_before")))
    # The value before is taken as a plain column: a struct made for the window would be shuffled beside the value itself.
    numbered = cut.withColumns({"_place": F.row_number().over(in_range), "_previous": F.lag("energy_kwh").over(in_range)})
    revised = (with_ranges(numbered, last)
               .where(~F.when(F.col("_place") > 1, F.col("energy_kwh").eqNullSafe(F.col("_previous"))).otherwise(value.eqNullSafe(F.col("_before")))))
    counts = (revised.where("_range IS NOT NULL").groupBy(*key, "_range").agg(F.count("*").alias("_n"), F.min("seq").alias("_first"))
              .select(*key, "_range", (F.sum("_n").over(by_range) - F.col("_n")).alias("_earlier"), F.lead("_first").over(by_range).alias("_later")))
    return (with_ranges(revised.withColumns({"_number": F.row_number().over(in_range), "_next": F.lead("seq").over(in_range)}), counts)
            .select(*key, (F.col("_number") + F.coalesce("_earlier", F.lit(0))).cast("bigint").alias("revision"), "energy_kwh", "seq",
                    "changed_at", "source", F.coalesce("_next", "_later").alias("next_seq")))


def plausibility(readings: DataFrame, days: int = 28, most_times: float = 100.0) -> DataFrame:
    """Compare each reading with the median of its meter's readings on the ``days`` calendar days before it.

    Adds ``baseline_kwh`` (null without earlier readings) and ``verdict``: ``negative``, ``too high`` above
    ``most_times`` a positive baseline, or ``plausible``. Expects one row per meter and day; rows
    without a reading are left out. Implausible readings stay in later baselines, where a median
    hardly notices them.
    """
    before = Window.partitionBy("mp_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier, n = F.col("_earlier"), F.size("_earlier")
    # The two middle values; they are the same one if the number is odd.
    median = (F.get(earlier, F.floor((n - 1) / 2).cast("int")) + F.get(earlier, F.floor(n / 2).cast("int"))) / 2
    kwh, baseline = F.col("energy_kwh"), F.col("baseline_kwh")
    return (readings.where("energy_kwh IS NOT NULL")
            .withColumn("_earlier", F.sort_array(F.collect_list("energy_kwh").over(before)))
            .select("mp_id", "day", "energy_kwh", F.when(n > 0, median).alias("baseline_kwh"))
            .withColumn("verdict", F.when(kwh < 0, "negative").when((baseline > 0) & (kwh > most_times * baseline), "too high")
                        .otherwise("plausible")))


def corrected_bills(changes: DataFrame, billing_day: int = 5) -> DataFrame:
    """Monthly bills that changes made after billing have altered.

    ``changes`` has ``mp_id``, ``day``, ``energy_kwh``, ``seq`` and ``changed_at``. A month is billed when
    ``billing_day`` of the next month begins, with each day's latest change (by ``seq``) until then.
    Returns the energy billed, the energy due by all changes, and the number of days that differ. Null
    equals null and NaN equals NaN. Changes are reduced to one row per meter and day before anything
    else, partly before the shuffle, so a meter with very many changes doesn't fill one task.
    """
    billed_at = F.date_add(F.add_months(F.trunc("day", "month"), 1), billing_day - 1).cast("timestamp_ntz")
    in_time = F.when(F.col("changed_at") < billed_at, F.col("seq"))
    by_day = changes.groupBy("mp_id", "day").agg(F.max_by("energy_kwh", in_time).alias("billed"), F.max_by("energy_kwh", "seq").alias("current"))
    return (by_day.groupBy("mp_id", F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.sum("billed").alias("billed_kwh"), F.sum("current").alias("current_kwh"),
                 F.count_if(~F.col("billed").eqNullSafe(F.col("current"))).alias("days_changed"))
            .where("days_changed > 0"))


def with_readings_around(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each event's last reading of its meter at or before ``event_time``, and the first one after it.

    ``readings`` has ``mp_id``, ``event_time`` and ``kwh``, once for each meter and time. Adds ``before_time``,
    ``before_kwh``, ``after_time`` and ``after_kwh``, null where there is no such reading. A meter's days are
    searched separately. Only their first and last readings are passed on to other days, so a meter
    with very many readings is spread over tasks.
    """
    day, reading = F.to_date("event_time").alias("_day"), F.struct(F.col("event_time").alias("time"), "kwh")
    both = (events.select("*", day, F.lit(None).cast("struct<time:timestamp_ntz,kwh:double>").alias("_reading"), F.lit(True).alias("_event"))
            .unionByName(readings.select("mp_id", "event_time", day, reading.alias("_reading"), F.lit(False).alias("_event")),
                         allowMissingColumns=True))
    of_day = Window.partitionBy("mp_id", "_day").orderBy("event_time", "_event")  # a reading at the time of an event comes first
    of_meter = Window.partitionBy("mp_id").orderBy("_day")  # one row for each day

    def last_until(column: str, window, end: int):
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, end))

    def first_after(column: str, window):
        return F.first(column, ignorenulls=True).over(window.rowsBetween(1, Window.unboundedFollowing))

    taken_at = F.col("_reading.time")
    days = (both.groupBy("mp_id", "_day").agg(F.min_by("_reading", taken_at).alias("_first"), F.max_by("_reading", taken_at).alias("_last"))
            .select("mp_id", "_day", last_until("_last", of_meter, -1).alias("_day_before"), first_after("_first", of_meter).alias("_day_after")))
    found = (both.withColumns({"_before": last_until("_reading", of_day, 0), "_after": first_after("_reading", of_day)})
             .where("_event").join(days, ["mp_id", "_day"])
             .withColumns({"_before": F.coalesce("_before", "_day_before"), "_after": F.coalesce("_after", "_day_after")}))
    return found.select(*events.columns, *[F.col(f"_{side}.{part}").alias(f"{side}_{part}") for side in ("before", "after") for part in ("time", "kwh")])
