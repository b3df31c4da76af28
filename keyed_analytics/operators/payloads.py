"""JSON payloads of topic records: members with their types, checked readings and alarms.

A payload is parsed once, and its members keep their JSON types: the number 5 is not the text
"5". ``alarm_of`` takes a record as one struct column and returns null for other records, so it can
be passed to a consumer as the function that handles a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def json_members(payload: Column, names: Sequence[str]) -> Column:
    """The named members of a payload that is exactly one JSON object, as variants; null for any other payload.

    As the only element of an array, a payload can't have text or another object after it.
    """
    fields = ",".join(f"`{name}`:variant" for name in names)
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<struct<{fields}>>",
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The function refers to its argument, not to the parser, so the payload is parsed once.
    only = F.transform(F.array(elements), lambda e: F.when(F.size(e) == 1, F.get(e, F.lit(0))))
    return F.get(only, F.lit(0))


def _of_type(member: Column, json_types: str, spark_type: str) -> Column:
    return F.when(F.schema_of_variant(member).rlike(f"^({json_types})"), F.try_variant_get(member, "$", spark_type))


def integer_member(member: Column) -> Column:
    """A JSON integer within 64 bits, written without fraction or exponent; otherwise null."""
    return _of_type(member, "BIGINT", "bigint")


def number_member(member: Column) -> Column:
    """A finite JSON number; otherwise null."""
    value = _of_type(member, "BIGINT|DECIMAL|DOUBLE", "double")
    return F.when(F.abs(value) < float("inf"), value)


def text_member(member: Column) -> Column:
    """A JSON string; otherwise null."""
    return _of_type(member, "STRING", "string")


def local_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text as a timestamp without time zone; null when not a real time."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    F.substring(text, 18, 2).cast("decimal(16,6)"))
    return F.when(text.rlike(LOCAL_TIME_SHAPE), made)


def handled(records: DataFrame, handle: Callable[[Column], Column], out_col: str = "handled") -> DataFrame:
    """Add what ``handle`` returns for each record, given as one struct column.

    Exploding an array of one value keeps Spark from copying the expression into every later
    step that uses a part of the value.
    """
    return records.select(*records.columns, F.explode(F.array(handle(F.struct(*records.columns)))).alias(out_col))


def _typed_reading(payload: Column) -> Column:
    typed = F.transform(F.array(json_members(payload, ("mp_id", "kwh", "event_time"))), lambda m: F.struct(
        m.isNotNull().alias("_object"), integer_member(m["mp_id"]).alias("mp_id"), number_member(m["kwh"]).alias("kwh"),
        local_time(text_member(m["event_time"])).alias("event_time")))
    return F.get(typed, F.lit(0))


def parse_reading_payloads(records: DataFrame, msg_col: str = "msg",
                           keep: tuple[str, ...] = ("record_seq", "id")) -> tuple[DataFrame, DataFrame]:
    """Parse JSON payloads into ``(mp_id bigint, kwh double, event_time timestamp_ntz)``.

    A payload is good when it is a JSON object whose ``mp_id`` is an integer, ``kwh`` a
    number and ``event_time`` a ``yyyy-MM-ddTHH:mm:ss`` text naming a real time; other
    members are ignored. Returns ``(rows, quarantine)``; the quarantine keeps ``keep``, the
    payload and a ``reason``: null_msg, empty_msg, not_json_object or bad_fields.
    """
    typed = handled(records.select(*keep, msg_col), lambda record: _typed_reading(record[msg_col]), "_r").select(*keep, msg_col, "_r.*")
    msg = F.col(msg_col)
    reason = (F.when(msg.isNull(), F.lit("null_msg"))
              .when(F.trim(msg) == "", F.lit("empty_msg"))
              .when(~F.col("_object"), F.lit("not_json_object"))
              .when(F.col("mp_id").isNull() | F.col("kwh").isNull() | F.col("event_time").isNull(),
                    F.lit("bad_fields")))
    checked = typed.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(*keep, "mp_id", "kwh", "event_time")
    bad = checked.where(F.col("reason").isNotNull()).select(*keep, msg_col, "reason")
    return good, bad


def alarm_of(record: Column) -> Column:
    """``(mp_id, code, alarm_text)`` of a record whose ``msg`` has an integer ``mp_id`` and a text ``code``; null for others."""
    members = json_members(record["msg"], ("mp_id", "code", "text"))
    fields = F.transform(F.array(members), lambda m: F.struct(
        integer_member(m["mp_id"]).alias("mp_id"), text_member(m["code"]).alias("code"), text_member(m["text"]).alias("alarm_text")))
    found = F.filter(fields, lambda a: a["mp_id"].isNotNull() & a["code"].isNotNull())
    return F.get(found, F.lit(0))


def meter_message_of(record: Column) -> Column:
    """``(mp_id, event_time, code, kwh)`` of a record whose ``msg`` names a meter and a real time; null for others.

    ``code`` is null unless it is a text, and ``kwh`` unless it is a number.
    """
    members = json_members(record["msg"], ("mp_id", "event_time", "code", "kwh"))
    fields = F.transform(F.array(members), lambda m: F.struct(
        integer_member(m["mp_id"]).alias("mp_id"), local_time(text_member(m["event_time"])).alias("event_time"),
        text_member(m["code"]).alias("code"), number_member(m["kwh"]).alias("kwh")))
    return F.get(F.filter(fields, lambda f: f["mp_id"].isNotNull() & f["event_time"].isNotNull()), F.lit(0))
