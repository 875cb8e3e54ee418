"""Reading the JSON payload of a broker record.

The payload is parsed once into a VARIANT, which keeps the JSON type of each
field: a monitor id must be a JSON string, a speed a string or an integer made
of ASCII digits, and an event time a JSON integer. Parsing stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
SPEED_DIGITS = r"\A[0-9]{1,9}\z"
# A text in quotes, unless it is the name of a speed field.
_TEXTS = r'("speed"(?=[ \t\r\n]*:))|"(?:[^"\\]|\\.)*+"'
# An object or array that holds no other one.
_INNERMOST = r"[{\[][^{}\[\]]*+[}\]]"
# A number literal of the speed field, as it stands in the payload.
SPEED_LITERAL = r'"speed"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'

# Rejection reasons, in the order they are checked.
NOT_JSON = "not_json"
NO_MONITOR = "no_monitor"
NO_SPEED = "no_speed"
BAD_SPEED = "bad_speed"


def _type_of(field: Column) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(..), VOID for null, null when missing."""
    return F.schema_of_variant(field)


def _end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_payload(value: Column) -> Column:
    """The list ``[payload, mark]`` as a VARIANT, null if it is no JSON.

    The parser ignores what follows a complete value. With a mark behind the
    payload that only the payload's own hash gives, text after the object shows.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), _end_mark(value), F.lit("]")))


def _speed_literal(value: Column) -> Column:
    """The number of the object's own speed field as written (7.50), not that of a field inside another one."""
    inside = F.regexp_replace(F.regexp_replace(value, _TEXTS, "$1"), r"^[^{]*\{|\}[^}]*$", "")
    depth = F.sequence(F.lit(0), F.regexp_count(inside, F.lit(r"[{\[]")))
    outermost = F.aggregate(depth, inside, lambda text, _: F.regexp_replace(text, _INNERMOST, ""))
    return F.element_at(F.regexp_extract_all(outermost, F.lit(SPEED_LITERAL), F.lit(1)), -1)


def payload_columns(value: Column) -> dict[str, Column]:
    """Expressions over the parsed payload, keyed by output name.

    ``_v`` must be selected first (``parse_payload(value)``) and referenced by name,
    so the text is parsed once per record. A number's text is its literal in the payload.
    """
    v = F.col("_v")
    # Only an object can be read as these fields, all in one step; other values give null.
    fields = F.try_variant_get(v, "$[0]", "struct<monitor_id: variant, speed: variant, ts: variant>")
    is_object = fields.isNotNull() & F.coalesce(F.try_variant_get(v, "$[1]", "string") == _end_mark(value), F.lit(False))
    monitor_type, speed_type, ts_type = (_type_of(fields[name]) for name in ("monitor_id", "speed", "ts"))
    speed = F.try_variant_get(fields["speed"], "$", "string")
    # An integer has one spelling, but for -0.
    is_spelled = speed_type.isin(["DOUBLE", "FLOAT"]) | speed_type.startswith("DECIMAL") | (speed_type.isin(INTEGER_TYPES) & (speed == "0"))
    monitor_id = F.when(is_object & (monitor_type == "STRING"), F.try_variant_get(fields["monitor_id"], "$", "string"))
    speed_text = F.when(
        is_object & speed_type.isNotNull() & (speed_type != "VOID"),
        F.when(is_spelled, F.coalesce(_speed_literal(value), speed)).otherwise(speed),
    )
    event_ms = F.when(is_object & ts_type.isin(INTEGER_TYPES), F.try_variant_get(fields["ts"], "$", "bigint"))
    return {
        "is_object": is_object,
        "monitor_id": monitor_id,
        "speed_type": speed_type,
        "speed_text": speed_text,
        "event_ms": event_ms,
    }


def rejection_reason(is_object: Column, monitor_id: Column, speed_type: Column, speed_text: Column) -> Column:
    """The first failed check, or null for a valid reading."""
    speed_ok = (speed_type.isin(["STRING"] + INTEGER_TYPES)) & speed_text.rlike(SPEED_DIGITS)
    return (
        F.when(~is_object, F.lit(NOT_JSON))
        .when(monitor_id.isNull(), F.lit(NO_MONITOR))
        .when(speed_text.isNull(), F.lit(NO_SPEED))
        .when(~F.coalesce(speed_ok, F.lit(False)), F.lit(BAD_SPEED))
    )


def canonical_message(monitor_id: Column, speed: Column, ts: Column) -> Column:
    """``{"monitor_id":"<id>","speed":"<at least 3 digits>","ts":<epoch ms>}`` with no spaces."""
    return F.to_json(
        F.struct(
            monitor_id.alias("monitor_id"),
            F.format_string("%03d", speed).alias("speed"),
            F.unix_millis(ts).alias("ts"),
        )
    )
