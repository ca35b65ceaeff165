"""Raw candle payloads: decoding, permissive parsing and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.functions.epochs import (
    epoch_nanos_to_timestamp,
    epoch_seconds_to_text,
)
from candleflow.functions.schemas import PROCESSED_FROM_RAW, RAW_CANDLE_DDL

CORRUPT = "_corrupt"
FLOAT_FIELDS = ("open", "close", "min", "max", "ask", "bid", "volume")
_PARSE_SCHEMA = f"{RAW_CANDLE_DDL}, {CORRUPT} STRING"
# Every JSON value fits a STRING field, so this probe only fails on text that
# is not a JSON object.
_OBJECT_PROBE_SCHEMA = f"_probe STRING, {CORRUPT} STRING"
_CORRUPT_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"}


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def encode_payload(text: Column) -> Column:
    """UTF-8 text as message bytes."""
    return text.cast("binary")


def parse_raw_candle(text: Column) -> Column:
    """Parse candle JSON text against the fixed raw schema.

    Permissive: a field of the wrong type or out of range is null while the
    others are kept. The result has the raw fields plus ``_corrupt``, set by
    Spark whenever anything in the text failed to convert.
    """
    return F.from_json(text, _PARSE_SCHEMA, _CORRUPT_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """Whether non-empty text is a JSON object, given its parse.

    The cheap typed parse flags both broken text and single bad fields; only
    flagged rows pay for the second, all-text probe that tells them apart.
    """
    probe = F.from_json(text, _OBJECT_PROBE_SCHEMA, _CORRUPT_OPTIONS)
    return F.when(parsed.isNull(), F.lit(False)).when(
        parsed[CORRUPT].isNull(), F.lit(True)
    ).otherwise(probe.isNotNull() & probe[CORRUPT].isNull()) & ~_has_more_text(text)


def _has_more_text(text: Column) -> Column:
    """Whether something follows the first JSON value, which the parser itself doesn't look at.

    Only texts with something after a closing brace are parsed again, as one
    field of an object whose next field must still be found.
    """
    wrapped = F.from_json(F.concat(F.lit('{"all":'), text, F.lit(',"end":1}')), "all STRING, end INT")
    return F.when(text.rlike(r"\}\s*\S"), F.coalesce(wrapped["end"] != 1, F.lit(True))).otherwise(F.lit(False))


def payload_state(text: Column, parsed: Column) -> Column:
    """'empty', 'unparseable' or 'object' for message text and its parse."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(is_json_object(text, parsed), F.lit("object"))
        .otherwise(F.lit("unparseable"))
    )


def raw_field(parsed: Column, is_object: Column, name: str) -> Column:
    """A raw field, nulled when the text was not a JSON object or a price is too large for its type."""
    value = parsed[name]
    return F.when(is_object & (F.abs(value) < float("inf")) if name in FLOAT_FIELDS else is_object, value)


def processed_columns(parsed: Column, is_object: Column) -> list[Column]:
    """The 13 processed candle columns from a raw parse, in publication order."""
    def field(name: str) -> Column:
        return raw_field(parsed, is_object, name)

    converted = {
        "at": epoch_nanos_to_timestamp(field("at")),
        "from": epoch_seconds_to_text(field("from")),
        "to": epoch_seconds_to_text(field("to")),
    }
    return [converted.get(raw, field(raw)).alias(out) for raw, out in PROCESSED_FROM_RAW]


def encode_processed_json(*cols: str) -> Column:
    """JSON of the processed fields in order, null fields omitted.

    Timestamps are written as ISO-8601 with milliseconds and the zone offset,
    which is 'Z' under the UTC session zone.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
