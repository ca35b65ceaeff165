"""Which fields and value types raw payloads carry, whatever the fixed schema says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.payload import decode_payload
from candleflow.functions.schemas import RAW_FIELDS
from candleflow.sources.topics import scan_topic_pattern

#: JSON types by the first word of Spark's type of a variant; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def object_fields(text: Column) -> Column:
    """Top-level names of a JSON object with their values, as a map of variants; null for anything else.

    The text is read as the one element of a list, as the parser itself
    doesn't look at what follows the first value. Of repeated names the last
    counts, if ``spark.sql.variant.allowDuplicateKeys`` is on; else such an
    object is null.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit("]")))
    elements = F.try_variant_get(listed, "$", "array<variant>")
    # Both uses of the elements are needed for every row, so Spark parses the text once for them.
    only = F.try_element_at(elements, F.when(F.size(elements) == 1, F.lit(1)))
    return F.try_variant_get(only, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(named, kind), F.lit("number"))


TYPE_NAMES = [*JSON_TYPES.values(), "number"]


def _known_types(shapes: Column) -> Column:
    """The types of all fields of the fixed schema as one number, three bits for each field."""
    places = F.create_map(*[x for at, name in enumerate(RAW_FIELDS) for x in (F.lit(name), F.lit(8**at).cast("bigint"))])
    types = F.array(*map(F.lit, TYPE_NAMES))

    def add(total: Column, shape: Column) -> Column:
        place = F.coalesce(F.try_element_at(places, shape["field"]), F.lit(0))
        return total + place.cast("bigint") * F.array_position(types, shape["type"])

    return F.aggregate(shapes, F.lit(0).cast("bigint"), add)


def _read_types(known: Column) -> Column:
    """The fields and types that ``_known_types`` put into one number."""
    types = F.array(F.lit(None).cast("string"), *map(F.lit, TYPE_NAMES))
    numbers = [F.shiftright(known, 3 * at).bitwiseAND(F.lit(7)).cast("int") for at in range(len(RAW_FIELDS))]
    fields = F.array(*[F.struct(F.lit(name).alias("field"), types[number].alias("type")) for name, number in zip(RAW_FIELDS, numbers)])
    return F.filter(fields, lambda s: s["type"].isNotNull())


def _shapes(fields: Column) -> Column:
    """Names with the JSON types of their values."""
    return F.transform(F.map_entries(fields), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("type")))


def payload_fields(messages: DataFrame) -> DataFrame:
    """How many messages of each raw topic carry a field with a value of a type, and when.

    Each message position counts once. Only types and unknown names cross the
    shuffle that drops copies, never payloads. The known fields' types are one
    number there, so that a task can hold many messages. Messages with the same
    fields and types are counted together before their fields are listed.
    """
    read = scan_topic_pattern(messages).select("topic", "partition", "offset", "timestamp", object_fields(decode_payload(F.col("value"))).alias("fields"))
    others = F.map_filter("fields", lambda name, _: ~name.isin(RAW_FIELDS))
    shaped = read.select("topic", "partition", "offset", "timestamp", _known_types(_shapes(F.col("fields"))).alias("known"), _shapes(others).alias("others"))
    # Messages that are no objects stay until their null list gives no entries: Spark would
    # move a filter on parsed values down to the scan and parse every payload again for it.
    alike = shaped.distinct().groupBy("topic", "known", "others").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    # One more entry for each message, without a name, counts the messages.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    entries = alike.select("topic", "n", "first_at", "last_at", F.explode(F.concat(_read_types(F.col("known")), "others", whole)).alias("entry"))
    counts = entries.groupBy("topic", F.col("entry.field").alias("field"), F.col("entry.type").alias("type")).agg(
        F.sum("n").alias("n_messages"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    n_objects = F.max(F.when(F.col("field").isNull(), F.col("n_messages"))).over(Window.partitionBy("topic"))
    return counts.withColumn("n_objects", n_objects).where(F.col("field").isNotNull()).select(
        "topic", "field", "type", "n_messages", "n_objects", "first_at", "last_at", F.col("field").isin(RAW_FIELDS).alias("known")
    )
