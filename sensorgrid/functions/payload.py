"""Column expressions for the JSON payload envelope.

Decoding must keep each field's JSON type: a quoted number is not a number,
an object is not text, while bare ``NaN``/``Infinity`` tokens are numbers.

Two readers share the work. The typed reader (``from_json`` into BIGINT,
DOUBLE and STRING leaves) is fast and exact for the ordinary payload. It
cannot vouch for a row when it reports a conversion problem (corrupt-record
column set), when a double came out NaN or infinite (it also converts the
strings "NaN" and "Infinity"), or when the event-time text is not in the
expected form (it renders any JSON token as text). Only those rows are read a
second time into VARIANT leaves, whose type names tell the JSON type exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.functions.timeparse import EVENT_TIME_PATTERN
from sensorgrid.schemas import ENVELOPE_FIELDS, SENSORS

CORRUPT_FIELD = "_corrupt_payload"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Variant type names (from schema_of_variant) that count as a JSON integer.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# ... and those that count as a JSON number (DECIMAL(p,s) is matched by prefix).
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


# The ordinary payload: one object in another without braces of its own, and nothing that could be INF or +Inf.
PLAIN_ENVELOPE = r'\A\{"\w+": \{[^{}F+]*+\}\}\z'


def _reading_struct() -> T.StructType:
    return T.StructType([
        T.StructField("deviceID", T.LongType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()), T.StructField("value", T.DoubleType()),
        T.StructField("ctime", T.StringType())])


def typed_schema(topics: Sequence[str] = SENSORS) -> T.StructType:
    fields = [T.StructField(t, _reading_struct(), True) for t in topics]
    return T.StructType(fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def variant_schema(topics: Sequence[str] = SENSORS) -> T.StructType:
    fields = [T.StructField(t, T.VariantType(), True) for t in topics]
    return T.StructType(fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def parse_typed(value: Column, topics: Sequence[str] = SENSORS) -> Column:
    return F.from_json(value, typed_schema(topics), _JSON_OPTIONS)


def parse_variant(value: Column, topics: Sequence[str] = SENSORS) -> Column:
    return F.from_json(value, variant_schema(topics), _JSON_OPTIONS)


def by_topic(parsed: Column, topic: Column, topics: Sequence[str] = SENSORS) -> Column:
    """The envelope stored under the key equal to the message's topic."""
    expr = None
    for t in topics:
        branch = parsed.getField(t)
        expr = F.when(topic == F.lit(t), branch) if expr is None else expr.when(topic == F.lit(t), branch)
    return expr


def one_object(value: Column) -> Column:
    """TRUE when nothing follows the object that the text starts with.

    The reader stops at the end of the first object and takes ``INF`` for a
    number, so both are looked for in the text outside of strings, unless the
    payload is an ordinary one.
    """
    bare = F.regexp_replace(value, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    balanced = F.length(F.translate(bare, "{", "")) == F.length(F.translate(bare, "}", ""))
    second = bare.rlike(r"\}\s*\{") | (bare.rlike(r"\}\s*,\s*\{") & ~bare.contains("["))
    return F.when(value.rlike(PLAIN_ENVELOPE), F.lit(True)).otherwise(
        bare.rlike(r"\}\s*\z") & balanced & ~second & ~bare.rlike(r"INF|\+Inf"))


def parse_ok(parsed: Column) -> Column:
    """TRUE when the reader made an object of the text without errors; it may have left text behind it."""
    return parsed.isNotNull() & parsed.getField(CORRUPT_FIELD).isNull()


def needs_exact_read(value: Column, typed: Column, typed_env: Column) -> Column:
    """Rows whose typed reading may differ from the JSON types of the payload."""
    def odd_double(name: str) -> Column:
        d = typed_env.getField(name)
        return F.coalesce(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(False))

    ctime = typed_env.getField("ctime")
    return (value.isNotNull() & typed.isNotNull()
            & (typed.getField(CORRUPT_FIELD).isNotNull()
               | odd_double("latitude") | odd_double("longitude") | odd_double("value")
               | F.coalesce(~ctime.rlike(EVENT_TIME_PATTERN), F.lit(False))))


def _field(envelope: Column, name: str) -> Column:
    return F.try_variant_get(envelope, f"$.{name}", "variant")


def variant_is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def integer_value(v: Column) -> Column:
    """A JSON integer as BIGINT; NULL for any other JSON type or overflow."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def number_value(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for strings, booleans, null, objects."""
    kind = F.schema_of_variant(v)
    return F.when(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))


def string_value(v: Column) -> Column:
    """A JSON string as text, unchanged; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def variant_integer(envelope: Column, name: str) -> Column:
    return integer_value(_field(envelope, name))


def variant_number(envelope: Column, name: str) -> Column:
    return number_value(_field(envelope, name))


def variant_string(envelope: Column, name: str) -> Column:
    return string_value(_field(envelope, name))


def variant_fields(envelope: Column) -> Column:
    """The fields of a JSON object as a map from their names, as spelled, to their values; NULL for anything else."""
    return F.when(variant_is_object(envelope), F.try_variant_get(envelope, "$", "map<string, variant>"))


def field_in_any_case(fields: Column, name: str) -> Column:
    """The field spelled exactly so or, without one, the only field spelled so but for case; NULL if there are several."""
    spellings = F.filter(F.map_keys(fields), lambda key: F.lower(key) == F.lit(name.lower()))
    exact = F.map_contains_key(fields, name)
    return F.when(exact, fields.getItem(name)).when(F.size(spellings) == 1, F.element_at(fields, F.get(spellings, F.lit(0))))


def json_number_text(x: Column) -> Column:
    """JSON text of a double: bare NaN/Infinity/-Infinity tokens, null for NULL.

    Spark's double-to-string cast gives the shortest text that reads back to
    the same double (e.g. ``61.0``, ``1.0E-7``), which is valid JSON.
    """
    return (F.when(x.isNull(), F.lit("null"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(x.cast("string")))


def json_string_text(x: Column) -> Column:
    """JSON text of a string value (escaped), null for NULL."""
    quoted = F.regexp_extract(F.to_json(F.struct(x.alias("s"))), r'^\{"s":(.*)\}$', 1)
    return F.when(x.isNull(), F.lit("null")).otherwise(quoted)


def encode_envelope(sensor: str | Column, device_id: Column, latitude: Column, longitude: Column,
                    value: Column, ctime_text: Column) -> Column:
    """Render one reading as the envelope JSON devices send.

    Fields keep the device order deviceID, latitude, longitude, value, ctime;
    NaN and infinities are written as bare tokens (as devices send them, and
    as the decoder reads them back), NULLs as JSON null.
    """
    key = F.lit(sensor) if isinstance(sensor, str) else sensor
    return F.concat(
        F.lit('{"'), key, F.lit('": {"'), F.lit(ENVELOPE_FIELDS[0]), F.lit('": '),
        F.coalesce(device_id.cast("bigint").cast("string"), F.lit("null")),
        F.lit(', "'), F.lit(ENVELOPE_FIELDS[1]), F.lit('": '), json_number_text(latitude.cast("double")),
        F.lit(', "'), F.lit(ENVELOPE_FIELDS[2]), F.lit('": '), json_number_text(longitude.cast("double")),
        F.lit(', "'), F.lit(ENVELOPE_FIELDS[3]), F.lit('": '), json_number_text(value.cast("double")),
        F.lit(', "'), F.lit(ENVELOPE_FIELDS[4]), F.lit('": '), json_string_text(ctime_text),
        F.lit("}}"))
