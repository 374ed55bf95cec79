"""Column expressions for message payloads: decode, classify faults, encode.

Decoding follows one rule set for every feed, batch or stream:

* the value is UTF-8 text holding one JSON object; anything else decodes to a
  row that is NULL in every field;
* field names match exactly (case matters), unknown fields are ignored, and a
  missing field or JSON null gives NULL;
* a field that does not fit its type is NULL on its own: doubles take any
  JSON number, ints an integer within 32 bits, timestamps ISO-8601 text (no
  zone means UTC) or epoch seconds, strings a JSON string or else the compact
  JSON text of the value (so ``location`` keeps its array text).

The fields are read by Spark's ``from_json`` in permissive mode with the options
below, so decoding stays inside the JVM and needs no Python per row. Of ISO-8601
only date-times with seconds count, with an offset such as +01:00 or +0100.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..feeds import Feed

# Closes the array that a payload is put into; no payload holds this text.
END_MARK = "end of payload 6b1f0c9e"

# Options for from_json: timestamps without a zone are UTC, and the strings
# "NaN"/"Infinity" are not accepted as numbers.
DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
}

# Options for to_json: microsecond ISO timestamps without a zone, in UTC, and
# NULL fields written as null.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# An ISO-8601 date-time: date, 'T', time, optional fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes read as UTF-8 text."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def only_value(text: Column, kind: str) -> Column:
    """The JSON value that ``text`` holds, as a variant, if it is of ``kind`` ('OBJECT' or 'ARRAY').

    NULL for any other text: Spark's JSON readers stop after the first value,
    so the text is put into an array whose last element must come right after it.
    """
    closed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{END_MARK}"]')))

    def alone(whole: Column) -> Column:
        first = F.try_variant_get(whole, "$[0]", "variant")
        ends = F.try_variant_get(whole, "$[1]", "string").eqNullSafe(END_MARK)
        return F.when(ends & F.schema_of_variant(first).startswith(kind), first)

    return _once(closed, alone)


def event_time(value: Column, is_text: Column) -> Column:
    """The instant that a JSON timestamp stands for: ISO-8601 date-time text
    (UTC if it has no zone), or epoch seconds if the field is not text."""
    zoned = F.when(value.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), value).otherwise(F.concat(value, F.lit("Z")))
    seconds = value.try_cast("decimal(20,6)")
    return (F.when(is_text, F.when(value.rlike(ISO_DATETIME), zoned.try_cast("timestamp")))
            .when(F.abs(seconds) < 10 ** 11, F.timestamp_micros((seconds * 1_000_000).cast("bigint"))))


def parse_payload(text: Column, schema: StructType, is_object: str | None = None) -> Column:
    """Parse JSON text into a struct of ``schema``; what is not one JSON object gives NULLs.

    ``is_object`` names a further field that tells whether the text is one JSON object.
    """
    times = [f.name for f in schema.fields if f.dataType.typeName() == "timestamp"]
    raw = StructType([StructField(f.name, StringType() if f.name in times else f.dataType) for f in schema.fields])

    def typed(both: Column) -> Column:
        data, payload = both["data"], both["payload"]

        def field(name: str) -> Column:
            if name not in times:
                return data[name]
            # Only the parsed payload tells 5 from "5".
            return event_time(data[name], F.schema_of_variant(F.try_variant_get(payload, f"$.{name}", "variant")) == "STRING")

        facts = [payload.isNotNull().alias(is_object)] if is_object else []
        return F.struct(*[field(name).alias(name) for name in schema.names], *facts)

    def read(payload: Column) -> Column:
        data = F.when(payload.isNotNull(), F.from_json(text, raw, DECODE_OPTIONS))
        return _once(F.struct(data.alias("data"), payload.alias("payload")), typed)

    return _once(F.when(F.is_valid_utf8(text), only_value(text, "OBJECT")), read)


def decode(envelopes, feed: Feed, keep: tuple[str, ...] = ()):
    """Decode a feed's envelopes into its typed columns, one row per message.

    ``keep`` names envelope columns (such as partition and offset) to carry in
    front of the decoded fields. Works on batch and streaming frames alike.
    """
    parsed = parse_payload(payload_text("value"), feed.schema).alias("data")
    return envelopes.select(*keep, parsed).select(*keep, *[F.col(f"data.{c}").alias(c) for c in feed.columns])


def flatten(df, column: str, alias: str | None = None):
    """Lift the fields of struct ``column`` to top-level columns; with
    ``alias``, name the relation so its columns read as ``alias.field``."""
    out = df.select(f"{column}.*")
    return out.alias(alias) if alias else out


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and exactly one JSON object (even an
    empty one). An object that repeats a key is ambiguous and does not count."""
    return F.coalesce(F.is_valid_utf8(text) & only_value(text, "OBJECT").isNotNull(), F.lit(False))


def encode(feed: Feed) -> Column:
    """JSON text of a feed event: all fields in schema order, NULLs written.

    ``location`` goes out as the JSON array its text holds when that text is a
    JSON array, else as a JSON string.
    """
    fields = []
    for c in feed.columns:
        if c == "location":
            fields.append(F.coalesce(only_value(F.col(c), "ARRAY"), F.col(c).cast("variant")).alias(c))
        else:
            fields.append(F.col(c))
    return F.to_json(F.struct(*fields), ENCODE_OPTIONS)


def _field_kind(feed: Feed, column: str) -> str:
    if column == "location":
        return "location"
    return feed.field_type(column)


def parsed_payload(value: Column) -> Column:
    """The payload as a variant: NULL unless it is valid UTF-8 and one JSON object."""
    text = payload_text(value)
    return F.when(F.is_valid_utf8(text), only_value(text, "OBJECT"))


def field_checks(var: Column, feeds, topic: Column | None = None) -> dict[str, Column]:
    """Per-field facts of a parsed payload, each computed once: ``t:<field>`` is
    the JSON type of the field (NULL when absent, 'VOID' for JSON null);
    ``int:<field>`` and ``iso:<field>`` whether it holds a 32-bit integer or an
    ISO-8601 date-time text; ``object`` whether the payload is one object.

    With ``topic``, a field's facts are only worked out for messages of the
    topics whose feed has that field.
    """
    checks = {"object": F.coalesce(F.schema_of_variant(var).startswith("OBJECT"), F.lit(False))}
    topics: dict[str, list[str]] = {}
    for feed in feeds:
        for c in feed.columns:
            topics.setdefault(c, []).append(feed.topic)
            path = f"$.{c}"
            checks.setdefault(f"t:{c}", F.schema_of_variant(F.variant_get(var, path, "variant")))
            kind = _field_kind(feed, c)
            if kind == "int":
                checks.setdefault(f"int:{c}", F.try_variant_get(var, path, "int").isNotNull())
            if kind == "timestamp":
                checks.setdefault(f"iso:{c}", event_time(F.try_variant_get(var, path, "string"), F.lit(True)).isNotNull())
    if topic is None:
        return checks
    gated = {"object": checks["object"]}
    for key, expr in checks.items():
        if key != "object":
            gated[key] = F.when(topic.isin(*topics[key.split(":", 1)[1]]), expr)
    return gated


def _type_ok(var_type: Column, kind: str, fits_int: Column | None, is_iso: Column | None) -> Column:
    """Whether a present, non-null JSON value of type ``var_type`` fits the field."""
    if kind == "string":
        return var_type == "STRING"
    if kind == "location":
        return (var_type == "STRING") | var_type.startswith("ARRAY")
    if kind == "double":
        return var_type.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | var_type.startswith("DECIMAL")
    if kind == "int":
        return var_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & fits_int
    if kind == "timestamp":
        return (var_type == "STRING") & is_iso
    raise ValueError(kind)


def fault_from_checks(checks, feed: Feed) -> Column:
    """The first fault of a message of ``feed`` given its :func:`field_checks`
    (a mapping to columns), or NULL when it decodes cleanly."""
    missing, bad = [], []
    for c in feed.columns:
        vt = checks[f"t:{c}"]
        missing.append(vt.isNull())
        ok = _type_ok(vt, _field_kind(feed, c), checks.get(f"int:{c}"), checks.get(f"iso:{c}"))
        bad.append(vt.isNotNull() & (vt != "VOID") & ~ok)
    return (F.when(~checks["object"], F.lit("unparseable"))
            .when(_any(missing), F.lit("missing_field"))
            .when(_any(bad), F.lit("bad_type")))


def payload_fault(value: Column, feed: Feed) -> Column:
    """The first decoding fault of a message, or NULL when it decodes cleanly.

    Faults, in order: 'unparseable' (not exactly one complete JSON object, or
    not valid UTF-8), 'missing_field' (a schema field name is absent; case
    matters), 'bad_type' (a present non-null field of the wrong JSON type).
    For many messages, compute :func:`field_checks` once as columns instead.
    """
    return fault_from_checks(field_checks(parsed_payload(value), [feed]), feed)


def unknown_from_keys(keys: Column, feed: Feed) -> Column:
    """True when the object's keys include one outside the feed's schema."""
    known = F.array(*[F.lit(c) for c in feed.columns])
    return F.coalesce(F.size(F.array_except(keys, known)) > 0, F.lit(False))


def has_unknown_field(value: Column, feed: Feed) -> Column:
    """True when the JSON object holds a field outside the feed's schema."""
    text = payload_text(value)
    return is_json_object(text) & unknown_from_keys(F.json_object_keys(text), feed)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
