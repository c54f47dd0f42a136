"""Decoding of telemetry message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windlake.schemas import READING_FIELDS, TELEMETRY_JSON

# Layouts of the reading time: the devices send "2024-03-01 10:04:59"; some
# firmware sends ISO text with a "T" and an optional "Z".
EVENT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss['Z']")

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event_time(text: Column) -> Column:
    """Reading time from its text, as a UTC timestamp; null for other text."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in EVENT_TIME_FORMATS])


def _only_text(name: str) -> Column:
    """A decoded text field, or null where the payload has another kind there.

    Decoding turns numbers, objects and truth values into their text, so only
    values that could be one of these are looked up again by kind. An absent
    field, and most messages lack one, never is: the lookup parses the whole
    payload once more.
    """
    field = F.col(name)
    number = (field >= "-") & (field < ":")
    doubtful = number | field.startswith("{") | field.startswith("[") | field.isin("true", "false")
    value = F.try_variant_get(F.try_parse_json(F.col("_payload")), f"$.{name}", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", field)
    return F.when(doubtful, text).otherwise(field).alias(name)


def parse_telemetry(messages: DataFrame, payload_col: str = "body", keep: tuple = ()) -> DataFrame:
    """Decode each message into the eight typed reading fields plus ``date``.

    The payload is UTF-8 JSON. Keys match case-sensitively (``deviceid`` leaves
    ``deviceId`` null). A field that is absent, JSON null or of the wrong kind
    (the text "hot" as a temperature) is null while the other fields still
    decode; a payload that is not a JSON object gives nulls in all fields.
    ``date`` is the UTC day of ``timestamp``.

    One output row per input row; the envelope is dropped except for the
    columns named in ``keep``. The JSON is decoded once per row, and the
    function works on batch and streaming DataFrames alike.
    """
    keep = list(keep)
    # Decoding through a generator keeps it one pass per row: Spark does not
    # push later filters (routing, date cut-offs) below a generator, whereas
    # below a plain projection they would be rewritten into several partial
    # decodes of the same text.
    # As the only element of a list, an object with text behind it is malformed.
    payload = F.col(payload_col).cast("string")
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(TELEMETRY_JSON), STRICT_JSON)
    single = F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, found[0]))
    decoded = messages.select(*keep, payload.alias("_payload"), F.inline(single))
    return decoded.select(
        *keep,
        parse_event_time(F.col("timestamp")).alias("timestamp"),
        *(_only_text(c) if c in ("deviceId", "winddirection") else c for c in READING_FIELDS[1:]),
    ).withColumn("date", F.to_date("timestamp"))
