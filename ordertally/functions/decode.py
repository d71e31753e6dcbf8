"""Decoding and encoding of JSON orders as built-in column expressions.

Decoding rules (one JSON object per message or line):

* fields match by exact, case-sensitive name; unknown fields are ignored;
* an absent field or JSON ``null`` gives NULL;
* a present field that cannot be read - text where a number is expected, a
  fraction for an integer, a value out of range, non-ISO timestamp text -
  gives NULL and flags the order ``malformed``; the other fields are kept;
* ``timestamp`` is a JSON integer of epoch seconds (of any size) or ISO-8601
  text with a zone;
* ``price`` is a JSON number rounded to two decimals, halves away from zero;
* a numeric ``region`` becomes its text; region text is kept as sent; any
  other region cannot be read;
* a value that is not exactly one JSON object is malformed; a NULL or empty value and
  ``{}`` give all-NULL fields and are not malformed.

Everything runs inside the JVM (``from_json`` in permissive mode); no Python
code touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.time_buckets import MAX_EPOCH_SECONDS
from ordertally.schema import CORRUPT_COLUMN, ORDER_FIELDS, ORDER_PARSE_SCHEMA, PRICE_TYPE

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
}

# A text that is plainly one flat object; any other needs a closer look.
_FLAT_OBJECT = r"^\s*\{[^{}]*\}\s*\z"
# ISO-8601 time without seconds, which the parser does not read by itself.
_TIME_TO_THE_MINUTE = r'("timestamp"\s*:\s*"\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?=[Z+-])'
# Somewhere in the text, perhaps in a nested object, a region is neither text nor a number.
_REGION_SUSPECT = r'"region"\s*:\s*[tf\[{]'


def message_text(value: Column) -> Column:
    """Bytes of a message value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_line(text: Column) -> Column:
    """Remove a leading byte-order mark and surrounding white space (CR included)."""
    no_bom = F.regexp_replace(text, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    """True for a line that holds only white space (or nothing)."""
    return F.regexp_replace(text, "^\ufeff", "").rlike(r"^\s*$")


# A timestamp token that needs a second look: text (must be ISO-8601 with a
# zone) or an integer of 13+ digits (may not fit a timestamp in microseconds).
_TS_SUSPECT = r'"timestamp"\s*:\s*(?:"|-?[0-9]{13})'
# ISO-8601 date and time with a zone, as accepted for event times.
_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def is_one_value(text: Column) -> Column:
    """True for a text that holds exactly one JSON value and nothing else."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return text.rlike(_FLAT_OBJECT) | F.coalesce(in_array == 2, F.lit(False))


def decode_orders(df: DataFrame, text: str | Column = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Parse the JSON order in ``text`` into the seven typed order columns.

    Returns ``keep`` columns followed by ``itemid, count, timestamp, price,
    orderid, shopid, region, malformed``.  The parse is wrapped in a
    generator so the optimizer cannot duplicate it into pushed-down filters:
    each value is parsed exactly once.
    """
    keep = list(keep or [])
    text_col = F.col(text) if isinstance(text, str) else text
    # Looking for a time without seconds is much cheaper than replacing it in every text.
    timed = F.when(text_col.rlike(r"T\d{2}:\d{2}[Z+-]"), F.regexp_replace(
        text_col, _TIME_TO_THE_MINUTE, "$1:00")).otherwise(text_col)
    # What is not exactly one value is parsed as a text that is none.
    single = F.when((text_col == "") | is_one_value(text_col), timed).when(text_col.isNotNull(), "!")
    parsed = F.from_json(single, ORDER_PARSE_SCHEMA, _PARSE_OPTIONS)
    # inline(array(struct)) keeps the struct as one evaluated row; a NULL
    # struct (NULL or empty text) becomes a row of NULLs.
    exploded = df.select(*keep, text_col.alias("_src"), F.inline_outer(F.array(parsed)))
    suspect = F.col("timestamp").isNotNull() & F.col("_src").rlike(_TS_SUSPECT)
    raw = F.get_json_object(F.col("_src"), "$.timestamp")
    seconds = F.expr("try_cast(get_json_object(_src, '$.timestamp') AS DECIMAL(38,0))")
    rejected = (F.when(~suspect, F.lit(False))
                .when(raw.rlike(_ISO_WITH_ZONE), F.lit(False))
                .when(raw.rlike(r"^-?[0-9]+$"), F.abs(seconds) > F.lit(MAX_EPOCH_SECONDS))
                .otherwise(F.lit(True)))
    checked = exploded.withColumn("_ts_rejected", F.coalesce(rejected, F.lit(False)))
    price = F.expr("try_cast(price AS DECIMAL(12,2))")
    bad_price = F.col("price").isNotNull() & price.isNull()
    sent_region = F.try_variant_get(F.try_parse_json("_src"), "$.region", "variant")
    # Only a case keeps Spark from parsing the other texts here too.
    bad_region = F.when(F.col("region").isNotNull() & F.col("_src").rlike(_REGION_SUSPECT), F.coalesce(
        F.schema_of_variant(sent_region).rlike("^(BOOLEAN|ARRAY|OBJECT)"), F.lit(True))).otherwise(F.lit(False))
    malformed = F.col(CORRUPT_COLUMN).isNotNull() | bad_price | F.col("_ts_rejected") | bad_region
    timestamp = F.when(F.col("_ts_rejected"), F.lit(None).cast("timestamp")).otherwise(F.col("timestamp"))
    out = checked.select(
        *keep,
        *[price.alias("price") if f == "price" else
          timestamp.alias("timestamp") if f == "timestamp" else
          F.when(~bad_region, F.col("region")).alias("region") if f == "region" else
          F.col(f) for f in ORDER_FIELDS],
        F.coalesce(malformed, F.lit(False)).alias("malformed"),
    )
    return out


def encode_orders() -> Column:
    """JSON text of the seven order fields; time as integer epoch seconds.

    NULL fields are written as JSON ``null`` so that decoding the text gives
    back exactly the same seven values.
    """
    fields = []
    for name in ORDER_FIELDS:
        if name == "timestamp":
            fields.append(F.unix_seconds(F.col("timestamp")).alias("timestamp"))
        elif name == "price":
            fields.append(F.col("price").cast(PRICE_TYPE).alias("price"))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
