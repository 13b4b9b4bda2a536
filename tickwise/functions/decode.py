"""Expressions that decode message payloads.

Each decoder parses a payload once with a declared schema and derives every field
from that one parse, so the JSON parser runs once per message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, or a string that is entirely a decimal number ("12", "12.50", "-0.5").
# Thousands separators, "N/A", "--", booleans and empty strings do not match.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Producers that wrote whole seconds into the millisecond field give create times
# in January 1970; anything before this instant is repaired by a factor of 1000.
REPAIR_BEFORE = "2000-01-01 00:00:00"

# Stands after a payload while it is parsed.
END_MARK = "end of payload"
TICK_FIELDS = "struct<StockSymbol: string, LastTradePrice: string>"

REJECT_REASONS = ("not_json", "empty_array", "no_symbol", "bad_price")


def utf8_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, invalid byte sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


def repaired_time(timestamp: Column) -> Column:
    """Event time of a message: its create time, with seconds-as-milliseconds repaired."""
    micros = F.unix_micros(timestamp)
    return F.when(
        timestamp < F.lit(REPAIR_BEFORE).cast("timestamp"),
        F.timestamp_micros(micros * F.lit(1000)),
    ).otherwise(timestamp)


def parse_json(text: Column) -> Column:
    """``text`` as a JSON value beside a mark, in one array; null where the text can't be parsed.

    Spark's parser reads one value and overlooks what follows it. The mark is only in its
    place (see ``is_json``) if the text before it is one value and nothing else.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def is_json(parsed: Column) -> Column:
    """Whether the text behind a result of ``parse_json`` is one JSON value."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == END_MARK, F.lit(False))


def parse_tick_value(value: Column) -> Column:
    """A tick payload that starts like an array or object, as ``parse_json`` gives it."""
    text = value.cast("string")
    return F.when(text.rlike(r"^[ \t\r\n]*[\[{]"), parse_json(text))


def tick_message(parsed: Column) -> Column:
    """What counts of a parsed payload: whether it is JSON, and the fields of the message.

    The first element of an array is the message, or else a bare object.
    """
    first, itself = (F.try_variant_get(parsed, path, TICK_FIELDS) for path in ("$[0][0]", "$[0]"))
    return F.struct(is_json(parsed).alias("json"), F.coalesce(first, itself).alias("fields"))


def tick_fields(message: Column, value: Column) -> dict[str, Column]:
    """symbol, price and reject reason from a ``tick_message`` and its payload.

    The reason is the first that applies of not_json, empty_array, no_symbol and
    bad_price; it is null for an accepted message.
    """
    fields = message["fields"]
    symbol, price_text = fields["StockSymbol"], fields["LastTradePrice"]
    numeric = F.coalesce(price_text.rlike(NUMBER_TEXT), F.lit(False))
    reason = (
        F.when(~message["json"], F.lit("not_json"))
        .when(symbol.isNull() & value.cast("string").rlike(r"^[ \t\r\n]*\[[ \t\r\n]*\]"), F.lit("empty_array"))
        .when(symbol.isNull(), F.lit("no_symbol"))
        .when(~numeric, F.lit("bad_price"))
    )
    return {"symbol": symbol, "price": F.when(numeric, price_text.cast("double")), "reason": reason}
