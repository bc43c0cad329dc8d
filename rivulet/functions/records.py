"""Column expressions that turn raw messages and lines into typed records.

Click messages are UTF-8 JSON objects; goods lines are ``::``-delimited. All
parsing is lenient in the same way: a value that cannot be read becomes null
(or the documented default) instead of failing the task, and the callers set
unreadable records aside as a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import fields

# Fields of a click message, read as text so that every JSON type survives
# parsing and is converted by the rules below.
CLICK_JSON_FIELDS = ("uid", "click_count")

# Follows a text inside an array. It is only read as the second element if the
# text before it is one complete value with nothing after it.
END_MARK = '{"_end":"1"}'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Epoch milliseconds of the years 1 to 9999.
EVENT_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# A plain decimal or exponent number with optional surrounding blanks.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value: Column | str) -> Column:
    """Message bytes decoded as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def object_in(text: Column | str, fields: str, **options: str) -> Column:
    """``fields`` (``name:type,...``) of the JSON object that ``text`` is, parsed strictly and
    once; null unless the text is exactly one well-formed object."""
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f",{END_MARK}]"))
    read = F.from_json(wrapped, f"array<struct<{fields},_end:string>>", STRICT_JSON | options)
    whole = lambda r: F.when((F.size(r) == 2) & (F.get(r, 1)["_end"] == "1"), F.get(r, 0))
    return F.get(F.transform(F.array(read), whole), 0)


def with_object(df: DataFrame, text: str, fields: str, into: str, **options: str) -> DataFrame:
    """``df`` with :func:`object_in` as the column ``into``.

    Exploding the single value keeps filters on it above the parse; pushed below,
    they would parse every text again.
    """
    return df.select("*", F.explode_outer(F.array(object_in(text, fields, **options))).alias(into))


def is_json_object(text: Column | str) -> Column:
    """Whether ``text`` is exactly one well-formed JSON object; false for null."""
    return object_in(text, "_none:string").isNotNull()


def click_fields(extra_fields: tuple[str, ...] = ()) -> str:
    """The fields of a click message for :func:`with_object`: text, but for the event time."""
    texts = ",".join(f"`{n}`:string" for n in (*CLICK_JSON_FIELDS, *extra_fields))
    return f"{texts},event_time:variant"


def event_time_millis(value: Column) -> Column:
    """An event time (a variant) if it is a JSON integer within the years 1 to 9999, else null."""
    millis = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    return F.when(millis.between(*EVENT_TIME_RANGE), millis)


def click_count_value(raw: Column | str) -> Column:
    """A click count from its JSON text: integers as is, decimals truncated toward
    zero, numeric strings read as numbers, anything else 0."""
    raw = _col(raw)
    as_decimal = raw.try_cast("decimal(38,18)")
    # A decimal keeps 18 digits after the point and rounds the rest, so a longer one is cut as text.
    long = F.length(raw) > 18
    whole = F.when(long & as_decimal.isNotNull() & ~raw.rlike("[eE]"), F.substring_index(raw, ".", 1).try_cast("int"))
    return F.coalesce(F.when(long & raw.contains("."), whole), as_decimal.try_cast("int"), F.lit(0))


def number_or_null(text: Column) -> Column:
    """A double from a field that holds a plain decimal or exponent number, else null."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


GOODS_NUMERIC_FIELDS = ["views", "stay", "favorite", "bought"]


def goods_parts(line: Column | str) -> Column:
    """A ``::``-delimited goods line cut into its fields (trailing empties dropped)."""
    return fields(_col(line), "::")


def goods_columns_of(parts: Column) -> list[Column]:
    """``goods_id, views, stay, favorite, bought`` from the fields of a goods line;
    give it a column holding :func:`goods_parts` so the line is split once."""
    return [F.get(parts, 0).alias("goods_id")] + [
        number_or_null(F.get(parts, i + 1)).alias(name) for i, name in enumerate(GOODS_NUMERIC_FIELDS)
    ]


def goods_columns(line: Column | str) -> list[Column]:
    """``goods_id, views, stay, favorite, bought`` from a ``::``-delimited line."""
    return goods_columns_of(goods_parts(line))


# Weights of the attention score, applied left to right:
# 0.8 * views + 0.6 * stay + 1 * favorite + 1 * bought.
VIEW_WEIGHT = 0.8
STAY_WEIGHT = 0.6


def attention_score(views: Column | str, stay: Column | str, favorite: Column | str,
                    bought: Column | str) -> Column:
    """The attention score as a double, added left to right."""
    return (
        (F.lit(VIEW_WEIGHT) * _col(views) + F.lit(STAY_WEIGHT) * _col(stay)) + _col(favorite)
    ) + _col(bought)


def two_decimals(x: Column) -> Column:
    """A double written with exactly two decimals, rounded half up on its shortest
    decimal form, with its sign and no grouping separators; null stays null."""
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def int_to_cell_bytes(n: Column | str) -> Column:
    """A number as the 4-byte big-endian integer a wide-column store cell holds; a
    larger one keeps its low 32 bits."""
    return F.unhex(F.right(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"), F.lit(8)))


def cell_bytes_to_int(cell: Column | str) -> Column:
    """The number in a cell that :func:`int_to_cell_bytes` wrote."""
    unsigned = F.conv(F.hex(_col(cell)), 16, 10).cast("bigint")
    return F.when(unsigned >= 1 << 31, unsigned - F.lit(1 << 32)).otherwise(unsigned).cast("int")


def amount_or_null(text: Column) -> Column:
    """A plain decimal or exponent number rounded to two decimals, halves away from
    zero; null for anything else and from 17 digits before the point."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("decimal(18,2)"))
