"""Position messages: JSON encoding and permissive decoding.

A message is one JSON object per report.  Encoding keeps numbers as JSON
numbers (NaN as the bare token ``NaN``), text as strings with case, white
space and Unicode unchanged, nulls as ``null`` and the slot time as
``yyyy-MM-dd HH:mm:ss`` text.

Decoding applies a fixed schema permissively, as the archive needs: every
record yields one row; a field whose value does not fit its type is null while
the others are kept; input that is not one JSON object yields all nulls.  The
same pass flags records that could not be read in full, so they can be set
aside without a second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow import schemas

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_WITH_OFFSET = TIME_FORMAT + " XXX"
CORRUPT = "_corrupt_record"

_JSON_WRITE = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
_JSON_READ = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
    "allowNonNumericNumbers": "true",
}

# Key order of a feed message.
MESSAGE_KEYS = ["name", "dn", "orig", "dest", "t", "link", "x", "s", "v", "time"]

_INF = float("inf")


def _non_finite(c: Column) -> Column:
    return c.isNotNull() & ~(F.abs(c) < F.lit(_INF))


def encode_messages(df: DataFrame, keys: list[str] = MESSAGE_KEYS) -> Column:
    """The JSON message text of each row, built from the columns ``keys``.

    ``to_json`` writes non-finite doubles as quoted strings; they are turned
    back into the bare JSON tokens, matched only at real keys (a key follows
    ``{`` or ``,`` outside any string, where quotes inside strings are escaped).
    """
    floating = [
        k for k in keys
        if isinstance(df.schema[k].dataType, (T.DoubleType, T.FloatType))
    ]
    text = F.to_json(F.struct(*[F.col(k) for k in keys]), _JSON_WRITE)
    if not floating:
        return text
    alternatives = "|".join(floating)
    bare = F.regexp_replace(
        text, rf'([{{,]"(?:{alternatives})":)"(NaN|Infinity|-Infinity)"', "$1$2"
    )
    any_non_finite = F.lit(False)
    for k in floating:
        any_non_finite = any_non_finite | _non_finite(F.col(k))
    return F.when(any_non_finite, bare).otherwise(text)


def message_text(value: Column) -> Column:
    """The UTF-8 text of a binary (or string) message value."""
    return value.cast("string")


def _only_complete(text: Column) -> Column:
    """``text`` if it is one JSON value and nothing else, or a text that is no JSON in its place.

    Spark's parser stops at the end of the first object.  Something behind a
    closing brace is rare in flat messages, and only then is the text parsed
    once more, as the only element of an array.
    """
    numbers = F.regexp_replace(text, r"([:,\[]\s*)-?(?:NaN|Infinity|INF)\b", "$10")
    alone = F.json_array_length(F.concat(F.lit("["), numbers, F.lit("]"))) == 1
    return F.when(text.isNull() | ~text.rlike(r"\}\s*\S") | F.coalesce(alone, F.lit(False)), text).otherwise("?")


def decode_fields(
    text: Column, schema: T.StructType = schemas.POSITION
) -> tuple[Column, Column]:
    """Decode message text with ``schema``; return (struct of fields, malformed flag).

    Beyond Spark's permissive parser, a numeric ``time``, a quoted non-finite
    number, and a boolean, array or object in a text field are rejected: the
    schema asks for a time *string*, JSON *numbers*, and text or numbers.  The
    last two checks only look at rows where they can apply.
    """
    # Times are read as text and parsed here: a JSON number then never becomes
    # a time, and the explicit offset keeps the reading independent of the
    # session time zone.
    read_fields = [
        T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.TimestampType) else f
        for f in schema.fields
    ]
    parse_schema = T.StructType(read_fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(_only_complete(text), parse_schema, _JSON_READ)
    fixed = []
    flags = [parsed[CORRUPT].isNotNull()]
    for field in schema.fields:
        value = parsed[field.name]
        if isinstance(field.dataType, T.TimestampType):
            raw = value
            value = F.try_to_timestamp(F.concat(raw, F.lit(" +00:00")), F.lit(_TIME_WITH_OFFSET))
            flags.append(raw.isNotNull() & value.isNull())
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            quoted = _non_finite(value) & text.rlike(rf'"{field.name}"\s*:\s*"')
            value = F.when(~quoted, value)
            flags.append(quoted)
        elif isinstance(field.dataType, T.StringType):
            looks = value.isin("true", "false") | value.startswith("{") | value.startswith("[")
            other = looks & text.rlike(rf'(?<!\\)"{field.name}"\s*:\s*[tf\[{{]')
            value = F.when(~F.coalesce(other, F.lit(False)), value)
            flags.append(other)
        fixed.append(value.alias(field.name))
    malformed = flags[0]
    for flag in flags[1:]:
        malformed = malformed | F.coalesce(flag, F.lit(False))
    return F.struct(*fixed), malformed


def decode_messages(
    records: DataFrame,
    value_col: str = "value",
    keep: list[str] | None = None,
    schema: T.StructType = schemas.POSITION,
    flag_col: str | None = None,
) -> DataFrame:
    """Lift the decoded fields of each record to columns.

    ``keep`` names record columns to carry along (for example the topic
    coordinates); ``flag_col``, when given, adds the malformed flag.
    """
    fields, malformed = decode_fields(message_text(F.col(value_col)), schema)
    cols = [F.col(c) for c in (keep or [])] + [fields.alias("_decoded")]
    if flag_col:
        cols.append(malformed.alias(flag_col))
    out = records.select(*cols)
    return out.select(
        *(keep or []),
        *[F.col(f"_decoded.{f.name}").alias(f.name) for f in schema.fields],
        *([flag_col] if flag_col else []),
    )


def top_level_types(text: Column) -> Column:
    """The keys of a complete JSON object with their types, as an array of (field, type) without repeats; else null.

    Types: string, integer (a number without point or exponent), number, boolean, null, array and object.
    """
    parsed = lambda kind: F.map_entries(F.from_json(_only_complete(text), f"map<string,{kind}>", {"allowNonNumericNumbers": "true"}))

    def named(value: Column, written: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(value["value"]), r"^\w+", 0)
        name = F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), F.when(written["value"].rlike(r"^-?\d+$"), "integer").otherwise("number"))
        name = name.when(kind == "VOID", "null").otherwise(F.lower(kind))
        return F.struct(value["key"].alias("field"), F.coalesce(name, F.lit("null")).alias("type"))

    return F.array_distinct(F.zip_with(parsed("variant"), parsed("string"), named))


def top_level_text(text: Column, key: str) -> Column:
    """The string value of a top-level key of a complete JSON object; else null.

    Only that key is parsed, so unknown fields never cause a failure.
    """
    parse_schema = T.StructType(
        [T.StructField(key, T.StringType()), T.StructField(CORRUPT, T.StringType())]
    )
    parsed = F.from_json(_only_complete(text), parse_schema, _JSON_READ)
    return F.when(parsed[CORRUPT].isNull() & text.rlike(rf'"{key}"\s*:\s*"'), parsed[key])
