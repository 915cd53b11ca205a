"""Parsing the JSON admission document carried in the envelope's ``data`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.domain import CORRUPT_COLUMN, INTEGER_KEYS, PAYLOAD_SCHEMA

# JSON white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"

PARSE_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

#: JSON as its standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedFieldNames": "false"}

# The integer keys read as variants: such a field never fails to convert, so this
# parse keeps the last occurrence of each key and tells 7 from "7" and 7.0.
_KINDS_SCHEMA = T.StructType(
    [T.StructField(k, T.VariantType()) for k in INTEGER_KEYS] + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)


def is_blank(data: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return data.isNull() | (~data.startswith("{") & (F.trim(data, F.lit(_JSON_SPACE)) == ""))


def payload_is_object_text(data: Column) -> Column:
    """Shape test: the trimmed text is one JSON object and nothing after it.

    The JSON reader stops after the first complete object, so text such as
    '{"a": 1} tail' or '{"a": 1}{"b": 2}' would otherwise pass as a valid
    document. The text must open with '{' and close with '}'. Only text whose
    first '}' is not its last byte (nested objects, braces inside strings,
    trailing white space, or a second value) is parsed once more as the first of
    two elements, the second being the text's own hash; a text that closes the
    added bracket itself can't supply that. A flat document ends at its first
    '}', so the check costs one byte search.
    """
    spaces = F.lit(_JSON_SPACE)
    opens = data.startswith("{") | F.ltrim(data, spaces).startswith("{")
    closes = data.endswith("}") | F.rtrim(data, spaces).endswith("}")
    suspicious = F.octet_length(F.substring_index(data, "}", 1)) + 1 != F.octet_length(data)
    mark = F.xxhash64(data).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), data, F.lit(',"'), mark, F.lit('"]')), T.ArrayType(T.StringType()), STRICT)
    single = F.coalesce(F.get(wrapped, F.lit(1)) == mark, F.lit(False))
    return opens & closes & F.when(suspicious, single).otherwise(F.lit(True))


def well_formed_object(data: Column) -> Column:
    """True when the text is exactly one well-formed JSON object."""
    return payload_is_object_text(data) & F.from_json(data, T.MapType(T.StringType(), T.StringType()), STRICT).isNotNull()


def _typed_parse(data: Column) -> Column:
    parsed = F.from_json(data, PARSE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE", **STRICT})
    shaped = payload_is_object_text(data)
    marked = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields], data.alias(CORRUPT_COLUMN))
    return F.when(is_blank(data), F.lit(None).cast(PARSE_SCHEMA)).when(shaped, parsed).otherwise(marked)


def with_parsed_payload(df: DataFrame, data: str = "data", out: str = "_payload") -> DataFrame:
    """Adds the parsed payload as struct column ``out``.

    Keys match case-sensitively and a repeated key keeps its last value.
    Integer fields accept JSON integers within 32 bits, anything else becomes
    NULL without touching the other fields; text fields take strings unchanged
    and other JSON values as their JSON text. NULL, blank, non-object or
    malformed text gives NULL fields. The extra field ``_corrupt_record`` holds
    the raw text when the text is not a JSON object or the last occurrence of
    an integer key holds another kind of value; all fields stay in the parse
    schema so that every type error is seen.

    Spark's reader keeps the last value that converted and flags a row when
    any occurrence fails. Only for the rows it flags are the integer keys read
    a second time, as variants, which gives the last occurrence and its kind: a
    field whose last value is not an integer becomes NULL, and a row whose only
    failures were earlier occurrences is not corrupt. Nearly all rows are
    parsed once.

    The steps are separate projections; Spark does not merge projections that
    would repeat an expensive expression, so each parse runs once per row.
    """
    typed, kinds = f"{out}_typed", f"{out}_kinds"
    options = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, **STRICT}
    step = df.withColumn(typed, _typed_parse(F.col(data)))
    flagged = F.col(typed)[CORRUPT_COLUMN].isNotNull()
    step = step.withColumn(kinds, F.when(flagged & payload_is_object_text(F.col(data)), F.from_json(F.col(data), _KINDS_SCHEMA, options)))
    return step.withColumn(out, _refine_flagged(F.col(typed), F.col(kinds))).drop(typed, kinds)


def _refine_flagged(typed: Column, kinds: Column) -> Column:
    flagged = typed[CORRUPT_COLUMN].isNotNull()
    fields, bad = [], F.lit(False)
    for f in PAYLOAD_SCHEMA.fields:
        value = typed[f.name]
        if f.name in INTEGER_KEYS:
            last = kinds[f.name]
            kind = F.schema_of_variant(last)
            integer = F.when(kind == "BIGINT", F.try_variant_get(last, "$", "int"))
            bad = bad | (last.isNotNull() & (kind != "VOID") & integer.isNull())
            value = F.when(flagged, integer).otherwise(value)
        fields.append(value.alias(f.name))
    malformed = kinds.isNull() | kinds[CORRUPT_COLUMN].isNotNull()
    corrupt = F.when(flagged & (malformed | bad), typed[CORRUPT_COLUMN])
    return F.when(typed.isNull(), F.lit(None).cast(PARSE_SCHEMA)).otherwise(
        F.struct(*fields, corrupt.alias(CORRUPT_COLUMN))
    )
