"""JSON parsing that tolerates bad messages.

Feeds carry JSON text that may be NULL, empty, truncated, or valid JSON that
is not an object.  ``parse_object`` returns a struct for JSON objects and NULL
for everything else, in one Jackson pass for well-formed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, AtomicType, DataType, MapType, StringType, StructField,
                               StructType)

CORRUPT = "_corrupt"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def _coerce(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (MapType, ArrayType, StructType)):
        return F.from_json(text, dtype)
    if isinstance(dtype, AtomicType):
        return text.try_cast(dtype)
    return F.lit(None).cast(dtype)


def computed_once(df: DataFrame, value: Column, out: str) -> DataFrame:
    """Add column ``out``, computed once for each row.

    The optimizer copies a column's expression into every filter on it, so a
    costly one would run again for each.  It does not look into a generator.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(out))


def parse_object(df: DataFrame, text: str, schema: StructType, out: str) -> DataFrame:
    """Add column ``out``: ``text`` parsed into ``schema`` if it is a JSON object.

    A field whose JSON type does not fit the schema (an array where an object
    was expected, say) becomes NULL instead of voiding the record: such
    records get a second, all-text parse, and only they pay for it.
    """
    strict = F.from_json(F.col(text), _with_corrupt(schema), _OPTIONS)
    tmp = f"__{out}_strict"
    df = computed_once(df, strict, tmp)
    ok = F.col(tmp).isNotNull() & F.col(f"{tmp}.{CORRUPT}").isNull()
    loose = F.from_json(F.col(text), _with_corrupt(_as_text(schema)), _OPTIONS)
    loose_ok = loose.isNotNull() & loose.getField(CORRUPT).isNull()
    fixed = F.struct(*[_coerce(loose.getField(f.name), f.dataType).alias(f.name) for f in schema.fields])
    typed = F.struct(*[F.col(f"{tmp}.`{f.name}`").alias(f.name) for f in schema.fields])
    return df.withColumn(out, F.when(ok, typed).when(loose_ok, fixed)).drop(tmp)


#: An escaped control character, as it stands in JSON text and in a replacement.
DECIMAL_MARK = r"\\u0001"
#: What comes before a number with a fraction or exponent (strings, whole numbers, marks), and that number.
_DECIMAL = (r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\-0-9]++|-?[0-9]++(?![.eE]))*+)'
            r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?![0-9.eE+\-])')


def exact_decimals(text: Column, mark: str = "") -> Column:
    """JSON text with every decimal number as a string, so that readers keep ``20.00`` as written.

    ``mark`` is put before the number, to tell it from other strings.
    """
    return F.regexp_replace(text, _DECIMAL, f'$1"{mark}$2"')


def unmarked_decimals(values: Column) -> Column:
    """A map of texts read from marked JSON (``mark`` ``DECIMAL_MARK``), with its decimals as they were written."""
    return F.transform_values(values, lambda k, v: F.regexp_replace(
        F.regexp_replace(v, "^\x01", ""), r'"\\u0001([^"]*)"', "$1"))


def text_map(text: Column) -> Column:
    """A JSON object as a map of each value's text, decimals as written; NULL for other texts."""
    return unmarked_decimals(F.from_json(exact_decimals(text, DECIMAL_MARK), "map<string,string>"))


def value_types(text: Column, field: str | None = None) -> Column:
    """The JSON type of each value in an object, or in the object under ``field``: string, number, boolean, null, object or array."""
    typed = F.from_json(text, f"struct<`{field}`:map<string,variant>>")[field] if field else F.from_json(text, "map<string,variant>")

    def name(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))

    return F.transform_values(typed, lambda k, v: name(v))


def typed_object(values: Column, types: Column) -> Column:
    """JSON text of a map of texts, each value written as its type says."""
    def quoted(text: Column) -> Column:
        return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)

    fields = F.transform(F.map_entries(values), lambda e: F.concat(quoted(e["key"]), F.lit(":"), F.when(e["value"].isNull(), "null").when(
        F.try_element_at(types, e["key"]) == "string", quoted(e["value"])).otherwise(e["value"])))
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))


def is_object(text: Column) -> Column:
    """Whether a text is a whole JSON object; false for NULL."""
    parsed = F.from_json(text, f"struct<{CORRUPT} string>", _OPTIONS)
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def text_reason(text: Column, is_object: Column) -> Column:
    """Why a message is not a JSON object: null, empty, malformed or not_object."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(is_object, F.lit(None).cast("string"))
            .when(F.call_function("try_parse_json", text).isNull(), F.lit("malformed"))
            .when(F.call_function("schema_of_variant", F.call_function("try_parse_json", text))
                  .startswith("OBJECT"), F.lit("malformed"))
            .otherwise(F.lit("not_object")))
