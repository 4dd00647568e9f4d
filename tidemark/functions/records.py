"""JSON and struct helpers for payloads and broker records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tidemark.functions._cols import as_col


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


# JSON as the standard has it: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_OBJECT = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def _ends_with_its_object(c: Column) -> Column:
    """Whether text that opens as an object is nothing but that object."""
    # Were there more text, it would have to go on as both an array and an object do, with another element.
    in_array = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT)) == 1
    in_object = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string", _STRICT)["v"].isNotNull()
    return in_array & in_object


def is_json_object(text: str | Column) -> Column:
    """Whether text is one complete JSON object, blanks around it allowed."""
    c = as_col(text)
    return F.coalesce(c.rlike(_OBJECT) & _ends_with_its_object(c), F.lit(False))


def parse_json(text: str | Column, schema: StructType | str) -> Column:
    """Parse one JSON object per value against a declared schema.

    Field names are matched case-sensitively and extra fields are ignored.  A
    missing or mistyped field is null while the others keep their values; a
    number, boolean or object is no text.  A value that is not one complete
    object (truncated, trailing text, two objects, an array, a tombstone)
    gives nulls, never an error.  Blanks around the object are allowed.

    A usual value is parsed once, as the only element of an array, into a
    variant that gives both the fields and their types.  Values that this leaves
    open are parsed anew: those with a name twice, or with a closing bracket, by
    which the array could end early.
    """
    c = as_col(text)
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def usual(whole: Column) -> Column:
        def field(f) -> Column:
            value = F.try_variant_get(whole, f"$[0]['{f.name}']", "variant")
            return F.when(F.schema_of_variant(value) == _KINDS[type(f.dataType)], F.try_variant_get(value, "$", f.dataType.simpleString())).alias(f.name)

        alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
        return F.when(whole.isNull() | c.contains("]"), _parse_again(c, fields)).when(alone, F.struct(*map(field, fields.fields)))

    if not all(type(f.dataType) in _KINDS for f in fields.fields):
        return F.when(c.rlike(_OBJECT), _parse_again(c, fields))
    return F.when(c.rlike(_OBJECT), _let(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), usual))


# The type that a JSON value must have for a field of each type.
_KINDS = {StringType: "STRING", IntegerType: "BIGINT", LongType: "BIGINT"}


def _parse_again(c: Column, fields: StructType) -> Column:
    """The fields of any text that opens as an object, null if there is more to it."""

    def checked(parts: Column) -> Column:
        def field(f) -> Column:
            value = parts["parsed"][f.name]
            if isinstance(f.dataType, StringType):
                kind = F.schema_of_variant(F.try_variant_get(parts["whole"], f"$['{f.name}']", "variant"))
                # A repeated name leaves the kind unknown; the value then stands.
                value = F.when(parts["whole"].isNull() | (kind == "STRING"), value)
            return value.alias(f.name)

        return F.struct(*map(field, fields.fields))

    parts = F.struct(F.from_json(c, fields, {"mode": "PERMISSIVE"}).alias("parsed"), F.try_parse_json(c).alias("whole"))
    return F.when(_ends_with_its_object(c), _let(parts, checked))


def format_json(value: str | Column, timestamp_format: str | None = None) -> Column:
    """Serialise a struct as compact JSON; null fields are left out.

    Timestamps are written in UTC; ``timestamp_format`` overrides Spark's
    default, which keeps milliseconds and an offset.
    """
    options = {"timeZone": "UTC"}
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    return F.to_json(as_col(value), options)


def make_struct(*columns: str | Column) -> Column:
    """Pack columns into one struct column, in the given order."""
    return F.struct(*[as_col(c) for c in columns])


def to_text(value: str | Column) -> Column:
    """Decode bytes as UTF-8 text; each invalid sequence becomes U+FFFD.

    Numbers are written in decimal.  Null stays null.
    """
    return F.make_valid_utf8(as_col(value).cast("string"))
