"""Reading text that must be exactly one JSON value.

Spark's JSON functions stop after the first value, so text that follows it goes
unnoticed.  Here the text is parsed as the first of two array elements, and the
second one states the text's length: it is only found in its place when the text
is one whole value.  Single quotes, raw line breaks inside strings and NaN are
not JSON.  Repeated names are allowed; the last one counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LENGTH = "_length_of_text"


def _parsed_once(values: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``values``, which a lambda's variable holds, so that naming them again parses nothing again."""
    return F.get(F.transform(F.array(values), result), 0)


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value of any kind; NULL text gives false."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), F.length(text), F.lit("]")), "array<string>", STRICT)
    whole = _parsed_once(values, lambda v: (F.size(v) == 2) & (F.get(v, 1) == F.length(text).cast("string")))
    return F.coalesce(whole, F.lit(False))


def is_json_object(text: Column) -> Column:
    return is_json(text) & F.json_object_keys(text).isNotNull()


def json_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` when ``text`` is one JSON object, else NULL."""
    element = T.StructType([*schema.fields, T.StructField(_LENGTH, T.IntegerType())])
    end = F.concat(F.lit(f',{{"{_LENGTH}":'), F.length(text), F.lit("}]"))
    values = F.from_json(F.concat(F.lit("["), text, end), T.ArrayType(element), STRICT)
    return _parsed_once(
        values, lambda v: F.when((F.size(v) == 2) & (F.get(v, 1)[_LENGTH] == F.length(text)), F.get(v, 0))
    )


def numbers_as_text(text: Column, names: tuple[str, ...]) -> Column:
    """JSON text in which the fields ``names`` hold their numbers as strings, digit for digit.

    Spark's parser writes a number anew, so that 15.50 would come back as 15.5.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'("(?:{"|".join(names)})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def json_object_as_written(text: Column, schema: T.StructType) -> Column:
    """As ``json_object``, with every number in a string field exactly as the text writes it."""
    names = tuple(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))

    def as_written(parsed: Column) -> Column:
        rewritten = F.exists(F.array(*(parsed[n] for n in names)), lambda v: v.rlike(r'^"?-?([0-9][0-9.E+-]*|Infinity)"?$'))
        return F.when(rewritten, json_object(numbers_as_text(text, names), schema)).otherwise(parsed)

    return _parsed_once(json_object(text, schema), as_written)


def json_objects(text: Column) -> Column:
    """The texts of the objects in a JSON array, or of a lone object; NULL when ``text`` is not JSON."""
    array = F.when(F.json_array_length(text).isNotNull(), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    # A string element may itself hold JSON; only the variant tells it from an object.  An array
    # that repeats a name inside an object has no variant, and is judged by the texts alone.
    kinds = F.coalesce(F.from_json(array, "array<variant>", STRICT), F.array().cast("array<variant>"))
    elements = F.arrays_zip(F.from_json(array, "array<string>", STRICT).alias("text"), kinds.alias("kind"))
    found = F.filter(
        elements,
        lambda e: F.coalesce(F.schema_of_variant(e["kind"]).startswith("OBJECT"), F.lit(True))
        & F.json_object_keys(e["text"]).isNotNull(),
    )
    return F.when(is_json(text), F.transform(found, lambda e: e["text"]))
