"""Face-response text: cleaning, well-formedness and typed parsing, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.schemas import FACE_ELEMENT, FACE_RESPONSE

# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"
BYTE_ORDER_MARK = "\ufeff"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def clean_text(value: Column) -> Column:
    """Remove one leading byte-order mark, then surrounding JSON white space."""
    no_bom = F.when(value.startswith(BYTE_ORDER_MARK), value.substr(2, 2147483647)).otherwise(value)
    return F.btrim(no_bom, F.lit(JSON_SPACE))


def _one_value(clean: Column) -> Column:
    """True when the cleaned text is exactly one valid JSON value."""
    # The parser stops after the first value; inside an array, anything that follows it is an error or a second element.
    wrapped = F.concat(F.lit("["), clean, F.lit("]"))
    return F.coalesce(F.size(F.from_json(wrapped, "array<string>", STRICT_JSON)) == 1, F.lit(False))


def array_length(clean: Column) -> Column:
    """Element count when the cleaned text is one JSON array and nothing more, else null."""
    return F.when(clean.startswith("[") & _one_value(clean), F.json_array_length(clean))


def malformed_reason(clean: Column) -> Column:
    """Why a cleaned text is not a JSON array: 'empty', 'invalid_json' or 'not_array'; null if it is one."""
    return (F.when(clean == "", F.lit("empty"))
            .when(~_one_value(clean), F.lit("invalid_json"))
            .when(~clean.startswith("["), F.lit("not_array")))


def element_texts(clean: Column) -> Column:
    """The JSON text of each element of an array; null for anything but an object, a text that holds JSON included."""
    texts = F.from_json(clean, "array<string>", STRICT_JSON)
    # Objects that repeat a key have no variant; their kind is unknown here, and the text decides.
    kinds = F.coalesce(F.transform(F.from_json(clean, "array<variant>", STRICT_JSON), F.schema_of_variant), F.array())
    return F.zip_with(texts, kinds, lambda text, kind: F.when(kind.isNull() | kind.startswith("OBJECT"), text))


def parse_faces(clean: Column) -> Column:
    """Typed face array of a well-formed response, one entry an element; null for anything else.

    Fields are matched by name, missing ones are null, and ``capturetime`` is
    kept as text (an integer keeps its digits). An element that is not an object has no fields.
    """
    faces = F.from_json(clean, FACE_RESPONSE)
    # One element of another type makes the parser give up the whole array, so such arrays are parsed element by element.
    each = F.transform(element_texts(clean), lambda e: F.from_json(e, FACE_ELEMENT))
    length = array_length(clean)
    return F.when(length.isNotNull(), F.when(F.size(faces) == length, faces).otherwise(each))
