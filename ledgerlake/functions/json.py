"""JSON access on text columns, through Spark's VARIANT type.

Documents are parsed with ``parse`` (invalid or empty text gives NULL,
never an error) and read with ``try_variant_get``. Variant casts are permissive (a
boolean casts to 1, an object to its JSON text), so each typed read first checks the
JSON type of the value with ``schema_of_variant``:

* ``string_at``  the value only when it is a JSON string;
* ``whole_at``   a JSON number or numeric string as ``decimal(38,0)``, halves rounded
                 away from zero;
* ``double_at``  a JSON number or numeric string as a 64-bit float;
* ``array_at``   the value only when it is a JSON array, as ``array<variant>``.

Keys are case-sensitive and a missing key or JSON ``null`` gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(text: Column) -> Column:
    """Text to VARIANT; NULL for null, empty or malformed text.

    The parser stops after the first complete value, so the text is read inside a list and
    as an object's value: only a text that is one whole value is valid in both. An object
    that repeats a key is malformed.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.value", "variant"))


def is_valid(text: Column) -> Column:
    """NULL for null text, else whether the text parses as JSON."""
    return F.when(text.isNotNull(), parse(text).isNotNull())


def json_type(doc: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def string_at(doc: Column, path: str) -> Column:
    return F.when(json_type(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def _numeric_or_string(doc: Column, path: str) -> Column:
    kind = json_type(doc, path)
    return (kind == "STRING") | kind.rlike(_NUMERIC_TYPES)


def whole_at(doc: Column, path: str) -> Column:
    return F.when(
        _numeric_or_string(doc, path), F.try_variant_get(doc, path, "decimal(38,0)")
    )


def double_at(doc: Column, path: str) -> Column:
    return F.when(_numeric_or_string(doc, path), F.try_variant_get(doc, path, "double"))


def array_at(doc: Column, path: str) -> Column:
    """``array<variant>`` when the value at ``path`` is a JSON array, else NULL."""
    return F.try_variant_get(doc, path, "array<variant>")


def canonical(doc: Column) -> Column:
    """Compact JSON text with object keys sorted; NULL for a NULL document."""
    return F.to_json(doc)


def canonical_text(text: Column) -> Column:
    """Re-serialise JSON text compactly with sorted keys; NULL when null or invalid."""
    return F.to_json(parse(text))
