"""Strict parsing of JSON arrays with mixed element types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import contains_any

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the opening quote of a string array element whose content starts with a brace.
_OBJECT_LIKE_STRING_PATTERN = r'([\[,]\s*+")(?=\{|\\u007[bB])'


def _parse_json_strict(text: Column, sentinel: Column, value_type: str) -> Column:
    """Parse a single JSON value, returning null unless it matches ``value_type`` and spans the entire text.

    ``from_json`` ignores trailing content. To detect it, the text is wrapped in an object, followed by a sentinel key
    it cannot contain, such as its hash. The object has exactly the two expected keys only if nothing trails the value.
    """
    sentinel = sentinel.cast("string")
    wrapped = F.concat(
        F.lit('{"value":'), text, F.lit(',"'), sentinel, F.lit('":null}')
    )
    members = F.from_json(wrapped, f"map<string, {value_type}>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            F.map_keys(parsed) == F.array(F.lit("value"), sentinel),
            F.struct(parsed["value"].alias("value")),
        )

    return F.transform(F.array(members), unwrap_if_valid)[0]


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value."""
    return _parse_json_strict(text, F.xxhash64(text), "string").isNotNull()


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or null unless the text is exactly one well-formed array.

    Only object elements start with a brace. Spark strips the quotes from strings, so any string that could be
    mistaken for an object is prefixed with a space.
    """
    may_need_escaping = contains_any(text, ('"{', r'"\u007'))
    escaped = F.when(
        may_need_escaping, F.regexp_replace(text, _OBJECT_LIKE_STRING_PATTERN, "$1 ")
    ).otherwise(text)
    return _parse_json_strict(escaped, F.xxhash64(text), "array<string>")["value"]


def is_object(element: Column) -> Column:
    """Return whether an element from ``parse_json_array`` is a JSON object."""
    return element.startswith("{")
