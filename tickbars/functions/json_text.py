"""JSON text: rules that Spark's parser and writer do not keep by themselves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_NUMBER = r"(NaN|[+-]?INF|[+-]?Infinity)"
#: Key that follows a text when it is parsed; a control character keeps it apart from keys in the text.
_END = "\u0003"


def _keyed(names: list[str]) -> str:
    """Matches a key and its colon. Inside a text value, quotes are escaped, so it does not match there."""
    return rf'"({"|".join(names)})"(\s*:\s*)'


def parse_object(text: Column, fields: str) -> Column:
    """Parse a text that holds one JSON object and nothing else.

    ``fields`` declares the object, as ``struct<name:type,...>`` or a map. Returns a struct:
    :func:`the_object` is NULL for any other text, and ``broken`` is set if a value did not fit its type.
    The parser ignores what follows a complete value; the text is
    therefore parsed inside a larger one, whose end must be reached.
    """
    whole = F.concat(F.lit('{"object":['), text, F.lit('],"\\u0003":0}'))
    return F.from_json(whole, f"object array<{fields}>, `{_END}` int, broken string",
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})


def the_object(parsed: Column) -> Column:
    """The object of a text parsed by :func:`parse_object`; NULL if the text was anything but one JSON object."""
    return F.when(parsed[_END].isNotNull() & (F.size(parsed["object"]) == 1), F.get(parsed["object"], F.lit(0)))


def text_value(value: Column) -> Column:
    """A VARIANT's text; NULL for a value of any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def is_other_than_text(value: Column) -> Column:
    """Whether a VARIANT holds a value that is neither a text nor null."""
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def strict_numbers(text: Column, names: list[str]) -> Column:
    """JSON text in which a quoted NaN or infinity under these keys is plain text, not a number."""
    quoted = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')  # cheap, and mostly false
    return F.when(quoted, F.regexp_replace(text, _keyed(names) + f'"{_NO_NUMBER}"', '"$1"$2"-"')).otherwise(text)


def bare_numbers(text: Column, names: list[str]) -> Column:
    """JSON text with NaN and infinity under these keys written as numbers, without quotes."""
    return F.regexp_replace(text, _keyed(names) + f'"{_NO_NUMBER}"', '"$1"$2$3')


def one_object(text: Column) -> Column:
    """JSON text without the brackets of a top-level array, so that its only element stands alone."""
    return F.regexp_replace(text, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", "$1")


def unquoted_numbers(text: Column, names: list[str]) -> Column:
    """JSON text in which a text under these keys that is a JSON number, white space aside, is that number."""
    space = r"(?: |\\[tnr]|\\u00(?:20|09|0[aAdD]))*"
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    return F.regexp_replace(text, _keyed(names) + f'"{space}{number}{space}"', '"$1"$2$3')
