"""Normalize hand-edited JSON to standard JSON.

In addition to the usual log dialect, hand-edited logs may contain:

* ``/* block */``, ``// line`` or ``# line`` comments;
* unquoted values, and case-insensitive ``true``, ``false`` and ``null``;
* ``=`` or ``=>`` instead of a colon, and ``;`` instead of a comma;
* omitted array elements, which are treated as null;
* unescaped control characters in strings, and backslash escapes of any character;
* a byte order mark at the start of the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"/\*.*?(?:\*/|\z)|//.*|#.*"
_QUOTED_STRING = "|".join(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "\"'")
_UNQUOTED_TOKEN = r"""(?!["'])[^\s/\;#={}\[\]:,]++"""
_TOKEN = rf"(?s)\A\uFEFF|{_COMMENT}|({_QUOTED_STRING}|=>|{_UNQUOTED_TOKEN}|\S)"

_LENIENT_STRING_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def normalize_json(text: Column) -> Column:
    """Rewrite ``text`` in standard JSON syntax. Unsupported syntax errors are not repaired."""
    tokens = F.array_remove(F.regexp_extract_all(text, F.lit(_TOKEN), 1), "")
    tab_delimited = F.array_join(F.transform(tokens, _normalize_token), "\t")
    # Tabs inside strings are already escaped, so a raw tab is always a token delimiter.
    return F.regexp_replace(tab_delimited, r"(?<=,)\t(?=[,\]])|(?<=\[)\t(?=,)", "null")


def _normalize_token(token: Column) -> Column:
    unescaped = F.from_json(
        F.concat(F.lit("["), token, F.lit("]")),
        "array<string>",
        _LENIENT_STRING_OPTIONS,
    )
    return (
        F.when(token.isin("=", "=>"), ":")
        .when(token == ";", ",")
        .when(token.rlike(r"(?i)\A(?:true|false|null)\z"), F.lower(token))
        .when(
            token.rlike(r"""(?s)\A["']."""),
            F.coalesce(_only_element_as_json(unescaped), token),
        )
        .when(
            token.rlike(rf"\A{_UNQUOTED_TOKEN}"), _only_element_as_json(F.array(token))
        )
        .otherwise(token)
    )


def _only_element_as_json(array: Column) -> Column:
    return F.btrim(F.to_json(array), F.lit("[]"))
