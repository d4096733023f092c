"""Message encoding and decoding expressions for the post message log."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_json(*cols: str) -> Column:
    """A JSON object of ``cols`` in the given order, nulls kept as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_field(parsed: Column, key: str, fallback_key: str | None = None) -> Column:
    """String value of ``key`` in a parsed ``map<string,string>``.

    When ``fallback_key`` is given it is used only when ``key`` is absent (a
    JSON null under ``key`` stays null).  String values are kept exactly.
    """
    primary = F.try_element_at(parsed, F.lit(key))
    if fallback_key is not None:
        primary = F.when(F.map_contains_key(parsed, F.lit(key)), primary).otherwise(
            F.try_element_at(parsed, F.lit(fallback_key))
        )
    return primary


def parse_object(value: Column) -> Column:
    """Parse UTF-8 JSON bytes or text into ``map<string,string>``; unreadable,
    empty or null input gives null (permissive mode never fails a row).

    The parser stops after the first value.  A text with anything but an object
    in it is unreadable, so it is parsed in an array with a mark behind it, and
    counts only if the array holds one object and the mark.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit(',{"#end":"#"}]'))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(text, "array<map<string,string>>", options)
    marked = F.try_element_at(F.get(parsed, F.lit(1)), F.lit("#end")) == "#"
    return F.when((F.size(parsed) == 2) & marked, F.get(parsed, F.lit(0)))


def split_pieces(value: Column, delimiter: str) -> Column:
    """Split UTF-8 text at every occurrence of a literal delimiter."""
    if "\\E" in delimiter:
        pattern = re.escape(delimiter)
    else:
        pattern = "\\Q" + delimiter + "\\E"
    return F.split(value.cast("string"), pattern)
