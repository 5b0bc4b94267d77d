"""Text cleaning, JSON paths, wire frames and CRM error parsing as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_control_chars(c: Column | str) -> Column:
    """Drop code points 0-31 except tab, LF and CR; null becomes empty."""
    return F.coalesce(F.regexp_replace(_col(c), r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}]", ""), F.lit(""))


def remove_non_printable_chars(c: Column | str) -> Column:
    """Keep only 0x20-0x7E, tab, LF and CR (accented letters are lost); null becomes empty."""
    return F.coalesce(F.regexp_replace(_col(c), r"[^\x{20}-\x{7E}\t\n\r]", ""), F.lit(""))


def bytes_as_text(c: Column | str) -> Column:
    """Binary read as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def pipe_field(c: Column) -> Column:
    """One archive field: null as NULL, control and non-printable characters removed,
    then pipes turned into the broken bar so they cannot split the line."""
    text = F.coalesce(c.cast("string"), F.lit("NULL"))
    return F.translate(remove_non_printable_chars(remove_control_chars(text)), "|", "¦")


def pipe_line(fields: list[Column], schema_id: Column | None = None) -> Column:
    """Fields joined by '|'; the schema id, when not null, is appended as a last field."""
    line = F.concat_ws("|", *[pipe_field(f) for f in fields])
    if schema_id is None:
        return line
    return F.when(schema_id.isNull(), line).otherwise(F.concat_ws("|", line, pipe_field(schema_id)))


_PATH_PART = re.compile(r"^([^\[\]]+)((?:\[\d+\])*)$")


def strict_json(c: Column | str) -> Column:
    """A JSON document as a variant; null when the text is null or anything but one document.

    The parser stops after the first value. Text that follows it shows when the document is
    read once more inside an array and inside an object: only a single document fits both."""
    body = _col(c)
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(body))


def json_type(value: Column) -> Column:
    """Type of a variant: STRING, BIGINT, DOUBLE, BOOLEAN, DECIMAL, ARRAY, OBJECT, or VOID for null and missing ones."""
    return F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID"))


#: What comes before a number in a JSON document, quoted text taken whole, and the number.
_NUMBER_OUTSIDE_TEXT = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[-+.0-9eE]*+)'


def json_path(c: Column | str, path: str) -> Column:
    """Scalar at a dotted path with ``[n]`` indexes, as text; null when the document is
    not JSON, the path is missing, an index is out of range or the value is JSON null.
    Numbers keep their spelling; objects and arrays come back as JSON text."""
    kind, steps = "string", []
    for part in reversed(path.split(".")):
        m = _PATH_PART.match(part)
        if not m:
            raise ValueError(f"bad JSON path segment {part!r} in {path!r}")
        name, indexes = m.group(1), [int(i) for i in re.findall(r"\d+", m.group(2))]
        kind = f"struct<`{name.replace('`', '``')}`:{'array<' * len(indexes)}{kind}{'>' * len(indexes)}>"
        steps[:0] = [name, *indexes]

    def scalar(document: Column) -> Column:
        value = F.from_json(document, kind)
        for step in steps:
            value = F.get(value, F.lit(step)) if isinstance(step, int) else value.getField(step)
        return value

    # Parsing respells a number, so numbers are read once more from a copy in which they are quoted.
    value, quoted = scalar(_col(c)), scalar(F.regexp_replace(_col(c), _NUMBER_OUTSIDE_TEXT, '$1"$2"'))
    return F.when(_col(c).rlike(r"^\s*\{") & strict_json(c).isNotNull(), F.when(value.rlike("^[-0-9]"), quoted).otherwise(value))


def framed(value: Column) -> Column:
    """A wire frame: at least five bytes and a leading zero byte."""
    return F.coalesce((F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00"))),
                      F.lit(False))


def frame_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed value as a big-endian unsigned integer."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def header_schema_id(headers: Column) -> Column:
    """The first header keyed exactly ``schema-id`` or ``schema_id``, read as a decimal
    integer; null when absent or not an integer."""
    first = F.get(F.filter(headers, lambda h: h["key"].isin("schema-id", "schema_id")), 0)
    text = F.trim(bytes_as_text(first["value"]))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def schema_id(value: Column | str, headers: Column | str) -> Column:
    v, h = _col(value), _col(headers)
    return F.when(framed(v), frame_schema_id(v)).otherwise(header_schema_id(h))


def frame_body(value: Column | str) -> Column:
    """The payload without its 5-byte frame when framed, else the whole value."""
    v = _col(value)
    return F.when(framed(v), F.substring(v, 6, 2147483647)).otherwise(v)


def error_code(c: Column | str) -> Column:
    code = F.regexp_extract(_col(c), r"(?U)Error Code:\s*(\w+)", 1)
    return F.when(code != "", code)


def error_field(c: Column | str) -> Column:
    field = F.regexp_extract(_col(c), r"(?U)Field:\s*(\w+)", 1)
    return F.when(field != "", field)


def error_type(c: Column | str) -> Column:
    """Error class by precedence: duplicate, required, invalid, else unknown."""
    upper = F.upper(_col(c))
    return (F.when(upper.contains("DUPLICATE"), "DUPLICATE_VALUE")
            .when(upper.contains("REQUIRED"), "REQUIRED_FIELD")
            .when(upper.contains("INVALID"), "INVALID_VALUE")
            .otherwise("UNKNOWN"))
