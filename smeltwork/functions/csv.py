"""CSV line and field parsing shared by the loader and the landing checks.

Spark's CSV reader pads short rows and truncates long ones, so it cannot report the original field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r?\n"

_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def extract_header_line(content: Column) -> Column:
    """Extract the first line of a file, excluding any byte order mark."""
    return F.regexp_extract(content, rf"\A\x{{feff}}?+([^\n]*?)(?:{LINE_END}|\z)", 1)


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters and should be skipped."""
    return (F.ascii(line) <= 32) & line.rlike(r"\A[\x00-\x20]*+\z")


def has_open_quote(line: Column) -> Column:
    """Check whether a line contains an unterminated quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, stopping at any unterminated quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)\G({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.rlike(rf"(?s)\A{_QUOTED_PATTERN}\z")
    return F.when(is_quoted, F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(
        field
    )
