"""Column expressions that classify and parse text cells.

Files are read raw: every cell is text (or null), and the contract's types are
*checked*, never applied on read.  Three notions of "missing" stay distinct:

* NULL     - SQL null only (type and bounds checks, snapshots);
* BLANK    - NULL, or text that is empty after stripping white space
             (completeness check);
* NULLISH  - BLANK, or the word ``null`` in any case (uniqueness, profiling).

Each type is defined by a regular expression first and a cast second, so the
result never depends on how lenient Spark's own casts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode calls white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# The same as patterns: text that is blank, and text that is blank or the word null.  They fail at the first other
# character, which is cheaper than stripping every cell.
_BLANK_TEXT = r"(?U)^\s*+$"
_NULLISH_TEXT = r"(?U)^\s*+(?:[nN][uU][lL][lL])?+\s*+$"

# Plain numbers, as most are written: they need no stripping before the cast.
_PLAIN_INTEGER = r"^[+-]?[0-9]++\z"
_PLAIN_NUMBER = r"^[+-]?[0-9]++(?:\.[0-9]++)?+\z"

# Text that Python's int() accepts: optional sign, digits with single
# underscores between them, surrounding white space.
INTEGER_TEXT = r"(?U)^\s*[+-]?\d(?:_?\d)*\s*$"

# Text that Python's float() accepts, including inf and nan.
FLOAT_TEXT = (
    r"(?iU)^\s*[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:e[+-]?\d(?:_?\d)*)?"
    r"|inf|infinity|nan)\s*$"
)

# The finite subset of FLOAT_TEXT: what the profiler counts as numeric.
FINITE_TEXT = (
    r"(?U)^\s*[+-]?(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?\s*$"
)

# ISO-8601 dates and date-times: date, optional time with optional seconds and
# fraction, optional Z or numeric offset.
ISO_TEXT = (
    r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)

# Boolean words accepted by the contract check, and the narrower set the
# profiler accepts.
BOOLEAN_WORDS = ["true", "false", "1", "0", "yes", "no"]
PROFILE_BOOLEAN_WORDS = ["true", "false", "1", "0"]

# Declared type names, grouped by the check they select.
INTEGER_TYPES = ["integer", "int"]
FLOAT_TYPES = ["float", "number", "decimal"]
BOOLEAN_TYPES = ["boolean", "bool"]
TEMPORAL_TYPES = ["date", "datetime"]
TEXT_TYPES = ["str", "text"]
UNCHECKED_TYPES = ["string", "any", ""]
CHECKED_TYPES = [*INTEGER_TYPES, *FLOAT_TYPES, *BOOLEAN_TYPES, *TEMPORAL_TYPES, *TEXT_TYPES]

# Wider alias sets used by the profiler's type-issue scan.
PROFILE_INTEGER_TYPES = ["integer", "int", "int4", "int8", "bigint"]
PROFILE_FLOAT_TYPES = ["float", "number", "decimal", "double", "real", "numeric"]
PROFILE_BOOLEAN_TYPES = ["boolean", "bool", "bit"]
PROFILE_TEXT_TYPES = ["string", "str", "text", "varchar"]


def strip(c: Column) -> Column:
    """Remove white space at both ends (Unicode aware, unlike ``trim``)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _begins(c: Column, *ranges: tuple[str, str]) -> Column:
    """Whether the first character lies in one of the ranges.  This rules patterns out far cheaper than matching them."""
    first = F.ascii(c)
    found = F.lit(False)
    for low, high in ranges:
        found = found | first.between(ord(low), ord(high))
    return found


def is_blank(c: Column) -> Column:
    """NULL, or empty after stripping white space."""
    return c.isNull() | (~_begins(c, ("!", "~")) & c.rlike(_BLANK_TEXT))


def is_nullish(c: Column) -> Column:
    """BLANK, or the word null in any case."""
    return c.isNull() | (~_begins(c, ("!", "M"), ("O", "m"), ("o", "~")) & c.rlike(_NULLISH_TEXT))


def _no_underscore(c: Column) -> Column:
    return F.replace(strip(c), F.lit("_"), F.lit(""))


def parse_integer(c: Column) -> Column:
    """Integer value of text Python's int() accepts, else null."""
    plain = F.when(_begins(c, ("A", "Z"), ("a", "z")), F.lit(None)).when(c.rlike(_PLAIN_INTEGER), c.try_cast("decimal(38,0)"))
    return plain.when(c.rlike(INTEGER_TEXT), _no_underscore(c).try_cast("decimal(38,0)"))


def parse_double(c: Column) -> Column:
    """Double value of text Python's float() accepts (inf and nan included), else null."""
    plain = F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))
    return plain.when(c.rlike(FLOAT_TEXT), _no_underscore(c).try_cast("double"))


def parse_finite(c: Column) -> Column:
    """Double value of finite numeric text, else null."""
    plain = F.when(_begins(c, ("A", "Z"), ("a", "z")), F.lit(None)).when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))
    return plain.when(c.rlike(FINITE_TEXT), _no_underscore(c).try_cast("double"))


def parse_iso_timestamp(c: Column) -> Column:
    """UTC timestamp of ISO-8601 text, else null (invalid calendar dates are null)."""
    text = strip(c)
    return F.when(text.rlike(ISO_TEXT), text.try_cast("timestamp"))


def parse_date_prefix(c: Column) -> Column:
    """Date from the first ten characters (YYYY-MM-DD), else null."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))
