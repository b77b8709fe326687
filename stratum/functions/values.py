"""Reading positional JSON arrays and lenient numbers.

Registration exports store each row as a JSON array without field names.  The
array is parsed once into ``array<string>``: a JSON string becomes its text, a
JSON number its numeric text, JSON ``null`` or a position past the end becomes
NULL, and a nested value becomes its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_ARRAY = T.ArrayType(T.StringType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Two code points that Unicode keeps free of meaning; they mark numbers that stand in quotes for a while.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def quote_numbers(json_text: Column | str) -> Column:
    """Put every JSON number in marked quotes, so that parsing keeps its digits as they are (10.50, 1e3, 45 digits)."""
    marked = F.regexp_replace(_col(json_text), f"({_STRING})|({_NUMBER})", f"$1{_OPEN}$2{_CLOSE}")
    marked = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.replace(F.replace(marked, F.lit(_OPEN), F.lit(f'"{_OPEN}')), F.lit(_CLOSE), F.lit(f'{_CLOSE}"'))


def unquote_numbers(text: Column | str) -> Column:
    """Undo ``quote_numbers`` in JSON text, or in a number's own text."""
    inner = F.replace(F.replace(_col(text), F.lit(f'"{_OPEN}'), F.lit("")), F.lit(f'{_CLOSE}"'), F.lit(""))
    return F.translate(inner, _OPEN + _CLOSE, "")


def parse_text_array(json_text: Column | str) -> Column:
    """Parse JSON array text into ``array<string>``; NULL when it is not an array.

    Whole numbers keep their text in a plain parse; only rows that may hold a fraction or an exponent need the marks.
    """
    text = _col(json_text)
    exact = F.transform(F.from_json(quote_numbers(text), TEXT_ARRAY), unquote_numbers)
    return F.when(text.rlike(r"[\[,:]\s*-?[0-9]+[.eE]"), exact).otherwise(F.from_json(text, TEXT_ARRAY))


def at(array: Column | str, position: int) -> Column:
    """Element at a zero-based position, NULL past the end."""
    return F.get(_col(array), F.lit(position))


def lacks_position(array: Column | str, position: int) -> Column:
    """True when the array is too short to hold ``position`` (or is not an array)."""
    return F.coalesce(F.size(_col(array)), F.lit(0)) <= F.lit(position)


def null_at(array: Column | str, position: int) -> Column:
    """True when the position is missing or holds JSON ``null``."""
    return lacks_position(array, position) | F.get(_col(array), F.lit(position)).isNull()


def lenient_integer(text: Column | str) -> Column:
    """Read text as a decimal number rounded half away from zero.

    Surrounding white space is allowed; junk, empty text, NaN and values beyond
    64 bits give NULL instead of failing.
    """
    return _col(text).try_cast("decimal(38,0)").try_cast("bigint")


def strict_integer(text: Column | str) -> Column:
    """Read text as a decimal number rounded half away from zero; junk raises."""
    return _col(text).cast("decimal(38,0)").cast("bigint")


def non_negative(number: Column | str) -> Column:
    """Negative values become NULL; zero stays."""
    c = _col(number)
    return F.when(c >= 0, c)
