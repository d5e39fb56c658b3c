"""Text parsing expressions for raw yearly-file lines and key-count lines.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation; no row leaves the JVM.  The regular
expressions use only syntax shared by Java and RE2, so the same pattern
strings can be used in SQL for other engines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.  A byte-order mark (U+FEFF) is not white space.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for Spark's character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Leading or trailing run of white space.
OUTER_WHITESPACE_RE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A signed integer with optional outer white space; group 1 is sign and digits.
INTEGER_RE = rf"\A{WHITESPACE_CLASS}*([+-]?[0-9]+){WHITESPACE_CLASS}*\z"

# A decimal number with optional outer white space; group 1 is the number.
DECIMAL_RE = rf"\A{WHITESPACE_CLASS}*([+-]?[0-9]+(?:\.[0-9]+)?){WHITESPACE_CLASS}*\z"

# A date written as exactly eight ASCII digits (yyyyMMdd).
EIGHT_DIGITS_RE = r"\A[0-9]{8}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and CR included).

    Spark's trim with an explicit character set does this in one scan from
    each end, without a regular expression.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def comma_count(c) -> Column:
    """Number of commas in the text, without splitting it."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(","), F.lit("")))


def strict_long(c) -> Column:
    """Parse text as a signed 64-bit integer, or NULL.

    Accepts optional outer white space, an optional '+' or '-' and ASCII
    digits (leading zeros allowed).  Anything else -- '1.5', 'x', blank,
    a value outside 64 bits -- gives NULL instead of an error.
    """
    return F.regexp_extract(_col(c), INTEGER_RE, 1).try_cast("long")


def decimal_number(c) -> Column:
    """Parse text as a decimal number (digits with an optional fraction), or NULL.

    'NaN', 'Infinity', exponents, a Unicode minus sign and blanks are not
    numbers here, although Spark's own string-to-double cast accepts some.
    """
    return F.regexp_extract(_col(c), DECIMAL_RE, 1).try_cast("double")


def split_fields(c) -> Column:
    """Split a line on every comma, keeping empty and trailing fields."""
    return F.split(_col(c), ",", -1)


def field(fields, i: int) -> Column:
    """0-based field i of a split line, NULL when the line is shorter."""
    return F.get(_col(fields), i)


def eight_digit_date(c) -> Column:
    """True when the text is exactly eight ASCII digits."""
    return _col(c).rlike(EIGHT_DIGITS_RE)


def calendar_date(c) -> Column:
    """A real calendar date written yyyyMMdd or yyyy-MM-dd, or NULL."""
    dashed = F.regexp_replace(_col(c), r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(dashed.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dashed.try_cast("date"))
