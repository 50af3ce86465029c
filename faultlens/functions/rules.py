"""Column rules of the user service, in Java-regex form for ``rlike``.

White space is the set the service's JavaScript runtime treats as ``\\s``,
spelled out because Java's ``\\s`` misses U+00A0 and its Unicode variant
adds U+0085 and misses U+FEFF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters of the service: U+0009-000D, U+0020, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
WHITE_SPACE = "\\t\\n\\x0B\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}"

# Email rule: one '@' with text before it, no white space, and a '.' after the
# '@' that is neither the first nor the last character of the domain.  The
# domain part commits to the first dot after its first character, so matching
# stays linear even on very long inputs.
EMAIL_PATTERN = f"\\A[^{WHITE_SPACE}@]+@[^{WHITE_SPACE}@][^{WHITE_SPACE}@.]*\\.[^{WHITE_SPACE}@]+\\z"

# Request id: optional leading white space, then an optionally signed run of
# ASCII digits; anything after the digits is ignored.
REQUEST_ID_PATTERN = f"\\A[{WHITE_SPACE}]*([+-]?[0-9]+)"


def is_valid_email(c: Column) -> Column:
    """True when ``c`` satisfies the email rule; null input gives false."""
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def is_blank(c: Column) -> Column:
    """Missing for the service: null or ''.  A single space is present."""
    return F.coalesce(c, F.lit("")) == F.lit("")


def parse_request_id(c: Column) -> Column:
    """The user id a request path names, or null (no digits, out of range)."""
    digits = F.regexp_extract(c, REQUEST_ID_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("long"))


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter, whatever stands around: capital sigma and dotted I have one form each."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))
