"""Text expressions: whitespace stripping, normalisation, URL hosts and dates.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII whitespace, the information
# separators U+001C-U+001F, NEL, no-break space and the Unicode space separators.
UNICODE_WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove Unicode whitespace from both ends (the semantics of ``str.strip()``)."""
    return F.regexp_replace(col_(c), rf"^{UNICODE_WHITESPACE}+|{UNICODE_WHITESPACE}+\z", "")


def norm(c) -> Column:
    """Matching key of a name or URL: Unicode lower case of the space-trimmed text."""
    return F.lower(F.trim(col_(c)))


def url_host(c) -> Column:
    """Text after the first ``://`` up to the next ``/``; ``''`` without ``://``.

    Port and user info are kept, unlike ``parse_url``.
    """
    return F.regexp_extract(col_(c), r"(?s)^.*?://([^/]*)", 1)


def parse_register_date(c) -> Column:
    """A register date written as ``yyyyMMdd`` or ``yyyy-MM-dd``; NULL otherwise.

    Impossible dates such as ``20200230`` give NULL instead of failing the query.
    """
    c = col_(c)
    compact = F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(compact, iso)


def crawl_id_of_path(c) -> Column:
    """The path segment after ``crawl-data/``, e.g. ``CC-MAIN-2025-33``."""
    return F.regexp_extract(col_(c), r"crawl-data/([^/]+)", 1)


def timestamp_literal(value: str) -> Column:
    """A wall-clock timestamp without time zone, independent of the session zone."""
    return F.lit(value).cast("timestamp_ntz")


@lru_cache(1)
def accented_letters() -> tuple[str, str]:
    """Every character that Unicode decomposes into an ASCII letter or digit and marks, and those letters."""
    pairs = [(chr(i), unicodedata.normalize("NFD", chr(i))[0]) for i in range(128, sys.maxunicode + 1) if unicodedata.decomposition(chr(i))[:1] not in ("", "<")]
    kept = [(c, base.lower()) for c, base in pairs if base.isascii() and base.isalnum()]
    return "".join(c for c, _ in kept), "".join(base for _, base in kept)


def squeezed(c) -> Column:
    """The ASCII letters and digits of a text in lower case, accents taken off: what a domain can spell."""
    return F.regexp_replace(F.translate(F.lower(col_(c)), *accented_letters()), "[^a-z0-9]", "")
