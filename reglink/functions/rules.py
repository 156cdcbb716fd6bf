"""Validation rules of the staging models, as boolean column expressions.

Each rule is three-valued where the rule's definition is: comparisons on a NULL input
give NULL, and a filter on the conjunction drops such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reglink.functions.text import norm, parse_register_date, url_host

ACCEPTED_STATUSES = ("ACT", "CAN")
DEFAULT_AS_OF = "2025-06-01 00:00:00"

# Characters allowed in a URL host, and in an industry/description text.
HOST_FORBIDDEN = r"[^a-zA-Z0-9.-]"
INDUSTRY_FORBIDDEN = r"[^a-zA-Z0-9 -]"
MAX_HOST_LENGTH = 253

ENTITY_RULES = ["abn", "entity_name", "entity_status", "entity_postcode", "entity_start_date"]
PAGE_RULES = ["url", "host_length", "host_charset", "company_name", "industry"]


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz").cast("date")


def is_valid_abn(c="abn") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.rlike(r"^[0-9]{11}\z")


def is_nonblank(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def is_valid_status(c="entity_status") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*ACCEPTED_STATUSES)


def is_valid_postcode(c="entity_postcode") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c) == 4


def is_valid_start_date(as_of: str, c="entity_start_date") -> Column:
    d = parse_register_date(c)
    return F.coalesce(d.isNotNull() & (d <= as_of_date(as_of)), F.lit(False))


def entity_flag_columns(as_of: str) -> dict[str, Column]:
    """Rule flags of a raw register row, keyed by flag column name."""
    return {
        "is_valid_abn": is_valid_abn("abn"),
        "is_valid_entity_name": is_nonblank("entity_name"),
        "is_valid_status": is_valid_status("entity_status"),
        "is_valid_postcode": is_valid_postcode("entity_postcode"),
        "is_valid_start_date": is_valid_start_date(as_of, "entity_start_date"),
    }


ENTITY_FLAG_BY_RULE = dict(zip(ENTITY_RULES, [
    "is_valid_abn", "is_valid_entity_name", "is_valid_status", "is_valid_postcode",
    "is_valid_start_date",
]))


def is_valid_url(c="url") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"(?is)^https?://.*\..+")


def page_flag_columns() -> dict[str, Column]:
    """Rule flags of a raw page row, keyed by flag column name."""
    host = url_host("url")
    industry = F.col("industry")
    return {
        "is_valid_url": is_valid_url("url"),
        "is_url_length_ok": F.length(host) <= MAX_HOST_LENGTH,
        "has_allowed_chars": ~host.rlike(HOST_FORBIDDEN),
        "is_valid_company": is_nonblank("company_name"),
        "is_valid_industry": industry.isNull() | ~industry.rlike(INDUSTRY_FORBIDDEN),
    }


PAGE_FLAG_BY_RULE = dict(zip(PAGE_RULES, [
    "is_valid_url", "is_url_length_ok", "has_allowed_chars", "is_valid_company",
    "is_valid_industry",
]))


def all_true(flags) -> Column:
    """Conjunction that keeps a row only when every flag is true (NULL drops it)."""
    out = None
    for f in flags:
        f = F.col(f) if isinstance(f, str) else f
        out = f if out is None else (out & f)
    return F.coalesce(out, F.lit(False))


def failed_rules(rule_to_flag: dict[str, str]) -> Column:
    """Names of the rules whose flag is false or NULL, in rule order."""
    names = [F.when(~F.coalesce(F.col(flag), F.lit(False)), F.lit(rule))
             for rule, flag in rule_to_flag.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
