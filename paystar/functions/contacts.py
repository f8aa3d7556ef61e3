"""Format names, email addresses and phone numbers to the company standard."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, instr, lit, replace, substr

from paystar.settings import Settings


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the names with a space, without trimming. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def email_address(username: Column | str, domain: str) -> Column:
    """Build ``username@domain``, preserving the username's case."""
    return concat(username, lit(f"@{domain}"))


def normalize_phone(phone: Column, prefix: str) -> Column:
    """Replace the first dot-separated group with ``prefix`` and remove the dots.

    For example, ``7.123.4567`` becomes ``+3591234567``. A number without dots is only prefixed.
    """
    after_first_dot = substr(phone, instr(phone, ".") + 1)
    return concat(lit(prefix), replace(after_first_dot, lit(".")))


def has_non_company_contact(settings: Settings) -> Column:
    """Check for a non-company ``email`` domain (ignoring ASCII case) or ``phone_number`` prefix."""
    has_company_domain = col("email").rlike(
        rf"(?i)@{re.escape(settings.mail_domain)}\z"
    )
    return ~(has_company_domain & col("phone_number").startswith(settings.phone_prefix))
