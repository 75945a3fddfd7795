"""Masking of email addresses and amounts for a shareable copy of the warehouse."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit, md5

from martwright.functions.columns import as_column

ScaleFactor = Decimal | float | str

# Domains may use any Unicode script, and any part of an address may be percent-encoded once or twice.
_DOMAIN_CHARACTER = r"[\p{L}\p{M}\p{N}_%-]"
_EMAIL_PATTERN = rf"(?i)[^\s/@](?:@|%(?:25)?40){_DOMAIN_CHARACTER}+?(?:[.。]|%(?:25)?2e){_DOMAIN_CHARACTER}"


def pseudonym(email: Column | str, salt: str = "") -> Column:
    """Hash an email address to a deterministic pseudonym, so published tables still join. Nulls are preserved.

    Without a salt, anyone who knows an address can compute its pseudonym.
    """
    digest = md5(concat(lit(salt), email))
    return concat(lit("user_"), digest.substr(1, 10), lit("@example.com"))


def contains_email(text: Column | str) -> Column:
    """Return whether the text contains a plain or URL-encoded email address and is not just a pseudonym."""
    text = as_column(text)
    return text.rlike(_EMAIL_PATTERN) & ~text.rlike(
        r"\Auser_[0-9a-f]{10}@example\.com\z"
    )


def validate_scale_factor(scale_factor: ScaleFactor | None) -> Decimal:
    """Parse the scale factor as a finite, positive decimal. The value is a secret, so the error omits it."""
    try:
        factor = Decimal(str(scale_factor))
    except InvalidOperation:
        factor = Decimal("NaN")
    if not factor.is_finite() or factor <= 0:
        raise ValueError("publishing needs a scale factor above zero")
    return factor


def scale_amount(amount: Column | str, scale_factor: ScaleFactor) -> Column:
    """Multiply the amount by the scale factor in decimal arithmetic and round half-even to the cent."""
    scaled_amount = as_column(amount).try_cast("decimal(28, 6)") * lit(
        validate_scale_factor(scale_factor)
    )
    return bround(scaled_amount, 2).cast("double")
