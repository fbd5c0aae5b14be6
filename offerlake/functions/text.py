"""Text, number and time normalization as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.schemas import OFFER_PRICE

# The characters Python's str.strip() removes: Unicode white space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MAX_TEXT = 255
MAX_DIGITS = 38


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def first_non_empty(*candidates) -> Column:
    """The first candidate that is neither NULL nor ''; ' ' and '0' count."""
    cols = [_col(c) for c in candidates]
    if len(cols) == 1:
        return nullif_empty(cols[0])
    return F.get(F.filter(F.array(*cols), lambda x: x.isNotNull() & (x != "")), 0)


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clip(c, max_len: int = MAX_TEXT) -> Column:
    """The first ``max_len`` code points."""
    return F.substring(_col(c), 1, max_len)


def clean_text(c, max_len: int = MAX_TEXT) -> Column:
    """Strip, then clip; an empty result or NULL gives NULL."""
    return nullif_empty(clip(strip_text(c), max_len))


def clean_name(c, max_len: int = MAX_TEXT) -> Column:
    """As clean_text, with every comma turned into a period."""
    return clean_text(F.replace(_col(c), F.lit(","), F.lit(".")), max_len)


def clip_url(c, max_len: int = MAX_TEXT) -> Column:
    """The first 255 code points, kept as written (no strip, no checks)."""
    return nullif_empty(clip(c, max_len))


def parse_price(c) -> Column:
    """Whole-number price from text: every non-ASCII-digit character is deleted.

    No digit left gives 0; NULL stays NULL; more than 38 significant digits
    give the largest decimal(38,0).
    """
    c = _col(c)
    # The digits are named once, since Spark may work out each mention anew.  Only a number too long fails to convert.
    number = F.concat(F.lit("0"), F.regexp_replace(c, "[^0-9]+", "")).try_cast(OFFER_PRICE)
    return F.coalesce(number, F.when(c.isNotNull(), F.lit("9" * MAX_DIGITS).cast(OFFER_PRICE)))


def parse_decimal_price(c) -> Column:
    """As :func:`parse_price`, but ``12990.0`` or ``12990.50`` is an amount with decimals, which are cut off.

    Only plain digits, a period and one or two digits are read so; ``$12.990`` stays 12990.
    """
    c = _col(c)
    return parse_price(F.regexp_replace(c, r"\A([0-9]+)\.[0-9]{1,2}\z", "$1"))


def whole_second(c) -> Column:
    """A timestamp without time zone truncated to the second.

    Built from its parts: ``date_trunc`` goes through the session time zone
    and would move local times that a daylight-saving change skips.
    """
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def whole_minute(c) -> Column:
    """A timestamp without time zone truncated to the minute (no zone involved)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def parse_timestamp_text(c, fallback) -> Column:
    """Lenient ``year-month-day hour:minute:second`` text, else the fallback.

    Leading zeros are optional; a ``T`` separator or an impossible date
    takes the fallback.
    """
    fmt = F.lit("yyyy-M-d H:m:s")
    # The zoned parser only tells valid text from invalid; the value comes
    # from the zone-free parser, which would raise on invalid text.
    parsed = F.when(F.try_to_timestamp(_col(c), fmt).isNotNull(), F.to_timestamp_ntz(_col(c), fmt))
    return F.coalesce(whole_second(parsed), whole_second(fallback))


def normalize_timestamp(c, fallback=None) -> Column:
    """Offer time in whole seconds: timestamps are truncated, text is parsed leniently.

    Without a value, or for text that :func:`parse_timestamp_text` does not
    accept, the fallback counts; without a fallback the result is NULL.
    """
    c = _col(c)
    fallback = F.lit(None).cast("timestamp_ntz") if fallback is None else _col(fallback)
    # The type is known when the plan is analyzed, so only one branch remains.
    return F.when(F.typeof(c) == "string", parse_timestamp_text(c.cast("string"), fallback)).otherwise(
        F.coalesce(whole_second(c.try_cast("timestamp_ntz")), whole_second(fallback))
    )
