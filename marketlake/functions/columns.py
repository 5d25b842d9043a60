"""Column expressions shared by the jobs. All run inside Spark's generated code; none is a UDF."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value (tabs, newlines, U+3000 and the like).
_EDGE_SPACE = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$"
# A plain decimal number: optional sign, digits, optional point and digits.
_PLAIN_NUMBER = r"^([+-]?)0*([0-9]+)(?:\.([0-9]+))?$"

# Market codes of the listing pages and the market each one stands for.
MARKET_BY_CODE = {"0": "KOSPI", "1": "KOSDAQ"}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def _number_parts(c: str | Column) -> tuple[Column, Column, Column, Column]:
    """Remove every ',' and 'N/A', trim, and split a plain decimal number into its parts."""
    text = clean_text(F.replace(F.replace(col_of(c), F.lit(","), F.lit("")), F.lit("N/A"), F.lit("")))
    ok = text.rlike(_PLAIN_NUMBER)
    sign = F.regexp_extract(text, _PLAIN_NUMBER, 1)
    whole = F.regexp_extract(text, _PLAIN_NUMBER, 2)
    frac = F.regexp_extract(text, _PLAIN_NUMBER, 3)
    return ok, sign, whole, frac


def clean_ratio(c: str | Column, scale: int = 2) -> Column:
    """Scraped text to ``DECIMAL(10, scale)``, rounded half away from zero.

    Only the digits that decide the rounding are kept before the cast, so the result is exact
    however many places the text carries. Values of magnitude 1e8 or more, and anything that
    is not a plain number ('12.30%', '-', '1.2.3', '∞', empty), give NULL.
    """
    ok, sign, whole, frac = _number_parts(c)
    keep = scale + 1
    exact = F.concat(sign, whole, F.lit("."), F.rpad(F.substring(frac, 1, keep), keep, "0"))
    value = F.round(exact.try_cast(f"decimal(38,{keep})"), scale)
    return F.when(ok, value.try_cast(f"decimal(10,{scale})"))


def clean_whole(c: str | Column) -> Column:
    """Scraped text to BIGINT, truncated toward zero; NULL when unparsable or beyond BIGINT."""
    ok, sign, whole, _ = _number_parts(c)
    return F.when(ok, F.concat(sign, whole).try_cast("decimal(38,0)").try_cast("bigint"))


def ticker(code: str | Column, market_type: str | Column) -> Column:
    """Vendor ticker: '.KS' for KOSPI, '.KQ' for anything else, NULL market included."""
    suffix = F.when(col_of(market_type) == F.lit("KOSPI"), F.lit(".KS")).otherwise(F.lit(".KQ"))
    return F.concat(col_of(code), suffix)


def market_of_code(code: str | Column) -> Column:
    """Listing page market code to market name; unknown codes give NULL."""
    result = F.lit(None).cast("string")
    for key, name in MARKET_BY_CODE.items():
        result = F.when(col_of(code) == F.lit(key), F.lit(name)).otherwise(result)
    return result


def leading_date(ts_text: str | Column) -> Column:
    """The calendar date written at the start of a timestamp text, wall clock, zone ignored.

    Accepts 'YYYY-MM-DD' followed by nothing, a space or a 'T'; anything else gives NULL.
    """
    head = F.regexp_extract(col_of(ts_text), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|$)", 1)
    return F.when(head != F.lit(""), F.try_to_date(head, "yyyy-MM-dd"))


def to_whole(c: str | Column) -> Column:
    """Double to BIGINT, truncating toward zero; NULL and NaN give NULL."""
    value = col_of(c)
    return F.when(~F.isnan(value), value.try_cast("bigint"))


def guarded_ratio(num: str | Column, den: str | Column, scale: int = 4, precision: int = 10) -> Column:
    """(num - den) / den computed exactly, rounded half away from zero to ``scale`` places.

    NULL when either side is NULL, when ``den <= 0`` or when the result does not fit
    ``DECIMAL(precision, scale)``.
    """
    n = col_of(num).cast("decimal(19,0)")
    d = col_of(den).cast("decimal(19,0)")
    rate = F.round(F.try_divide(n - d, d), scale)
    return F.when(d > F.lit(0), rate.try_cast(f"decimal({precision},{scale})"))


def exact_mean(c: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """Mean of the non-NULL decimals rounded half away from zero to ``scale`` places.

    ``avg`` on decimals rounds to six places before any final rounding; a sum divided by a
    count keeps enough places for one exact rounding. NULL when every value is NULL.
    """
    total = F.sum(col_of(c))
    count = F.count(col_of(c)).cast("decimal(19,0)")
    return F.round(F.try_divide(total, count), scale).try_cast(f"decimal({precision},{scale})")


def stamp(now: dt.datetime) -> Column:
    """One naive clock value as TIMESTAMP_NTZ, independent of the session time zone."""
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def age_hours(ts: str | Column, now: dt.datetime) -> Column:
    """Fractional hours from ``ts`` (a date counts as its midnight) to ``now``."""
    moment = col_of(ts).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", moment, stamp(now)) / F.lit(3.6e9)


def fixed_places(x: str | Column, places: int) -> Column:
    """A number as text with exactly ``places`` decimals and no grouping ('0.0500')."""
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", col_of(x), F.lit(pattern))


def threshold_text(value: float | int) -> str:
    """A threshold in its shortest decimal form, as in a check's expected value: '0.1', '100', '0.00001'."""
    text = f"{Decimal(str(value)):f}"
    return text.rstrip("0").rstrip(".") if "." in text else text
