"""Column expressions used across the operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they compile into whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Cell values that mean "empty" after stripping.
_EMPTY_TOKENS = ["", "nan"]
# A plain decimal: optional sign, digits, optional fraction, optional exponent.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c, empty_tokens=tuple(_EMPTY_TOKENS)) -> Column:
    """Strip white space; a cell equal to one of ``empty_tokens`` becomes null.

    The default tokens are the empty text and ``nan``.
    """
    s = strip_space(c)
    return F.when(~s.isin(*empty_tokens), s)


def parse_decimal(c, remove: str = ",", trim: bool = False) -> Column:
    """Parse text as a finite double, or null.

    Characters in ``remove`` are deleted first (thousands commas by default).
    Only a plain decimal literal is accepted: tokens such as ``inf``, ``NA``,
    ``$12`` or ``1d`` give null, which a bare cast would not.
    """
    s = _col(c)
    if trim:
        s = strip_space(s)
    if remove:
        s = F.regexp_replace(s, "[" + "".join("\\" + ch for ch in remove) + "]", "")
    v = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_iso_date(c) -> Column:
    """Parse ``yyyy-mm-dd`` (after stripping) into a date; anything else is null."""
    s = strip_space(c)
    return F.when(
        s.rlike(_ISO_DATE), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
    )


def ratio(num, den, positive_only: bool = True, default=0.0) -> Column:
    """``num / den``, or ``default`` when the divisor is not usable.

    With ``positive_only`` the divisor must be above 0, otherwise only
    different from 0. The guard also keeps ANSI mode from raising.
    """
    n, d = _col(num), _col(den)
    ok = d > 0 if positive_only else d != 0
    out = F.when(ok, n / d)
    return out if default is None else F.coalesce(out, F.lit(default))


def ratio_pct(num, den, positive_only: bool = True, default=0.0) -> Column:
    """``num / den * 100`` with the same guard as :func:`ratio`."""
    n, d = _col(num), _col(den)
    ok = d > 0 if positive_only else d != 0
    out = F.when(ok, n / d * 100.0)
    return out if default is None else F.coalesce(out, F.lit(default))


def first_non_null(value, order) -> Column:
    """First non-null ``value`` in ``order`` within a group (null if none)."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), _col(order)))


def region(ticker, currency) -> Column:
    """Market region from exchange suffix or trading currency, first match wins.

    A null currency counts as the base currency (AUD).
    """
    t, c = _col(ticker), _col(currency)
    return (
        F.when(t.endswith(".AX") | (c == "AUD") | c.isNull(), "Australia")
        .when(t.endswith(".T") | (c == "JPY"), "Japan")
        .when(t.endswith(".ST") | (c == "SEK"), "Sweden")
        .when(c == "EUR", "Europe")
        .when(c == "GBP", "UK")
        .otherwise("United States")
    )


def signed_amount_label(amount, currency, base_currency: str = "AUD") -> Column:
    """``+2,500 USD``: amount rounded half to even, explicit sign, commas.

    A rounded zero prints as ``+0``; a null currency prints as the base.
    """
    r = F.bround(_col(amount), 0)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    return F.when(
        r.isNotNull(),
        F.format_string("%+,.0f %s", r, F.coalesce(_col(currency), F.lit(base_currency))),
    )


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def session_label(ts, offset_hours: float = -5.0, zone: str | None = None) -> Column:
    """Market session of an instant on a local exchange clock.

    The clock is a fixed UTC offset (default UTC-5, no daylight saving), or
    the named time zone ``zone`` (for example ``America/New_York``) when
    given. WEEKEND on local Saturday and Sunday; otherwise PRE_MARKET in
    [04:00, 09:30), OPEN in [09:30, 16:00), POST_MARKET in [16:00, 20:00)
    and OVERNIGHT for the rest. The result does not depend on the session
    time zone.
    """
    if zone is not None:
        # Local wall-clock time in the zone, as a zone-less timestamp.
        wall = F.convert_timezone(None, F.lit(zone), _col(ts).cast("timestamp_ntz"))
        weekend = F.dayofweek(wall).isin(1, 7)
        minute_of_day = F.hour(wall) * 60 + F.minute(wall)
    else:
        local = F.unix_seconds(_col(ts)) + F.lit(int(round(offset_hours * 3600)))
        # 1970-01-01 was a Thursday: (days + 3) mod 7 gives 0 for Monday.
        weekend = F.pmod(F.floor(local / 86400) + 3, F.lit(7)) >= 5
        minute_of_day = F.floor(F.pmod(local, F.lit(86400)) / 60)
    return (
        F.when(weekend, "WEEKEND")
        .when((minute_of_day >= 240) & (minute_of_day < 570), "PRE_MARKET")
        .when((minute_of_day >= 570) & (minute_of_day < 960), "OPEN")
        .when((minute_of_day >= 960) & (minute_of_day < 1200), "POST_MARKET")
        .otherwise("OVERNIGHT")
    )
