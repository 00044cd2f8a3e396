"""The PM2.5 air-quality index and its health bands, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA PM2.5 breakpoints: (concentration low, concentration high, index low, index high).
PM25_BREAKPOINTS = [
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
]

# Index value assigned when no band holds the concentration.
INDEX_CAP = 500.0

# Health categories by inclusive upper index bound; the last applies above 300.
CATEGORY_BOUNDS = [50, 100, 150, 200, 300]
CATEGORIES = ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous"]
SHORT_CATEGORIES = ["Good", "Moderate", "USG", "Unhealthy", "Very Unhealthy", "Hazardous"]
COLORS = ["green", "yellow", "orange", "red", "purple", "maroon"]

# Alert thresholds: a hazard alert above 150, a warning above 100.
HAZARD_ABOVE = 150
WARNING_ABOVE = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _band_index(x: Column) -> Column:
    expr = None
    for c_lo, c_hi, a_lo, a_hi in PM25_BREAKPOINTS:
        value = (F.lit(float(a_hi - a_lo)) / F.lit(c_hi - c_lo)) * (x - F.lit(c_lo)) + F.lit(float(a_lo))
        cond = (x >= F.lit(c_lo)) & (x <= F.lit(c_hi))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(INDEX_CAP))


def pm25_index(pm25, gaps: str = "cap") -> Column:
    """Index from a PM2.5 concentration by linear interpolation inside its band.

    ``gaps="cap"``: a value in no closed band (between two bands such as 12.05,
    negative, or above 500.4) scores the cap of 500. ``gaps="truncate"``: the
    value is first cut toward zero to one decimal, which closes the gaps between
    bands, and what is then still negative gives NULL. NULL stays NULL either way.
    """
    x = _col(pm25).cast("double")
    if gaps == "cap":
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(_band_index(x))
    if gaps == "truncate":
        # Decimal arithmetic, so that 12.05 truncates to 12.0 and 12.1 stays 12.1.
        tenths = F.floor(F.abs(x).try_cast("decimal(38,9)") * F.lit(10))
        cut = (tenths.cast("decimal(38,1)") / F.lit(10)).cast("double")
        negative = (x <= -1) | ((x < 0) & (tenths > 0))
        return (
            F.when(x.isNull() | negative, F.lit(None).cast("double"))
            # Beyond every band, where the decimal type may not reach.
            .when(x > 1000, F.lit(INDEX_CAP))
            .otherwise(_band_index(cut))
        )
    raise ValueError(f"unknown gaps mode: {gaps}")


def _banded(aqi, labels, missing: str) -> Column:
    x = _col(aqi)
    expr = None
    for bound, label in zip(CATEGORY_BOUNDS, labels):
        expr = F.when(x <= bound, label) if expr is None else expr.when(x <= bound, label)
    expr = expr.otherwise(labels[-1])
    if missing == "null":
        return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr)
    return expr


def category(aqi, short: bool = False, missing: str = "hazardous") -> Column:
    """Health category by inclusive upper bound.

    A NULL index fails every comparison and lands in the last band, Hazardous,
    unless ``missing="null"`` leaves it unclassified.
    """
    return _banded(aqi, SHORT_CATEGORIES if short else CATEGORIES, missing)


def color(aqi, missing: str = "hazardous") -> Column:
    """Display colour of the index's category band."""
    return _banded(aqi, COLORS, missing)


def severity(aqi) -> Column:
    """Band number 1 (Good) to 6 (Hazardous); NULL counts as 6."""
    x = _col(aqi)
    expr = None
    for i, bound in enumerate(CATEGORY_BOUNDS, start=1):
        expr = F.when(x <= bound, F.lit(i)) if expr is None else expr.when(x <= bound, F.lit(i))
    return expr.otherwise(F.lit(len(CATEGORY_BOUNDS) + 1))


def alert_level(aqi) -> Column:
    """'hazard' above 150, 'warning' above 100, else 'none' (NULL included)."""
    x = _col(aqi)
    return F.when(x > HAZARD_ABOVE, "hazard").when(x > WARNING_ABOVE, "warning").otherwise("none")
