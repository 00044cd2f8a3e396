"""Lag, rolling-mean and horizon-label features of each city's index series.

All features count rows, not hours, so a gap in a series is skipped over
(``time_basis_features`` measures clock hours instead). One definition serves
training and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.calendar import epoch_micros, with_calendar
from hazecast.operators.sequence import POS, blocked_window, with_positions

LAGS = (1, 6, 24)
ROLLING = (6, 24)
HORIZONS = (24, 48, 72)
SCORING_HISTORY = 72

# Feature order of the models: numeric store columns, calendar parts, lags, rolling means.
FEATURES = [
    "pm25", "pm10", "co", "no2", "so2", "o3",
    "temperature", "humidity", "pressure", "wind_speed", "wind_deg",
    "hour", "day_of_week", "month",
    "aqi_lag_1h", "aqi_lag_6h", "aqi_lag_24h", "aqi_roll_6h", "aqi_roll_24h",
]
LABELS = [f"aqi_lead_{h}h" for h in HORIZONS]
NEVER_FEATURES = {"city", "timestamp", "aqi", "ingest_seq", "date", *LABELS}


def lag_name(k: int) -> str:
    return f"aqi_lag_{k}h"


def roll_name(k: int) -> str:
    return f"aqi_roll_{k}h"


def lead_name(h: int) -> str:
    return f"aqi_lead_{h}h"


def sequence_features(
    df: DataFrame,
    lags=LAGS,
    windows=ROLLING,
    horizons=(),
    keys=("city",),
    time: str = "timestamp",
    value: str = "aqi",
    block_rows: int = 4096,
) -> DataFrame:
    """Add lags, rolling means and leads of ``value``, counted in rows per series.

    ``aqi_lag_{k}h`` is the value k rows earlier, ``aqi_roll_{k}h`` the mean of
    non-NULL values over the row and the k - 1 before it, ``aqi_lead_{h}h`` the
    value h rows later. Input rows must be unique per (keys, time).
    """
    keys = list(keys)
    behind = max([*lags, *[k - 1 for k in windows], 0])
    ahead = max([*horizons, 0])

    def compute(w: Window):
        cols = {}
        for k in lags:
            cols[lag_name(k)] = F.lag(value, k).over(w)
        for k in windows:
            cols[roll_name(k)] = F.avg(value).over(w.rowsBetween(1 - k, 0))
        for h in horizons:
            cols[lead_name(h)] = F.lead(value, h).over(w)
        return cols

    positioned = with_positions(df, keys, time)
    return blocked_window(positioned, keys, behind, ahead, compute, block_rows).drop(POS)


def feature_table(df: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Store columns with recomputed calendar parts, three lags and two rolling means."""
    return sequence_features(with_calendar(df), block_rows=block_rows)


def labelled_table(df: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Feature rows with all three horizon labels present, ready for training."""
    full = sequence_features(with_calendar(df), horizons=HORIZONS, block_rows=block_rows)
    cond = None
    for name in LABELS:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return full.filter(cond)


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than keys, labels, the current index and the landing sequence, in table order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in NEVER_FEATURES]


def time_basis_features(df: DataFrame, lags=LAGS, windows=ROLLING, keys=("city",), time: str = "timestamp", value: str = "aqi", block_hours: int = 24 * 28) -> DataFrame:
    """Lags and rolling means measured in clock hours, so gaps are respected.

    ``aqi_lag_{k}h`` is the value at exactly ``time - k hours`` (NULL if that
    hour is absent); ``aqi_roll_{k}h`` the mean of non-NULL values with time in
    ``(time - k hours, time]``. The series is cut into blocks of
    ``block_hours`` with a halo of the longest reach, as for row windows.
    """
    keys = list(keys)
    hour_us = 3_600_000_000
    reach = max([*lags, *windows]) * hour_us
    block_us = block_hours * hour_us
    if block_us < reach:
        raise ValueError("block_hours must cover the longest lag or window")
    t = epoch_micros(time)
    block = F.floor(t / F.lit(block_us)).cast("long")
    offset = t - block * F.lit(block_us)
    copies = F.array(
        F.struct(block.alias("b"), F.lit(True).alias("h")),
        F.when(offset >= F.lit(block_us - reach), F.struct((block + 1).alias("b"), F.lit(False).alias("h"))),
    )
    spread = (
        df.withColumn("_t", t)
        .withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
        .withColumns({"_b": F.col("_copy.b"), "_home": F.col("_copy.h")})
        .drop("_copy")
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_t")
    cols = {}
    for k in lags:
        cols[lag_name(k)] = F.first(value).over(w.rangeBetween(-k * hour_us, -k * hour_us))
    for k in windows:
        cols[roll_name(k)] = F.avg(value).over(w.rangeBetween(-(k * hour_us) + 1, 0))
    return spread.withColumns(cols).filter(F.col("_home")).drop("_t", "_b", "_home")


def tail_rows(df: DataFrame, n: int, keys=("city",), time: str = "timestamp") -> DataFrame:
    """Each series' ``n`` latest rows, with ``_rank`` 1 for the newest.

    The ``row_number() <= n`` filter plans as a window group limit, so every
    task keeps at most ``n`` rows per series before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)


def serving_features(history: DataFrame, current: DataFrame, n: int = SCORING_HISTORY, dedupe: bool = False) -> DataFrame:
    """Feature row of each city's current reading against its last ``n`` stored rows.

    The current reading is appended after the history even when a stored row
    has the same time, so a stored copy of the reading can be its own lag;
    ``dedupe=True`` uses only history strictly earlier than the reading. A
    city without history still gets a row, with NULL lags. Each city's window
    holds at most ``n + 1`` rows.
    """
    if dedupe:
        cut = current.select("city", F.col("timestamp").alias("_now"))
        history = history.join(cut, "city").filter(F.col("timestamp") < F.col("_now")).drop("_now")
    tail = tail_rows(history, n).drop("_rank").withColumn("_current", F.lit(0))
    rows = tail.unionByName(current.withColumn("_current", F.lit(1)), allowMissingColumns=True)
    rows = with_calendar(rows)
    w = Window.partitionBy("city").orderBy("_current", "timestamp")
    cols = {lag_name(k): F.lag("aqi", k).over(w) for k in LAGS}
    cols.update({roll_name(k): F.avg("aqi").over(w.rowsBetween(1 - k, 0)) for k in ROLLING})
    return rows.withColumns(cols).filter(F.col("_current") == 1).drop("_current")


def align_features(df: DataFrame, features=FEATURES, fill: float = 0.0, medians: dict | None = None) -> DataFrame:
    """Scoring rows as ``features``: an array in training order, absent or NULL values filled.

    By default a gap becomes 0, as the scoring path always did; pass the
    training ``medians`` to fill with those instead.
    """
    present = set(df.columns)
    values = []
    for name in features:
        default = F.lit(float(medians.get(name, fill)) if medians else float(fill))
        values.append(F.coalesce(F.col(name).cast("double"), default) if name in present else default)
    return df.withColumn("features", F.array(*values))
