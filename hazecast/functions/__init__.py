"""Column expressions shared by the operators."""

from hazecast.functions.calendar import hour_of_day, month_of_year, reading_date, weekday, with_calendar
from hazecast.functions.index import alert_level, category, color, pm25_index, severity

__all__ = [
    "alert_level",
    "category",
    "color",
    "hour_of_day",
    "month_of_year",
    "pm25_index",
    "reading_date",
    "severity",
    "weekday",
    "with_calendar",
]
