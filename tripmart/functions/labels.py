"""Locale-independent display labels for reports and logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reports are in Portuguese: month abbreviations, and the four six-hour periods of the day.
MONTH_LABELS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
DAY_PERIOD_LABELS = ("Madrugada", "Manhã", "Tarde", "Noite")


def month_label(month: Column) -> Column:
    return F.get(F.lit(list(MONTH_LABELS)), month - 1)


def day_period(hour: Column) -> Column:
    return F.get(F.lit(list(DAY_PERIOD_LABELS)), F.floor(hour / 6).cast("int"))


def hour_label(hour: Column) -> Column:
    return F.format_string("%02dh", hour)


def amount_label(amount: Column) -> Column:
    return F.format_string("$%.2f", amount)


def mean_label(mean: Column) -> Column:
    return F.format_string("%.2f", mean)


def count_label(count: Column) -> Column:
    return F.format_number(count, 0)
