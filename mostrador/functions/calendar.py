"""Calendar attributes of a date column, with the warehouse's Spanish labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the warehouse shows them.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Spanish weekday names, Monday to Sunday.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def semester(d: Column) -> Column:
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def month_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d))


def weekday_name(d: Column) -> Column:
    # F.weekday is 0 for Monday ... 6 for Sunday.
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def iso_week(d: Column) -> Column:
    """ISO 8601 week number; it may belong to the next or previous year."""
    return F.weekofyear(d)


def calendar_columns(d: Column) -> dict[str, Column]:
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "semester": semester(d),
        "month_name": month_name(d),
        "weekday_name": weekday_name(d),
        "is_weekend": is_weekend(d),
        "iso_week": iso_week(d),
    }
