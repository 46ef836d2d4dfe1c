"""Member attributes: sex labels, ages and birth-date forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_DATE = r"^\d{1,2}\.\d{1,2}\.\d{4}\z"
DAY_MONTH = r"^\d{1,2}\.\d{1,2}\z"


def sex_label(sex: Column) -> Column:
    """1 -> 'Female', 2 -> 'Male', another code -> that code as text, NULL -> NULL."""
    return (F.when(sex == 1, F.lit("Female"))
            .when(sex == 2, F.lit("Male"))
            .otherwise(sex.cast("string")))


def birth_date(bdate: Column) -> Column:
    """The date named by a ``D.M.YYYY`` string, NULL for any other form or an impossible date."""
    return F.when(bdate.rlike(FULL_DATE), F.try_to_date(bdate, "d.M.yyyy"))


def age_years(bdate: Column, as_of: dt.date | str) -> Column:
    """Completed years from the birth date to ``as_of``.

    ``months_between`` counts a 29 February birthday as a full year on
    28 February of a common year. Unknown or impossible dates give NULL,
    while a real age of 0 stays 0.
    """
    born = birth_date(bdate)
    months = F.months_between(F.lit(str(as_of)).cast("date"), born)
    return (months / 12).cast("int")


def bdate_form(bdate: Column) -> Column:
    """Classify a birth date: missing, day_month, full_valid, full_invalid or other."""
    return (F.when(bdate.isNull(), "missing")
            .when(bdate.rlike(DAY_MONTH), "day_month")
            .when(bdate.rlike(FULL_DATE) & birth_date(bdate).isNotNull(), "full_valid")
            .when(bdate.rlike(FULL_DATE), "full_invalid")
            .otherwise("other"))
