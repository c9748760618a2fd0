"""Lenient date parsing and date rendering as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstar.functions.text import col_of, trim_unicode

# A time part after the date, separated by a space or 'T'; it is ignored.
_TIME = r"^\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?$"

# Accepted date layouts, tried in order, with the digit shapes each allows:
# year-month-day, then day/month/year, then day-month-year; one- or
# two-digit day and month, four-digit year.
_DM = ("9", "99")
DATE_LAYOUTS = (
    ("yyyy-M-d", tuple(f"9999-{m}-{d}" for m in _DM for d in _DM)),
    ("d/M/yyyy", tuple(f"{d}/{m}/9999" for d in _DM for m in _DM)),
    ("d-M-yyyy", tuple(f"{d}-{m}-9999" for d in _DM for m in _DM)),
)

# Portuguese month names, January first, and their three-letter forms.
MONTH_NAMES_PT = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)
MONTH_ABBREV_PT = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Portuguese weekday names, Monday first, and their three-letter forms.
WEEKDAY_NAMES_PT = (
    "Segunda-Feira", "Terça-Feira", "Quarta-Feira", "Quinta-Feira", "Sexta-Feira", "Sábado", "Domingo",
)
WEEKDAY_ABBREV_PT = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom")


def parse_date_text(c: Column | str) -> Column:
    """Parse a date text leniently; anything unreadable or impossible is null.

    The text is trimmed, then read as yyyy-M-d, else d/M/yyyy, else d-M-yyyy,
    each optionally followed by a space or 'T' and a time that is ignored.
    The layout is picked by the text's digit shape (digits mapped to 9 with
    ``translate``, no regular expression), then parsed strictly, so impossible
    dates give null.  A date column passes through unchanged and a timestamp
    is cut to its date.
    """
    text = trim_unicode(col_of(c).cast("string"))
    day = F.substring_index(F.substring_index(text, " ", 1), "T", 1)
    rest = F.substring(text, F.length(day) + 2, 1 << 30)
    time_ok = (F.length(text) == F.length(day)) | rest.rlike(_TIME)
    shape = F.translate(day, "0123456789", "9999999999")
    parsed = F.lit(None).cast("date")
    for fmt, shapes in reversed(DATE_LAYOUTS):
        parsed = F.when(shape.isin(*shapes), F.try_to_date(day, fmt)).otherwise(parsed)
    return F.when(time_ok, parsed)


def format_dmy(c: Column | str) -> Column:
    """Render a date as dd/MM/yyyy; null stays null."""
    return F.date_format(col_of(c), "dd/MM/yyyy")


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / 86_400).cast("int"))


def year_month(c: Column | str) -> Column:
    """Period label yyyy-MM of a date."""
    return F.date_format(col_of(c), "yyyy-MM")


def semester(c: Column | str) -> Column:
    """1 for January to June, otherwise 2."""
    return F.when(F.month(col_of(c)) <= 6, F.lit(1)).otherwise(F.lit(2))


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7."""
    return F.weekday(col_of(c)) + 1


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday."""
    return iso_weekday(c).isin(6, 7)


def _pick(names: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def month_name_pt(c: Column | str) -> Column:
    return _pick(MONTH_NAMES_PT, F.month(col_of(c)))


def month_abbrev_pt(c: Column | str) -> Column:
    return _pick(MONTH_ABBREV_PT, F.month(col_of(c)))


def weekday_name_pt(c: Column | str) -> Column:
    return _pick(WEEKDAY_NAMES_PT, iso_weekday(c))


def weekday_abbrev_pt(c: Column | str) -> Column:
    return _pick(WEEKDAY_ABBREV_PT, iso_weekday(c))


def months_between_labels(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one yyyy-MM label to another."""
    def index(label: Column) -> Column:
        return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")

    return index(later) - index(earlier)
