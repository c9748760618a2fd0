"""Name, place, header and date cleaning on hand-made rows, odd ones included."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridstar.functions.dates import format_dmy, parse_date_text, utc_date
from gridstar.functions.keys import legacy_composite_text, zero_pad_key
from gridstar.functions.text import clean_person_name, normalize_city, normalize_kind, normalize_state

# Made-up names for the test.
NAME_CASES = [
    ("Sr. João da Silva", "Joao Da Silva"),
    ("Profª Inês", "Ines"),
    ("Dr.Caio", "Caio"),
    ("Drª Bia", "Dr Bia"),
    ("Ana Dr Lima", "Ana  Lima"),
    ("Ana-Clara D'Ávila", "Anaclara Davila"),
    ("Draço 2nd", "Draco 2Nd"),
    ("Srta. Dra. Bruna Prado", "Bruna Prado"),
    ("Prof. Dr. José-Luís Sá", "Joseluis Sa"),
    ("SRTA ANA", "Ana"),
    ("Adriano Srdan", "Adriano Srdan"),
    (None, ""),
    ("  SRA. maria  ", "Maria"),
    ("Dra.Sr. Zé", "Ze"),
    ("\tProf Ítalo ", "Italo"),
]


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_person_name_cases(spark):
    got = one_column(spark, [c for c, _ in NAME_CASES], clean_person_name)
    assert got == [e for _, e in NAME_CASES]


NAME_ALPHABET = list("abcdeiorsuzAÁÂÃÇÉÍÓÕÚçãéíóú ._-'ª2\t") + ["sr", "dra", "prof", "profª", "srta", "Sr.", "Dr."]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(NAME_ALPHABET), max_size=8).map("".join), min_size=1, max_size=20))
def test_clean_names_hold_letters_digits_and_blanks_in_title_case(spark, names):
    for name in one_column(spark, names, clean_person_name):
        assert re.fullmatch(r"[A-Za-z0-9\s]*", name) and name == name.strip() and name == name.title()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_cleaning_a_clean_city_changes_nothing(spark, cities):
    once = one_column(spark, cities, normalize_city)
    assert one_column(spark, once, normalize_city) == once


def test_accents_go_in_every_script(spark):
    assert one_column(spark, ["Ǻlesund", "ガギグ", "Ørsted", "й ё Ἀθῆναι", "ক়"], normalize_city) == [
        "ALESUND", "カキク", "ØRSTED", "И Е ΑΘΗΝΑΙ", "ক"]


def test_late_dates_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.range(1).select(utc_date(F.timestamp_seconds(F.lit(1_704_070_800)))).first()
        assert str(row[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_places_and_kinds(spark):
    assert one_column(spark, [" Olho-d'Água ", None, "\tSão  Paulo "], normalize_city) == [
        "OLHO-D'AGUA", "", "SAO  PAULO"]
    assert one_column(spark, [" sp", "", "  ", None, "s.p."], normalize_state) == ["SP", None, None, None, "S.P."]
    assert one_column(spark, ["Poder Público ", "poder publico", None], normalize_kind) == [
        "poder publico", "poder publico", None]


DATE_CASES = [
    ("2024-03-05", "05/03/2024"), ("05/03/2024", "05/03/2024"), ("2024-02-31", None), ("sem data", None),
    ("2024-3-5", "05/03/2024"), ("5-3-2024", "05/03/2024"), ("2024-03-05 13:50:00", "05/03/2024"),
    ("2024-03-05T02:30:17", "05/03/2024"), ("01/01/2020 10:00", "01/01/2020"), ("2023-13-01", None),
    ("00/00/0000", None), ("", None), ("  2024-03-05  ", "05/03/2024"), (None, None), ("2024-03-05 junk", None),
]


def test_parse_dates(spark):
    got = one_column(spark, [c for c, _ in DATE_CASES], lambda c: format_dmy(parse_date_text(c)))
    assert got == [e for _, e in DATE_CASES]


def test_zero_padded_keys(spark):
    df = spark.createDataFrame([(7, 1), (1000, 27), (None, 3)], "c long, s long")
    got = df.select(zero_pad_key("c", 3), legacy_composite_text("c", "s")).collect()
    assert [tuple(r) for r in got] == [("007", "00701"), ("1000", "100027"), (None, None)]
