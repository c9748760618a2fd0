"""The shared cleaning of any dataset, and landed files cleaned and exported end to end."""

import csv
import glob

from reference_rules import by_column, parse_date, state

from gridstar.functions.text import clean_person_name, normalize_city
from gridstar.plans.conform import conform_table, date_columns

NULLS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN")


def dmy(v):
    d = parse_date(v)
    return None if d is None else d.strftime("%d/%m/%Y")


def test_date_columns_by_name_and_type(spark):
    df = spark.createDataFrame([], "data_adesao string, Update_DATE string, metadata string, validade string, "
                                   "data_n int, dia date")
    assert date_columns(df) == ["data_adesao", "Update_DATE", "metadata"]
    assert date_columns(df, ("dia", "validade", "absent")) == ["validade", "dia"]


# Made-up customer rows for the test: repeats that differ only in line number,
# near-repeats that differ in case, nulls, odd whitespace and impossible dates.
CUSTOMERS = [
    ("f1", 2, "Dr. José da Silva", " são paulo ", "sp", "2024-01-05"),
    ("f1", 3, "Dr. José da Silva", " são paulo ", "sp", "2024-01-05"),
    ("f1", 4, "DR. JOSÉ DA SILVA", " são paulo ", "sp", "2024-01-05"),
    ("f2", 2, "Dr. José da Silva", " são paulo ", "sp", "2024-01-05"),
    ("f1", 5, None, None, None, None),
    ("f1", 6, None, None, None, None),
    ("f1", 7, "ana maria", "Ribeirão\tPreto", " mg ", "31/02/2023"),
    ("f1", 8, "profª Lúcia", "", "", "5-3-2021 10:00"),
]


def test_conform_table_matches_plain_rules(spark):
    df = spark.createDataFrame(CUSTOMERS, "arquivo string, linha long, nome_cliente string, cidade string, "
                                          "estado string, data_adesao string")
    got = sorted(tuple(r) for r in conform_table(df, role="clientes", keep=("linha",)).collect())
    first = {}
    for row in CUSTOMERS:
        key = (row[0],) + row[2:]
        first[key] = min(first.get(key, row[1]), row[1])
    person_name = by_column(spark, clean_person_name, [r[2] for r in CUSTOMERS])
    city = by_column(spark, normalize_city, [r[3] for r in CUSTOMERS])
    want = sorted((k[0], line, person_name(k[1]), city(k[2]), state(k[3]), dmy(k[4])) for k, line in first.items())
    assert got == want
    assert len(got) == 6
    other = conform_table(df.drop("linha"))
    assert {r.nome_cliente for r in other.collect()} == {r[2] for r in CUSTOMERS}


# Made-up landed files for the test, with a repeated line, accents, Latin-1
# text, an unknown place and a file of no known role carrying a date column.
FILES = {
    "in/b/clientes.csv": [
        b"id_cliente,Nome Cliente,cidade,estado,data_adesao",
        b"1,Sr. Paulo,s\xc3\xa3o paulo,sp,05/01/2024",
        b"1,Sr. Paulo,s\xc3\xa3o paulo,sp,05/01/2024",
        b"2,ana,Campinas,SP,2023-13-01",
        b"3,,Nowhere,ZZ,NA",
    ],
    "in/b/perdas_energia.csv": [b"id_perda;estado;data_perda", b"1; sp ;2024-02-01", b"2;RJ;"],
    "in/b/extra.csv": [b"a,Date", b"x,1/2/2020", b"x,1/2/2020", b"y,bad"],
}
DIM = [("SAO PAULO", "SP", 1, 1, 101), ("CAMPINAS", "SP", 2, 1, 201), ("RIO DE JANEIRO", "RJ", 3, 2, 302)]


def read_export(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.extend(csv.DictReader(fh))
    return rows
