"""Landed CSV lines: encodings, delimiters, quoting, headers and ingest counts."""

import pytest
from gridstar.sources.csv_folder import read_landed_lines, relative_paths

# Made-up landed files for the test: UTF-8 with a byte-order mark and CRLF,
# Latin-1 with semicolons, and an unrelated file with tabs.
FILES = {
    "in/a/clientes.csv": [
        b"\xef\xbb\xbfID_CLIENTE,Nome Cliente, Data  Ades\xc3\xa3o \r",
        b"1,\"Silva, Ana\",2024-01-05\r",
        b"2,\"Diz \"\"oi\"\"\",NA\r",
        b"2,\"Diz \"\"oi\"\"\",NA\r",
        b"\r",
        b"3,sem virgula\r",
    ],
    "in/a/Perdas_Energia.csv": [
        b"id_perda;estado;valor",
        b"1;S\xe3o Paulo;10",
        b"2;;NULL",
        b"",
    ],
    "in/a/extra.CSV": [b"a\tb\tc", b"1\t2\t3", b"x\ty"],
    "in/a/nota.txt": [b"not a csv"],
}


@pytest.fixture()
def lines(spark):
    rows = [(path, i + 1, bytearray(content)) for path, body in FILES.items() for i, content in enumerate(body)]
    return spark.createDataFrame(rows, "arquivo string, linha long, conteudo binary")


def by_file(df, *cols):
    return {r.arquivo: tuple(r[c] for c in cols) for r in df.collect()}


def test_real_folder_round_trip(spark, tmp_path):
    root = tmp_path / "entrada"
    for path, body in FILES.items():
        f = root / path
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(b"\n".join(body))
    got = relative_paths(read_landed_lines(spark, str(root)), str(root))
    lines = {(r.arquivo, r.linha): bytes(r.conteudo) for r in got.collect()}
    want = {(p, i + 1): bytes(c) for p, body in FILES.items() for i, c in enumerate(body) if not (i == len(body) - 1 and c == b"")}
    # The line reader drops a leading UTF-8 byte-order mark; everything else is byte-exact.
    want[("in/a/clientes.csv", 1)] = want[("in/a/clientes.csv", 1)][3:]
    assert lines == want


def test_line_numbers_exact_across_splits(spark, tmp_path):
    body = [f"{i},{'x' * (i % 50)}".encode() for i in range(20000)]
    (tmp_path / "big.csv").write_bytes(b"\n".join(body) + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_landed_lines(spark, str(tmp_path)).select("linha", "conteudo").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.linha, bytes(r.conteudo)) for r in got) == [(i + 1, b) for i, b in enumerate(body)]
