"""Location dimension: build, extend in arrival order, laws, and gap-free numbering."""

import datetime as dt

from pyspark.sql import functions as F

from gridstar.operators.dimension import DIM_COLUMNS, build_location_dim, extend_location_dim, place_rows
from gridstar.operators.numbering import number_rows
from gridstar.plans.conform import customer_arrivals, extended_dimension_sized, incident_arrivals


def customers(spark):
    # Made-up customer rows for the test.
    rows = [(1, "São Paulo", "sp"), (2, "Açu", "ba"), (3, "SAO PAULO", "mg"), (4, None, None), (5, "X", " ")]
    return spark.createDataFrame(rows, "id_cliente long, cidade string, estado string")


def incidents(spark, rows):
    return spark.createDataFrame(rows, "id_ocorrencia long, cidade string, estado string, recebido_em timestamp")


# Made-up incident rows for the test, in arrival batches.
T0 = dt.datetime(2024, 1, 1)
BATCH1 = [(10, "Zé Doca", "BA", T0), (11, "Açu", "SP", T0 + dt.timedelta(hours=1)), (12, "são paulo", "SP", T0)]
BATCH2 = [(20, "Niterói", "RJ", T0 + dt.timedelta(days=40))]


def as_dict(df):
    return {(r.cidade, r.estado): (r.id_cidade, r.id_estado, r.id_cidade_estado) for r in df.collect()}


def test_build_from_customers(spark):
    dim = as_dict(build_location_dim(place_rows(customers(spark))))
    assert dim == {("SAO PAULO", "SP"): (2, 3, 203), ("ACU", "BA"): (1, 1, 101), ("SAO PAULO", "MG"): (2, 2, 202)}


def test_extend_in_arrival_order_and_laws(spark):
    base = build_location_dim(place_rows(customers(spark)))
    once, added = extend_location_dim(base, incident_arrivals(incidents(spark, BATCH1)))
    assert added == 2
    got = as_dict(once)
    assert got[("ZE DOCA", "BA")] == (3, 1, 301)
    assert got[("ACU", "SP")] == (4, 3, 403)
    assert got[("SAO PAULO", "SP")] == (2, 3, 203)
    twice, again = extend_location_dim(once, incident_arrivals(incidents(spark, BATCH1)))
    assert again == 0 and as_dict(twice) == got
    final, _ = extend_location_dim(once, incident_arrivals(incidents(spark, BATCH2)))
    assert as_dict(final)[("NITEROI", "RJ")] == (5, 4, 504)
    stored = as_dict(base)
    assert all(as_dict(final)[k] == v for k, v in stored.items())
    together, _ = extend_location_dim(base, incident_arrivals(incidents(spark, BATCH1 + BATCH2)))
    assert as_dict(together) == as_dict(final)


def test_customers_before_incidents_in_one_merge(spark):
    empty = spark.createDataFrame([], "cidade string, estado string, id_cidade long, id_estado long, id_cidade_estado long")
    arrivals = customer_arrivals(customers(spark)).unionByName(incident_arrivals(incidents(spark, BATCH1)))
    arrivals = arrivals.groupBy("cidade", "estado").agg(F.min("ordem").alias("ordem"))
    merged, added = extend_location_dim(empty, arrivals)
    got = as_dict(merged)
    assert added == 5
    assert got[("SAO PAULO", "SP")][0] == 1 and got[("ACU", "BA")][0] == 2 and got[("SAO PAULO", "MG")][0] == 3
    assert got[("ZE DOCA", "BA")][0] == 4 and got[("ACU", "SP")][0] == 5
    assert sorted({v[1] for v in got.values()}) == [1, 2, 3]


def test_number_rows_range_path_is_gap_free(spark):
    df = spark.range(0, 5000).select(F.pmod(F.col("id") * 7919, F.lit(5003)).alias("k"))
    small, n1 = number_rows(df, ["k"], start=10)
    big, n2 = number_rows(df, ["k"], start=10, rows_per_range=700)
    a = {r.k: r.n for r in small.collect()}
    b = {r.k: r.n for r in big.collect()}
    assert n1 == n2 == 5000 and a == b
    assert sorted(a.values()) == list(range(10, 5010))
    ordered = [a[k] for k in sorted(a)]
    assert ordered == sorted(ordered)


def test_dimension_does_not_depend_on_partitioning(spark):
    places = place_rows(customers(spark))
    a = as_dict(build_location_dim(places))
    b = as_dict(build_location_dim(places.repartition(7).unionByName(places)))
    assert a == b and set(DIM_COLUMNS) <= set(build_location_dim(places).columns)


def test_one_pass_batches_equal_sequential_batches(spark):
    """Keys from one ordered merge equal extending batch after batch."""
    empty = spark.createDataFrame([], "cidade string, estado string, id_cidade long, id_estado long, id_cidade_estado long")
    months = [
        [(30, "Recife", "PE", dt.datetime(2024, 1, 3)), (31, "Açu", "RN", dt.datetime(2024, 1, 2))],
        [(32, "Olinda", "PE", dt.datetime(2024, 2, 9)), (33, "Açu", "BA", dt.datetime(2024, 2, 1))],
        [(34, "Natal", "RN", dt.datetime(2024, 3, 1)), (35, "Recife", "PE", dt.datetime(2024, 3, 2))],
    ]
    step, _ = extend_location_dim(empty, customer_arrivals(customers(spark)))
    for i, rows in enumerate(months):
        step, _ = extend_location_dim(step, incident_arrivals(incidents(spark, rows), 2 + i))
    parts = [customer_arrivals(customers(spark))] + [
        incident_arrivals(incidents(spark, rows), 2 + i) for i, rows in enumerate(months)]
    arrivals = parts[0]
    for p in parts[1:]:
        arrivals = arrivals.unionByName(p)
    arrivals = arrivals.groupBy("cidade", "estado").agg(F.min("ordem").alias("ordem"))
    together, _ = extend_location_dim(empty, arrivals, batch_col="lote")
    assert as_dict(together) == as_dict(step)
    lotes = {(r.cidade, r.estado): r.lote for r in together.collect()}
    assert lotes[("ACU", "BA")] == 1 and lotes[("RECIFE", "PE")] == 2
    assert lotes[("OLINDA", "PE")] == 3 and lotes[("NATAL", "RN")] == 4


def test_sized_extension_counts_what_it_stored(spark, tmp_path):
    base = build_location_dim(place_rows(customers(spark)))
    root = f"{tmp_path}/dim"
    dim, rows = extended_dimension_sized(base, incident_arrivals(incidents(spark, BATCH1)), root)
    assert rows == dim.count() == 5
    assert as_dict(dim) == as_dict(extend_location_dim(base, incident_arrivals(incidents(spark, BATCH1)))[0])
    same, none = extended_dimension_sized(dim, incident_arrivals(incidents(spark, BATCH1)), root)
    assert none is None and same.count() == 5
