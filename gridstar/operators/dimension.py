"""The location dimension: build from scratch, extend incrementally, look up.

A place is a normalised (cidade, estado) pair.  City keys are first given per
city name in sorted order; later additions get one new city key per new place,
numbered after the stored maximum in order of first appearance.  Stored keys
never change.  The composite key is ``id_cidade * 100 + id_estado``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.functions.keys import composite_key
from gridstar.functions.text import normalize_city, normalize_state
from gridstar.operators.numbering import number_rows
from gridstar.operators.sizing import broadcast_if_small
from gridstar.session import materialize

DIM_COLUMNS = ("cidade", "estado", "id_cidade", "id_estado", "id_cidade_estado")
PLACE = ("cidade", "estado")


def normalize_places(df: DataFrame, city: str = "cidade", state: str = "estado") -> DataFrame:
    """Replace the city and state columns by their normalised forms."""
    return df.withColumns({city: normalize_city(city), state: normalize_state(state)})


def place_rows(df: DataFrame) -> DataFrame:
    """Normalised places of a table; rows with a null or empty state are left out."""
    return normalize_places(df).where(F.col("estado").isNotNull())


def build_location_dim(places: DataFrame) -> DataFrame:
    """Dimension from scratch: city keys by sorted name, state keys by sorted code.

    ``places`` holds normalised ``cidade`` and non-null ``estado``.  A name in
    several states shares one city key.  Keys are gap-free from 1.
    """
    pairs = places.select(*PLACE).distinct()
    cities, n_cities = number_rows(pairs.select("cidade").distinct(), ["cidade"], name="id_cidade")
    states, n_states = number_rows(pairs.select("estado").distinct(), ["estado"], name="id_estado")
    dim = (
        pairs.join(broadcast_if_small(cities, rows=n_cities), "cidade")
        .join(broadcast_if_small(states, rows=n_states), "estado")
    )
    return dim.select(
        "cidade", "estado", "id_cidade", "id_estado",
        composite_key("id_cidade", "id_estado").alias("id_cidade_estado"),
    )


def first_appearance(rows: DataFrame, order: Column) -> DataFrame:
    """One row per place with the smallest ``order`` value among its rows."""
    return rows.groupBy(*PLACE).agg(F.min(order).alias("ordem"))


def extend_location_dim(stored: DataFrame, arrivals: DataFrame, batch_col: str | None = None) -> tuple[DataFrame, int]:
    """Insert-only merge of unseen places into a stored dimension.

    ``arrivals`` has one row per place (normalised, non-null state) with an
    orderable ``ordem`` giving its first appearance.  Places not stored get new
    keys in (ordem, cidade, estado) order: a new state takes the next state key
    at its first place, and every new place takes the next city key even when
    its name is already stored.  Returns the merged dimension and the number
    of added places.  With ``batch_col`` the added rows carry ``ordem.<batch_col>``
    and stored rows 0 in a ``lote`` column.

    The unseen places are materialised once; numbering, state keys and the
    size checks of the final joins all read that one result, the new states
    being bounded in number by the new places.
    """
    stats = stored.agg(F.count(F.lit(1)).alias("n"), F.max("id_cidade").alias("c"), F.max("id_estado").alias("e")).first()
    stored_rows = stats["n"]
    city_start = 1 if stats["c"] is None else int(stats["c"]) + 1
    state_start = 1 if stats["e"] is None else int(stats["e"]) + 1

    stored_keys = normalize_places(stored.select(*DIM_COLUMNS))
    known = stored_keys.select(*PLACE).distinct()
    unseen = materialize(arrivals.join(broadcast_if_small(known, rows=stored_rows), list(PLACE), "left_anti"))
    added = unseen.count()

    known_states = stored_keys.groupBy("estado").agg(F.min("id_estado").alias("id_estado"))
    state_first = unseen.groupBy("estado").agg(F.min(F.struct("ordem", "cidade")).alias("_first"))
    new_states = state_first.join(broadcast_if_small(known_states, rows=stored_rows), "estado", "left_anti")
    new_states, n_new_states = number_rows(new_states, ["_first", "estado"], name="id_estado", start=state_start,
                                           rows=added)
    all_states = known_states.unionByName(new_states.select("estado", "id_estado"))

    numbered, _ = number_rows(unseen, ["ordem", "cidade", "estado"], name="id_cidade", start=city_start, rows=added)
    added_rows = numbered.join(broadcast_if_small(all_states, rows=stored_rows + n_new_states), "estado").select(
        "cidade", "estado", "id_cidade", "id_estado",
        composite_key("id_cidade", "id_estado").alias("id_cidade_estado"),
        *([F.col(f"ordem.{batch_col}").cast("int").alias("lote")] if batch_col else []),
    )
    base = stored.select(*DIM_COLUMNS)
    if batch_col:
        base = base.withColumn("lote", F.lit(0))
    return base.unionByName(added_rows), added


def new_places(places: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct incoming places absent from the stored dimension, flagged for new states.

    ``places`` holds normalised rows; the result keeps every incoming column
    for counting and adds ``estado_novo``.
    """
    stored_n = normalize_places(stored.select(*PLACE))
    known = stored_n.distinct()
    states = stored_n.select("estado").distinct().withColumn("_known_state", F.lit(True))
    unseen = places.join(known, list(PLACE), "left_anti")
    return unseen.join(broadcast_if_small(states), "estado", "left").withColumn(
        "estado_novo", F.col("_known_state").isNull()
    ).drop("_known_state")


def attach_location_keys(facts: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Left-join the three location keys onto normalised facts by place.

    A null state or an unknown place gets null keys; row count is kept since
    the dimension holds each place once.  ``dim_rows`` passes a known
    dimension size to the broadcast check.
    """
    keys = dim.select(*DIM_COLUMNS)
    return facts.join(broadcast_if_small(keys, rows=dim_rows), list(PLACE), "left")


def attach_state_key(facts: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Left-join ``id_estado`` by state from the dimension cut to one key per state.

    Cutting the dimension to its states first keeps the fact row count.  A
    known dimension size bounds the number of states for the broadcast check.
    """
    states = dim.where(F.col("estado").isNotNull()).groupBy("estado").agg(F.min("id_estado").alias("id_estado"))
    return facts.join(broadcast_if_small(states, rows=dim_rows), "estado", "left")
