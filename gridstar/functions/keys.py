"""Surrogate key rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstar.functions.text import col_of

# Minimum widths of the legacy zero-padded key texts.
CITY_KEY_WIDTH = 3
STATE_KEY_WIDTH = 2


def zero_pad_key(c: Column | str, width: int) -> Column:
    """Zero-pad an integer key to a minimum width; wider keys stay whole.

    ``lpad`` would truncate, so ``format_string`` is used behind a null guard.
    """
    k = col_of(c)
    return F.when(k.isNotNull(), F.format_string(f"%0{width}d", k.cast("long")))


def composite_key(city_key: Column | str, state_key: Column | str) -> Column:
    """Numeric place key: city key times 100 plus state key."""
    return col_of(city_key).cast("long") * 100 + col_of(state_key).cast("long")


def legacy_composite_text(city_key: Column | str, state_key: Column | str) -> Column:
    """Legacy text key: padded city key followed by padded state key."""
    return F.concat(zero_pad_key(city_key, CITY_KEY_WIDTH), zero_pad_key(state_key, STATE_KEY_WIDTH))
