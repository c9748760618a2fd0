"""Loads in which one dataset is missing or unreadable, repeated runs, and first runs."""

import os

import pytest

from gridstar.plans import conform
from gridstar.sources import tables


def copy_without(odd, folder, name, broken):
    """The tables' folder with one of them left out, or replaced by bytes that are no Parquet file."""
    os.makedirs(folder)
    for table in tables.SCHEMAS:
        if table != name:
            os.symlink(f"{odd}/{table}.parquet", f"{folder}/{table}.parquet")
        elif broken:
            with open(f"{folder}/{table}.parquet", "wb") as f:
                f.write(b"not a Parquet file, made up for the test")
    return str(folder)


def test_a_first_run_needs_no_stored_dimension(spark, odd, tmp_path):
    source = copy_without(odd, tmp_path / "source", "dim_localidade", False)
    rows = conform.conform_incidents(spark, source)
    assert rows.where("estado is not null and id_cidade_estado is null").count() == 0 < rows.count()


def test_an_earlier_result_stays_readable(spark, odd, sf001):
    first = conform.conform_losses(spark, odd)
    rows = first.count()
    conform.conform_losses(spark, sf001).count()
    assert first.count() == rows and len(first.collect()) == rows
