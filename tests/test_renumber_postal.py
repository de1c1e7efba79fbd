"""Postal-code normalisation and territory renumbering."""

from __future__ import annotations

from rowcompare import assert_same_rows

from tessera.plans import reference_sql
from tessera.plans import postal


def test_normalize_postal_codes_matches_sql(spark, sf01, duck01):
    assert_same_rows(postal.normalize_postal_codes_at(spark, sf01), duck01, reference_sql("normalize_postal_codes"))


def test_zip_forms(spark):
    from tessera.functions.postal import normalize_zip, zip_base, zip_well_formed
    df = spark.createDataFrame([("501",), ("53047-1234",), ("  ",), (None,), (" 1234567 ",)], "z string")
    got = df.select(normalize_zip("z"), zip_base("z"), zip_well_formed("z")).collect()
    assert [tuple(r) for r in got] == [
        ("00501", "00501", False), ("53047-1234", "53047", True), (None, None, False),
        (None, None, False), ("1234567", "1234567", False)]
