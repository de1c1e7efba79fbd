"""Even territories: moves of postal codes after which the territories of a district serve about as many locations each.

A district is balanced when no code could go to another of its territories so
that the larger of both loads falls.  Districts don't depend on each other, and
one has at most a few thousand postal codes however many customers there are;
each is balanced by itself in a task, from one row per code.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.postal import zip_base
from tessera.plans.requests import in_scope_codes
from tessera.sources.tables import Tables

RESULT = "postal_code string, district string, locations long, from_territory_id string, to_territory_id string"


def code_loads(postal_map: DataFrame, territory: DataFrame, acct_location: DataFrame) -> DataFrame:
    """One row per postal code in a district: its territory and the number of its customer locations."""
    districts = territory.where("district is not null").select("territory_id", "district")
    owned = (in_scope_codes(postal_map, territory).where("code is not null").join(districts, "territory_id")
             .groupBy(F.col("code").alias("postal_code")).agg(F.min(F.struct("territory_id", "district")).alias("t")))
    sites = acct_location.groupBy(zip_base("postal_code").alias("postal_code")).agg(F.count("*").alias("locations"))
    return owned.join(sites, "postal_code", "left").select(
        "postal_code", "t.district", F.coalesce("locations", F.lit(0)).alias("locations"), F.col("t.territory_id").alias("from_territory_id"))


class District:
    """Where each code of one district belongs, with the loads of its territories."""

    def __init__(self, places: dict[str, str], weights: dict[str, int]):
        self.places, self.weights = dict(places), weights
        self.loads = dict.fromkeys(sorted(set(places.values())), 0)
        self.codes: dict[str, set[str]] = {t: set() for t in self.loads}
        for code, territory in places.items():
            self.loads[territory] += weights[code]
            self.codes[territory].add(code)

    def move(self, code: str, to: str) -> None:
        old, weight = self.places[code], self.weights[code]
        self.loads[old] -= weight
        self.loads[to] += weight
        self.codes[old].remove(code)
        self.codes[to].add(code)
        self.places[code] = to

    def better_move(self) -> tuple[str, str] | None:
        """A code and the least loaded territory, where that lowers the larger of both loads; None if balanced."""
        lightest = min(self.loads, key=lambda t: (self.loads[t], t))
        for territory in sorted(self.loads, key=lambda t: (-self.loads[t], t)):
            gap = self.loads[territory] - self.loads[lightest]
            fitting = [c for c in self.codes[territory] if 0 < self.weights[c] < gap]
            if fitting:
                # The code nearest to half the gap evens both out best.
                return min(fitting, key=lambda c: (abs(2 * self.weights[c] - gap), c)), lightest
        return None


def balanced_places(places: dict[str, str], weights: dict[str, int]) -> dict[str, str]:
    """The territory of each code after balancing.  Taking back any single move would break the balance.

    Every move lowers the sum of squared loads, so the search ends.
    """
    district = District(places, weights)
    while (found := district.better_move()) is not None:
        district.move(*found)
    needless = True
    while needless:
        needless = False
        for code in sorted(c for c, t in district.places.items() if t != places[c]):
            moved_to = district.places[code]
            district.move(code, places[code])
            if district.better_move() is None:
                needless = True
            else:
                district.move(code, moved_to)
    return district.places


def _balance(codes: pd.DataFrame) -> pd.DataFrame:
    places = balanced_places(dict(zip(codes["postal_code"], codes["from_territory_id"], strict=True)),
                             dict(zip(codes["postal_code"], codes["locations"].tolist(), strict=True)))
    return codes.assign(to_territory_id=codes["postal_code"].map(places))


def balance_territories(loads: DataFrame) -> DataFrame:
    """``loads`` with the territory that each postal code should belong to."""
    return loads.groupBy("district").applyInPandas(_balance, RESULT)


def balance_territories_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return balance_territories(code_loads(t.postal_map, t.territory, t.acct_location))
