"""Balanced territories: the promises of a balance, checked by trying every move."""

from __future__ import annotations

import numpy as np

from tessera.plans import balance
from tessera.sources.tables import Tables


def balanced(places, weights, territories):
    loads = dict.fromkeys(territories, 0)
    for code, territory in places.items():
        loads[territory] += weights[code]
    return not any(weights[c] and max(loads[t] - weights[c], loads[other] + weights[c]) < max(loads[t], loads[other])
                   for c, t in places.items() for other in loads if other != t)


def check(before, after, weights):
    territories = set(before.values())
    assert set(after.values()) <= territories and balanced(after, weights, territories)
    moved = [c for c in before if before[c] != after[c]]
    if balanced(before, weights, territories):
        assert not moved
    for code in moved:
        assert not balanced(after | {code: before[code]}, weights, territories)
    return len(moved)


def test_no_move_is_needless():
    draw, moves = np.random.default_rng(2), 0
    for _ in range(300):
        codes, territories = int(draw.integers(1, 25)), int(draw.integers(1, 6))
        before = {f"c{i}": f"T{draw.integers(0, territories)}" for i in range(codes)}
        weights = {c: int(draw.integers(0, 1 + draw.integers(1, 40))) for c in before}
        moves += check(before, balance.balanced_places(before, weights), weights)
    assert moves > 300


def test_every_district_is_balanced(spark, sf01):
    t = Tables(spark, sf01)
    rows = balance.balance_territories_at(spark, sf01).collect()
    assert len(rows) == balance.code_loads(t.postal_map, t.territory, t.acct_location).count() == len({r.postal_code for r in rows})
    for district in {r.district for r in rows}:
        own = [r for r in rows if r.district == district]
        check({r.postal_code: r.from_territory_id for r in own}, {r.postal_code: r.to_territory_id for r in own}, {r.postal_code: r.locations for r in own})
    bases = [(r.postal_code or "").strip().split("-")[0] for r in t.acct_location.select("postal_code").collect()]
    assert all(r.locations == sum(b != "" and b.zfill(5) == r.postal_code for b in bases) for r in rows[:40])
