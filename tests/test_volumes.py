"""Level changes of monthly volumes against all possible cuts."""

import itertools
import math
import random

import numpy as np
import pytest

from blotter.operators import volumes
from blotter.plans import planning


def all_cuts(counts):
    """The best cut by trying every one: least cost, fewest periods, earliest begin of the first that differs."""
    n = len(counts)
    v = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2 if n > 1 else 0
    found = []
    for k in range(n):
        for inner in itertools.combinations(range(1, n), k):
            begins = [0, *inner]
            parts = [counts[a:b] for a, b in zip(begins, [*inner, n])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 2 * v * math.log(n) * len(parts)
            found.append((round(cost, 7), len(parts), begins))
    return min(found)[2]


def test_cuts_are_the_best_of_all():
    rnd = random.Random(5)
    for _ in range(150):
        counts = [rnd.choice((0, 1, 5, 9)) for _ in range(rnd.randint(1, 9))]
        assert volumes.best_periods(np.array(counts)) == all_cuts(counts), counts
        assert volumes.best_periods(2 * np.array(counts)) == all_cuts(counts)
    assert volumes.best_periods(np.zeros(12)) == [0]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_periods_cover_every_month(spark, request, folder):
    rows = planning.district_volume_shifts(spark, request.getfixturevalue(folder)).toPandas()
    for _, district in rows.sort_values("first_month").groupby("district"):
        assert str(district["first_month"].iloc[0]) == "2001-01-01" and district["last_month"].iloc[-1] == rows["last_month"].max()
        after = [d.replace(year=d.year + d.month // 12, month=d.month % 12 + 1) for d in district["last_month"]]
        assert after[:-1] == district["first_month"].tolist()[1:]
        assert np.allclose(district["monthly_mean"] * district["months"], district["incidents"])
