"""Running maximum along a global order against a brute force."""

import datetime as dt
import random

from postlens.operators.ordered import max_before


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2020, 11, 1)
    # Made-up (order, value) rows with repeated order keys and null values.
    rows = [(base + dt.timedelta(minutes=rnd.randrange(50)),
             None if rnd.random() < 0.1 else base + dt.timedelta(hours=rnd.randrange(-100, 100)))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k timestamp_ntz, v timestamp_ntz")
    got = {(r.k, r.m) for r in max_before(df, "k", "v", "m", partitions=7).collect()}
    exp = set()
    for k, _ in rows:
        prior = [v for kk, v in rows if kk < k and v is not None]
        exp.add((k, max(prior) if prior else None))
    assert got == exp
