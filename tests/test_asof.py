"""The bucketed as-of lookup equals a brute-force search, hot keys and ties included."""

import datetime as dt
import random

from haulage.operators.asof import latest_before


def brute(probes, builds):
    out = {}
    for pid, key, t in probes:
        best = None
        if key is None:  # a null key matches nothing
            out[pid] = None
            continue
        for bid, bkey, bt in builds:
            if bkey == key and bt < t and (best is None or (bt, bid) > best):
                best = (bt, bid)
        out[pid] = best[1] if best else None
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    times = [base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5)) for _ in range(200)]
    probes = [(i, rnd.choice(keys), times[i]) for i in range(120)]
    builds = [(1000 + i, rnd.choice(keys), rnd.choice(times)) for i in range(150)]
    builds.append((5000, "hot", probes[0][2]))  # same time as a probe: not strictly before
    p = spark.createDataFrame(probes, "pid bigint, k string, t timestamp_ntz")
    b = spark.createDataFrame(builds, "bid bigint, k string, t timestamp_ntz")
    got = {r.pid: r.match_id for r in latest_before(
        p, b, key="k", time="t", probe_id="pid", build_id="bid", bucket_seconds=7200).collect()}
    assert got == brute(probes, builds)
