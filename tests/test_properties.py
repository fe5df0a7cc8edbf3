"""The cohort build agrees with a direct Python statement of its rules on random event logs."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenure.operators import cohort
from tenure.operators.cohort import Roles

ROLES = Roles(entity=("user_id",), ts="ts", tiebreak=("id",), success="merged", category="assoc")
BASE = dt.datetime(2020, 1, 1)

event = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),  # user (null users included)
    st.one_of(st.none(), st.integers(0, 40)),  # time in hours from BASE (ties likely, nulls included)
    st.booleans(),
    st.one_of(st.none(), st.sampled_from(["A", "B", "C"])),
)


def brute_force(rows, n, window):
    times = [BASE + dt.timedelta(hours=h) for _, _, h, _, _ in rows if h is not None]
    if not times:
        return {}
    horizon = max(times)
    by_user = {}
    for i, u, h, m, a in rows:
        if u is None or h is None:
            continue
        by_user.setdefault(u, []).append((BASE + dt.timedelta(hours=h), i, m, a))
    out = {}
    for u, evs in by_user.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        if len(evs) < n:
            continue
        first = evs[:n]
        cutoff = first[-1][0]
        if cutoff + window > horizon:
            continue
        gaps = [math.floor((b[0] - a[0]).total_seconds() / 86400) for a, b in zip(first, first[1:])]
        assoc = [e[3] for e in first if e[3] is not None]
        label = int(any(cutoff < e[0] <= cutoff + window for e in evs))
        out[u] = (
            n, sum(e[2] for e in first) / n, assoc[-1] if assoc else None,
            (sum(gaps) / len(gaps)) if gaps else None,
            math.floor((cutoff - first[0][0]).total_seconds() / 86400), label,
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=0, max_size=40), st.integers(1, 3), st.sampled_from([6, 24, 72]), st.integers(1, 6))
def test_matches_brute_force(spark, events, n, window_hours, parts):
    rows = [(i, u, h, m, a) for i, (u, h, m, a) in enumerate(events)]
    df = spark.createDataFrame(
        [(i, u, None if h is None else BASE + dt.timedelta(hours=h), m, a) for i, u, h, m, a in rows],
        "id bigint, user_id bigint, ts timestamp, merged boolean, assoc string",
    ).repartition(parts)
    window = dt.timedelta(hours=window_hours)
    got = {
        r["user_id"]: (r["n_obs"], r["frac_success"], r["last_category"], r["avg_days_between"],
                       r["days_to_reach_nth"], r["label"])
        for r in cohort.build_dataset(df, ROLES, n=n, window=window).collect()
    }
    want = brute_force(rows, n, window)
    assert set(got) == set(want)
    for u in want:
        g, w = got[u], want[u]
        assert g[0] == w[0] and g[2] == w[2] and g[4] == w[4] and g[5] == w[5]
        assert g[1] == pytest.approx(w[1])
        assert (g[3] is None and w[3] is None) or g[3] == pytest.approx(w[3])
