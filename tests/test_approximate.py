"""Jobs without an exact SQL statement, checked against brute force."""

import numpy as np
import pandas as pd
import pytest
from aforo.plans import hydrology, sql_common
from tests.oracle import duck


def clean_values(folder):
    cols, rows = duck(folder, "WITH" + sql_common.EXPORT_CANDIDATES_CTE + " SELECT station_id, value FROM export_clean")
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_flow_percentiles_within_one_percent_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    vals = clean_values(folder)
    got = hydrology.approx_flow_percentiles(spark, folder).toPandas().set_index("station_id")
    assert set(got.index) == set(vals.station_id)
    for sid, g in vals.groupby("station_id"):
        v = np.sort(g.value.to_numpy())
        n = len(v)
        assert got.loc[sid, "n"] == n
        for name, p in hydrology.FLOW_DURATION.items():
            exact_rank = 1 + (n - 1) * p
            q = got.loc[sid, name]
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            dist = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank), abs(hi - exact_rank))
            assert dist <= 0.01 * n + 1, (sid, name, q, dist)


def test_approx_distinct_days_within_ten_percent(spark, sf_mid):
    cols, rows = duck(
        sf_mid,
        "SELECT codigo_estacion, count(*) AS n_rows, count(DISTINCT substr(fecha, 1, 10)) AS n_days FROM hydro_export GROUP BY 1",
    )
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.codigo_estacion: (r.n_rows, r.n_days) for r in hydrology.approx_distinct_days(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for code, (n_rows, n_days) in exact.items():
        assert got[code][0] == n_rows
        assert abs(got[code][1] - n_days) <= 0.1 * n_days


def test_approx_top_codes_are_the_heaviest(spark, sf_mid):
    _, rows = duck(sf_mid, "SELECT codigo_estacion, count(*) FROM hydro_export GROUP BY 1 ORDER BY 2 DESC")
    total = sum(r[1] for r in rows)
    counts = {r[0]: r[1] for r in rows}
    tenth = rows[min(9, len(rows) - 1)][1]
    got = hydrology.approx_top_codes(spark, sf_mid).orderBy("rank_no").collect()
    assert [r.rank_no for r in got] == list(range(1, min(10, len(rows)) + 1))
    for r in got:
        assert counts[r.codigo_estacion] >= tenth - 0.001 * total
        assert abs(r.n_rows - counts[r.codigo_estacion]) <= 0.001 * total
    assert [r.n_rows for r in got] == sorted((r.n_rows for r in got), reverse=True)


def brute_screen(values, k=4.0, min_kept=3):
    kept = np.array(values, dtype=float)
    rounds = 0
    while len(kept) >= min_kept:
        m, s = kept.mean(), kept.std(ddof=1)
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            break
        kept = kept[keep]
        rounds += 1
    std = kept.std(ddof=1) if len(kept) >= 2 else None
    return len(kept), len(values) - len(kept), rounds, kept.mean() if len(kept) else None, std


def test_outlier_screening_job_matches_brute_force(spark, sf_mid):
    vals = clean_values(sf_mid)
    got = {r.station_id: r for r in hydrology.outlier_screening_iterative(spark, sf_mid).collect()}
    assert set(got) == set(vals.station_id)
    for sid, g in vals.groupby("station_id"):
        kept, removed, rounds, mean, std = brute_screen(g.value.to_numpy())
        r = got[sid]
        assert (r.kept, r.removed, r.rounds) == (kept, removed, rounds)
        assert r.final_mean == pytest.approx(mean, abs=1e-4)
