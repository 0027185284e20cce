import pytest

from aforo.operators.constraints import ConstraintViolation
from aforo.plans import layers
from aforo.sources.tables import LandedTables
from tests.worked_example import EXPECTED_GOLD, EXPECTED_IMPUTED, EXPECTED_SILVER, write_worked_example


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    write_worked_example(spark, folder)
    return folder


def as_dict(rows, value):
    out = {}
    for r in rows:
        assert r.month == 1
        out.setdefault(r.station_id, {})[r.year] = getattr(r, value)
    return out


def test_silver_matches_hand_computed_table(spark, example, scratch_dir):
    silver = layers.silver_monthly_build(spark, example, warehouse=scratch_dir).collect()
    got = as_dict(silver, "monthly_value")
    assert got.keys() == EXPECTED_SILVER.keys()
    for sid, years in EXPECTED_SILVER.items():
        assert got[sid].keys() == years.keys(), sid
        for y, v in years.items():
            assert got[sid][y] == (pytest.approx(v) if v is not None else None), (sid, y)
    assert {(r.station_id, r.year) for r in silver if r.imputed} == EXPECTED_IMPUTED


def test_gold_matches_hand_computed_table(spark, example, scratch_dir):
    gold = layers.gold_anomaly_build(spark, example, warehouse=scratch_dir).collect()
    got = as_dict(gold, "anomaly")
    assert got.keys() == EXPECTED_GOLD.keys()
    for sid, years in EXPECTED_GOLD.items():
        assert got[sid].keys() == years.keys(), sid
        for y, v in years.items():
            if v is None:
                assert got[sid][y] is None, (sid, y)
            else:
                assert got[sid][y] == pytest.approx(v, abs=1e-9), (sid, y)


def test_run_all_layers_twice_gives_same_tables(spark, example, scratch_dir):
    first = sorted(map(tuple, layers.run_all_layers(spark, example, warehouse=scratch_dir).collect()))
    second = sorted(map(tuple, layers.run_all_layers(spark, example, warehouse=scratch_dir).collect()))
    assert first == second
    landed = spark.read.parquet(f"{scratch_dir}/bronze/daily_lines").count()
    assert landed == 7
    assert spark.table("silver.flow_monthly").count() == 17


def test_bronze_landing_keeps_every_line_and_replaces(spark, sf_small, scratch_dir):
    first = layers.bronze_landing_load(spark, sf_small, warehouse=scratch_dir)
    n1 = first.count()
    second = layers.bronze_landing_load(spark, sf_small, warehouse=scratch_dir)
    assert second.count() == n1
    src = spark.read.parquet(f"{sf_small}/daily_lines.parquet").count() + spark.read.parquet(
        f"{sf_small}/monthly_lines.parquet"
    ).count()
    assert n1 == src
    raw = {(r.source_file, r.line_no, r.raw_line) for r in spark.read.parquet(f"{sf_small}/daily_lines.parquet").collect()}
    landed = {(r.source_file, r.line_no, r.raw_line) for r in second.filter("feed = 'daily'").collect()}
    assert raw == landed


def test_listed_append_of_observed_month_fails(spark, example, tmp_path):
    folder = str(tmp_path)
    for name in ("gauge_stations", "hydro_export", "daily_lines", "daily_readings", "monthly_lines"):
        spark.read.parquet(f"{example}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    gaps = spark.createDataFrame([(1, 2001, 1, "append")], "station_id long, year int, month int, action string")
    gaps.write.parquet(f"{folder}/gap_periods.parquet")
    with pytest.raises(ConstraintViolation):
        layers.silver_monthly_build(spark, folder, warehouse=str(tmp_path / "wh"))


def test_full_build_runs_on_landed_tables(spark, sf_mid, scratch_dir):
    gold = layers.run_all_layers(spark, sf_mid, warehouse=scratch_dir)
    silver = spark.read.parquet(f"{scratch_dir}/silver/flow_monthly")
    assert silver.groupBy("station_id", "year", "month").count().filter("count > 1").count() == 0
    assert gold.count() == silver.filter("monthly_value IS NOT NULL").count()


def test_silver_and_gold_need_only_what_was_landed(spark, example, monkeypatch, scratch_dir):
    warehouse = layers.Warehouse(spark, scratch_dir)
    stored = layers.land_all(LandedTables(spark, example), warehouse)
    monkeypatch.delattr(LandedTables, "read")
    silver = as_dict(layers.store_silver(stored, warehouse).collect(), "monthly_value")
    assert {sid: set(years) for sid, years in silver.items()} == {sid: set(years) for sid, years in EXPECTED_SILVER.items()}


def test_warehouse_holds_values_and_scores_of_the_worked_example(spark, example, scratch_dir):
    for _ in range(2):
        rows = layers.warehouse_from_landing(spark, example, warehouse=scratch_dir).collect()
        assert as_dict(rows, "monthly_value").keys() == EXPECTED_SILVER.keys()
        scores = {sid: {y: v for y, v in years.items() if y in EXPECTED_GOLD.get(sid, {})} for sid, years in as_dict(rows, "zscore").items()}
        for sid, years in EXPECTED_GOLD.items():
            assert scores[sid] == {y: v if v is None else pytest.approx(v, abs=1e-9) for y, v in years.items()}


def test_wide_publication_matches_long_tables(spark, example, scratch_dir):
    codes = {r.station_id: r.station_code for r in LandedTables(spark, example).gauge_stations.collect()}
    wide = layers.gold_wide_publication(spark, example, warehouse=scratch_dir, codes=[codes[1], codes[3], codes[6], "none"]).collect()
    for place, sid in enumerate((1, 3, 6), 1):
        assert {r.year: r[f"g{place}_value"] for r in wide if r[f"g{place}_value"] is not None} == {
            y: pytest.approx(v) for y, v in EXPECTED_SILVER[sid].items() if v is not None
        }
        for r in wide:
            expected = EXPECTED_GOLD[sid].get(r.year)
            assert r[f"g{place}_anomaly"] == (expected if expected is None else pytest.approx(expected, abs=1e-9))
    assert {r.g4_value for r in wide} == {r.g4_anomaly for r in wide} == {None}


@pytest.mark.parametrize("job, rule", [(layers.single_gap_patch, "patch_listed"), (layers.listed_gap_patch, "blank_months")])
def test_patches_touch_only_listed_empty_months(spark, sf_mid, job, rule):
    from pyspark.sql import functions as F

    from aforo.sources.tables import LandedTables

    t = LandedTables(spark, sf_mid)
    out = job(spark, sf_mid)
    before = layers.feed_rows(t).join(t.gauge_stations.filter(F.col("fill_rule") == rule).select("station_id"), "station_id", "left_semi")
    before_vals = {(r.station_id, r.year, r.month): r.monthly_value for r in before.collect()}
    listed = {
        (r.station_id, r.year, r.month)
        for r in t.gap_periods.filter("action = 'patch'").collect()
    }
    clim = {}
    for (sid, _y, m), v in before_vals.items():
        if v is not None:
            clim.setdefault((sid, m), []).append(v)
    rows = out.collect()
    patched = [r for r in rows if (r.station_id, r.year, r.month) not in before_vals or (
        before_vals[(r.station_id, r.year, r.month)] is None and r.monthly_value is not None)]
    for r in patched:
        key = (r.station_id, r.year, r.month)
        assert key in listed
        vals = clim[(r.station_id, r.month)]
        assert r.monthly_value == pytest.approx(sum(vals) / len(vals))
    for r in rows:
        key = (r.station_id, r.year, r.month)
        if key in before_vals and before_vals[key] is not None:
            assert r.monthly_value == pytest.approx(before_vals[key])
    assert len(rows) >= len(before_vals)
