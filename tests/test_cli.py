from aforo.__main__ import main


def test_job_command_writes_the_result(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/clim"
    main(["job", "aforo.plans.climate:station_climatology", "--input", sf_small, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_build_command_stores_all_layers(spark, sf_small, scratch_dir):
    main(["build", "--input", sf_small, "--warehouse", scratch_dir])
    for layer, table in (("bronze", "daily_lines"), ("silver", "flow_monthly"), ("gold", "flow_monthly_anomalies")):
        assert spark.read.parquet(f"{scratch_dir}/{layer}/{table}").count() > 0
