from pyspark.sql import functions as F

from aforo.llm.keyfilter import rows_with_key


def test_all_rows_with_a_key_and_few_others_pass(spark):
    rows = spark.range(100_000).select((F.col("id") - 50_000).alias("id"), F.lit("x").alias("text"))
    keys = rows.where("id % 10 = 0").select(F.col("id").alias("key"))
    passed = rows_with_key(rows, "id", keys)
    assert passed.columns == ["id", "text"]
    assert passed.where("id % 10 = 0").count() == 10_000
    assert passed.count() < 13_000
    assert rows_with_key(rows, "id", keys.where("key is null")).count() == 0
    assert rows_with_key(rows.where("id > 100000"), "id", keys).count() == 0
