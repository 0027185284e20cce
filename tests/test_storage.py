from pyspark.sql import functions as F

from aforo.sources.storage import Warehouse, cut_lineage, shared_dir


def test_table_can_be_rewritten_from_itself_when_staged(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.range(5).withColumnRenamed("id", "v"), "silver", "t")
    current = wh.read("silver", "t")
    out = wh.write(current.withColumn("v", F.col("v") * 10), "silver", "t", staged=True)
    assert sorted(r.v for r in out.collect()) == [0, 10, 20, 30, 40]


def test_cut_lineage_keeps_rows_and_uses_the_shared_folder(spark):
    df = cut_lineage(spark.range(100).filter("id % 3 = 0"))
    assert df.count() == 34
    assert shared_dir(spark)
