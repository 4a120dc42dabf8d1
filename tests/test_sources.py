import os

from pyspark.sql import functions as F

from quire.operators.pages import spread
from quire.sources import read_inventory
from tests import pdfs


def test_inventory_csv_with_declared_schema(spark, workdir):
    path = os.path.join(workdir, "inventory.csv")
    with open(path, "w") as f:
        f.write("bucket,key,size_bytes,last_modified,etag,storage_class\n")
        f.write("b1,pdfs/invoice_1.pdf,10,2026-10-01T00:00:00Z,\"\"\"ab\"\"\",STANDARD\n")
        f.write("s3://b2,pdfs/invoice_2.pdf,,2026-10-02T00:00:00Z,,\n")
    df = read_inventory(spark, path, fmt="csv")
    assert [f.name for f in df.schema.fields] == ["bucket", "key", "size_bytes", "last_modified", "etag", "storage_class"]
    rows = sorted(df.collect())
    assert rows[0]["key"] == "pdfs/invoice_1.pdf" and rows[0]["size_bytes"] == 10
    assert rows[1]["bucket"] == "s3://b2" and rows[1]["size_bytes"] is None


def test_objects_of_one_row_group_are_dealt_to_all_cores(spark, workdir):
    path = os.path.join(workdir, "objects")
    spark.range(400).selectExpr("cast(id as string) as s3_key", "cast(sha2(cast(id as string), 512) as binary) as content").coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        objects = spark.read.parquet(path)
        assert objects.rdd.getNumPartitions() >= 4
        held = spread(objects).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(r["count"] for r in held) == 400
    assert len(held) >= 4 and max(r["count"] for r in held) <= 100
