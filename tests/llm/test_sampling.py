from pyspark.sql import functions as F

from bondflow.llm.sampling import sample_by_hash


def test_copies_do_not_thin_the_sample(spark):
    texts = spark.range(4000).select((F.col("id") % 2).alias("key"), F.xxhash64(F.col("id") % 40).alias("order"))
    sizes = {r.key: r["count"] for r in sample_by_hash(texts, "key", 20).groupBy("key").count().collect()}
    assert sizes == {0: 20, 1: 20}
    assert 0 < sample_by_hash(texts, "key", 10).count() < 40
