from pyspark.sql import functions as F

from radiomap.functions.values import to_double, to_integral


def test_only_decimal_text_is_a_number(spark):
    texts = ["7", " -7.8 ", "1e3", ".5", "7d", "7f", "0x1p3", "NaN", "Infinity", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double(F.col("t")), to_integral(F.col("t"))).collect()
    assert [r[0] for r in rows] == [7.0, -7.8, 1000.0, 0.5] + [None] * 7
    assert [r[1] for r in rows] == [7, -7, 1000, 0] + [None] * 7
