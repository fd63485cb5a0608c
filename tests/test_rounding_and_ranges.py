from pyspark.sql import functions as F

from vintagelake.functions.numeric import rounded_mean_from_tenths
from vintagelake.operators.keys import consecutive_ids, in_ranges


def test_means_of_many_ratings_round_exactly(spark):
    # The first is just below half a cent: rounding the quotient first would round it up.
    rows = [(54_075_036, 1_500_001, 3.6), (252_350_000, 7_000_000, 3.61), (-45, 100, -0.05), (45, 100, 0.05), (829, 200, 0.41), (0, 0, None)]
    df = spark.createDataFrame(rows, "s long, n long, want double")
    got = df.select(rounded_mean_from_tenths(F.col("s"), F.col("n")).alias("m"), "want").collect()
    assert [r["m"] for r in got] == [r["want"] for r in got]


def test_asked_ranges_are_made_and_numbers_have_no_gaps(spark):
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_011).alias("k"))
    sizes = [r["count"] for r in in_ranges(df, ["k"], 200).groupBy("_range").count().collect()]
    assert len(sizes) > 180 and max(sizes) < 400
    numbered = consecutive_ids(df, ["k"], "n", 1, ranges=200).orderBy("k").collect()
    assert [r["n"] for r in numbered] == list(range(1, 20_001))
