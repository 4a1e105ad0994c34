"""Results that must hold on rare input: tiny means, large values, many small groups, names that
look like numbers, empty results, and stream rows in any order."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from blockwise.functions.numeric import exact_mean
from blockwise.operators import aggregates, distances
from blockwise.plans import jobs, landing
from blockwise.session import freeze, range_partitions, work_path
from blockwise.streaming import aggregates as streams


def test_means_are_correctly_rounded(spark):
    rng = random.Random(11)
    pairs = [(1, 3000), (-1, 3), (1, 10 ** 12), (7, 0), (0, 9), (2 ** 53 + 1, 1), (-(2 ** 61) * 999, 1000)]
    pairs += [(rng.randint(-10 ** rng.randrange(1, 19), 10 ** 6), rng.randint(1, 10 ** rng.randrange(1, 13))) for _ in range(400)]
    df = spark.createDataFrame([(k, str(s), n) for k, (s, n) in enumerate(pairs)], "k int, s string, n long")
    got = df.withColumn("s", F.col("s").cast("decimal(38,0)")).select("k", exact_mean("s", "n").alias("mean")).orderBy("k").collect()
    assert [r["mean"] for r in got] == [float(Fraction(s, n)) if n else None for s, n in pairs]


def test_small_groups_are_estimated_within_five_percent(spark):
    df = spark.range(60_000).selectExpr("id % 3000 as g", "(id div 3000) % 10 + 1000 * (id % 3000) as v")
    worst = aggregates.approx_count_distinct(df, by=["g"]).agg(F.max(F.abs(F.col("n_distinct_est") / 10 - 1))).first()[0]
    assert worst <= 0.05


def test_close_pairs_of_large_values(spark):
    rng = random.Random(12)
    values = [rng.choice([-1, 1]) * (2 ** 60 + rng.randrange(300)) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {(r["id_a"], r["id_b"], r["distance"]) for r in distances.close_pairs(df, 7).collect()}
    assert got == {(a, b, abs(values[a] - values[b])) for a, b in combinations(range(80), 2) if abs(values[a] - values[b]) <= 7}


def test_two_level_count_deduplicates_within_groups(spark):
    df = spark.range(1000).selectExpr("id", "id % 37 as v")
    counted = aggregates.count_distinct_two_level(df, F.col("id") % 5)
    assert counted.first()[0] == 37
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [__g" in plan.replace("_groupingexpression", "__g")


def lines_table(spark, rows):
    path = work_path(spark, "lines")
    df = spark.createDataFrame(rows, "path string, line_no long, line string").withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1)))
    df.write.parquet(path + "/value_lines.parquet")
    df.write.parquet(path + "/triple_lines.parquet")
    return path


def test_numeric_names_stay_text(spark):
    folder = lines_table(spark, [("landing/values/007/a.txt", 1, "5"), ("landing/values/007/a.txt", 2, "x")])
    source, base = f"{folder}/value_lines.parquet", work_path(spark, "jobs")
    for k, job in enumerate((jobs.values_mean_job, jobs.values_sort_job, jobs.ingest_value_files_job)):
        assert [r["dataset"] for r in job(spark, source, f"{base}/{k}", f"{base}/{k}-bad").collect()] == ["007"]


def test_files_without_a_valid_line_give_empty_tables(spark):
    folder, base = lines_table(spark, [("landing/values/d/a.txt", 1, "x")]), work_path(spark, "jobs")
    for k, job in enumerate((jobs.values_sort_job, jobs.ingest_value_files_job)):
        assert job(spark, f"{folder}/value_lines.parquet", f"{base}/{k}", f"{base}/{k}-bad").count() == 0
    cells_only = lines_table(spark, [("landing/matrices/7/a.txt", 1, "0 1 5")])
    got = jobs.ingest_triple_files_job(spark, f"{cells_only}/triple_lines.parquet", f"{base}/m", f"{base}/m-bad").collect()
    assert [(r["matrix"], r["kind"]) for r in got] == [("7", "cell")]


def test_invalid_lines_are_written(spark):
    folder = lines_table(spark, [("landing/values/d/a.txt", 1, "5"), ("landing/values/d/a.txt", 2, "x")])
    bad = work_path(spark, "set-aside")
    assert landing.read_values(spark, folder, bad).count() == 1
    assert [(r["line_no"], r["line"]) for r in spark.read.parquet(bad).collect()] == [(2, "x")]
    assert landing.read_matrix_vector(spark, folder, bad).count() == 0
    assert {"path", "line_no", "line", "reason"} <= set(spark.read.parquet(bad).columns)


def test_file_numbers_keep_five_digits(spark):
    huge = spark.range(0, 2 ** 60).selectExpr("id", "id as b", "id as c")
    assert range_partitions(huge) <= 99_999


def test_partitions_follow_the_input_of_a_join(spark):
    rows = spark.range(10 ** 6)
    both = rows.join(rows.withColumnRenamed("id", "of"), F.col("id") == F.col("of"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitions(both) == range_partitions(freeze(both.limit(1000))) == parts


def test_stream_passes_late_readings_on_once(spark):
    base, day = work_path(spark, "stream"), dt.datetime(2026, 1, 9)
    schema = "reading_id long, dataset string, v long, observed_at timestamp, loaded_at timestamp"
    reading = lambda k: (k, "d", k, day, day - dt.timedelta(days=2 * k))
    for k, ids in enumerate(([1, 1], [2, 1], [3, 2, 4])):  # later files hold older readings and copies
        spark.createDataFrame([reading(i) for i in ids], schema).coalesce(1).write.parquet(f"{base}/in/{k}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
        streams.dedup_readings(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert sorted(r["reading_id"] for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 3, 4]
