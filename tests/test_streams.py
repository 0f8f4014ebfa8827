"""Streaming jobs over several micro-batches, with a stop and restart in between."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelbase.plans import silver as S
from reelbase.plans.incremental import SilverTable
from reelbase.sources.keyed import KeyedTable
from reelbase.streaming.hourly_stream import hourly_counts_stream, hourly_summary, run_hourly_stream
from reelbase.streaming.silver_stream import bronze_stream, run_silver_stream
from tests.helpers import rows


def _chunks(df, folder, n, start=0):
    """Write ``df`` as ``n`` files (chunk ids start..), in landing order."""
    part = df.withColumn("_c", F.pmod(F.xxhash64("*"), F.lit(n)))
    for i in range(n):
        part.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def _in_landing_order(df, folder, n):
    """Write ``df`` as ``n`` consecutive slices of its row order (landing order)."""
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    total = pos.count()
    ordered = pos.withColumn("_c", F.floor(F.percent_rank().over(
        Window.orderBy("_pos")) * n))
    for i in range(n + 1):
        part = ordered.where(F.col("_c") == i).drop("_c", "_pos")
        part.coalesce(1).write.mode("append").parquet(folder)
    return total


def _same(a, b):
    return sorted(map(repr, rows(a.toPandas()))) == sorted(map(repr, rows(b.toPandas())))


def test_silver_stream_restart_equals_batch(spark, sf01, tmp_path):
    bronze = spark.read.parquet(f"{sf01}/film_bundles.parquet")
    src = str(tmp_path / "bronze")
    first, second = bronze.randomSplit([0.5, 0.5], seed=11)
    _chunks(first, src, 3)
    table = SilverTable(spark, str(tmp_path / "out"))
    ckpt = str(tmp_path / "ckpt")
    run_silver_stream(spark, bronze_stream(spark, src, 1), table, ckpt).awaitTermination()
    _chunks(second, src, 3)
    # Restart from the same checkpoint: only the new files are processed.
    run_silver_stream(spark, bronze_stream(spark, src, 1), table, ckpt).awaitTermination()
    assert _same(table.read(), S.silver_from_bronze(bronze))
    # A replayed merge of everything changes nothing.
    table.merge_bronze(bronze)
    assert _same(table.read(), S.silver_from_bronze(bronze))


def test_hourly_stream_counts_late_rows(spark, sf01, tmp_path):
    bronze = spark.read.parquet(f"{sf01}/film_bundles.parquet")
    src = str(tmp_path / "bronze")
    _in_landing_order(bronze, src, 4)
    sink = KeyedTable(spark, str(tmp_path / "sink"), ["window_start", "movie_id"])
    counts = hourly_counts_stream(bronze_stream(spark, src, 1))
    run_hourly_stream(counts, sink, str(tmp_path / "ckpt")).awaitTermination()
    got = hourly_summary(sink.read())
    want = (bronze.where(F.col("fetched_at").isNotNull())
            .groupBy(F.window(F.timestamp_seconds("fetched_at"), "1 hour").start
                     .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_distinct("movie.id").alias("n_movies"),
                 F.count_if(F.col("movie.id") == 4242).alias("n_hot")))
    assert _same(got, want)


def test_empty_merges_and_reads(spark, tmp_path):
    from reelbase.schemas import BRONZE_SCHEMA
    table = SilverTable(spark, str(tmp_path / "s"))
    assert table.read().count() == 0
    table.merge_bronze(spark.createDataFrame([], BRONZE_SCHEMA))
    assert table.read().count() == 0
    sink = KeyedTable(spark, str(tmp_path / "k"), ["k"], schema="k bigint, v bigint")
    sink.merge(spark.createDataFrame([], "k bigint, v bigint"))
    assert sink.read().count() == 0
    sink.merge(spark.createDataFrame([(1, 5)], "k bigint, v bigint"))
    sink.merge(spark.createDataFrame([], "k bigint, v bigint"))
    assert [tuple(r) for r in sink.read().collect()] == [(1, 5)]


def test_hourly_stream_counts_a_row_44_days_late(spark, tmp_path):
    from reelbase.schemas import BRONZE_SCHEMA
    day = 86400
    t0 = 1_700_000_000 - 1_700_000_000 % 3600

    def rows(*pairs):
        return spark.createDataFrame(
            [{"file_name": f"f{t}-{m}", "movie": {"id": m, "title": "x"}, "credits": None,
              "fetched_at": t} for t, m in pairs], BRONZE_SCHEMA)
    src = str(tmp_path / "bronze")
    sink = KeyedTable(spark, str(tmp_path / "sink"), ["window_start", "movie_id"],
                      schema="window_start timestamp, movie_id bigint, n bigint")
    ckpt = str(tmp_path / "ckpt")
    # Made-up fetches: the second batch carries one row 44 days behind the newest.
    rows((t0, 1), (t0 + 100 * day, 2)).coalesce(1).write.mode("append").parquet(src)
    counts = hourly_counts_stream(bronze_stream(spark, src, 1))
    run_hourly_stream(counts, sink, ckpt).awaitTermination()
    rows((t0 + 56 * day, 3), (t0 + 100 * day + 60, 4242)).coalesce(1).write.mode(
        "append").parquet(src)
    counts = hourly_counts_stream(bronze_stream(spark, src, 1))
    run_hourly_stream(counts, sink, ckpt).awaitTermination()
    got = {r["n_fetches"]: r for r in hourly_summary(sink.read()).collect()}
    total = sum(r["n_fetches"] for r in hourly_summary(sink.read()).collect())
    assert total == 4
    assert any(r["n_hot"] == 1 for r in got.values())


def test_merges_write_only_their_rows_and_survive_a_stop(spark, tmp_path):
    path = tmp_path / "k"

    def table():
        return KeyedTable(spark, str(path), ["k"], F.col("v"), merges_per_full=3)

    def content():
        return sorted(tuple(r) for r in table().read().collect())

    table().merge(spark.range(1000).selectExpr("id AS k", "10L AS v"))
    table().merge(spark.createDataFrame([(1, 11), (2, 9), (None, 5)], "k long, v long").where("k > 0"))
    newest = max(path.iterdir())
    assert spark.read.parquet(str(newest)).count() == 2
    assert dict(content())[1] == 11 and dict(content())[2] == 10
    # A merge that stopped before its commit left files but no completion marker.
    before = content()
    spark.createDataFrame([(1, 99, 3)], "k long, v long, _merge int").write.parquet(str(path / "merge-000000003-stopped"))
    (path / "merge-000000003-stopped" / "_SUCCESS").unlink()
    assert content() == before
    for v in range(20, 26):
        table().merge(spark.createDataFrame([(v, v)], "k long, v long"))
    assert any(p.name.startswith("full-") for p in path.iterdir())
    assert content() == sorted((before_k, before_k if 20 <= before_k < 26 else before_v)
                               for before_k, before_v in before)


def test_status_job_resumes_from_its_folder(spark, sf01, tmp_path):
    from reelbase.plans.streams import stream_ingest_status
    first = sorted(map(repr, stream_ingest_status(spark, sf01, str(tmp_path / "s")).collect()))
    again = sorted(map(repr, stream_ingest_status(spark, sf01, str(tmp_path / "s")).collect()))
    assert first == again and "saved" in repr(first)
