"""Landing folders: odd files, empty input, compaction and incremental Silver."""

import pytest
from pyspark.sql import functions as F

from reelbase.plans import silver as S
from reelbase.plans.incremental import SilverTable


def _write(folder, files):
    for name, text in files.items():
        p = folder / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text, encoding="utf-8")


# Made-up landing files for the test: one bundle per file, a pretty-printed
# one, a JSON Lines batch, a truncated file, an empty file and a temp file.
FILES = {
    "p0/movie_id=1.json": '{"movie": {"id": 1, "title": "One", "status": "Released", '
                          '"budget": "7"}, "credits": {"cast": [{"id": 5, "name": "A"}]}, '
                          '"fetched_at": 100}',
    "p0/movie_id=2.json": '{\n  "movie": {\n    "id": "2",\n    "title": "Two",\n'
                          '    "runtime": "x"\n  },\n  "credits": null,\n  "fetched_at": 50\n}\n',
    "p0/batch-1.jsonl": '{"movie": {"id": 3, "title": "Three"}, "fetched_at": 7}\n\n'
                        '{"movie": {"id": 3, "title": "Three"}, "fetched_at": 7}\n'
                        '{"movie": {"id": 4, "tit\n',
    "p0/movie_id=9.json": '{"movie": {"id": 9, "title": "Ni',
    "p0/movie_id=8.json": "",
    "p0/.tmp_movie_id=6.json": '{"movie": {"id": 6, "title": "Temp"}, "fetched_at": 1}',
}


def test_upsert_silver_equals_batch_over_union(spark, sf01, tmp_path):
    bronze = spark.read.parquet(f"{sf01}/film_bundles.parquet")
    # New versions: every tenth movie refetched later, unreleased, plus one new movie.
    newer = (bronze.where(F.col("movie.id") % 10 == 0)
             .withColumn("file_name", F.concat(F.lit("new/"), "file_name"))
             .withColumn("fetched_at", F.col("fetched_at") + 10**6)
             .withColumn("movie", F.col("movie").withField("status", F.lit("Rumored"))))
    table = SilverTable(spark, str(tmp_path / "silver"))
    table.merge_bronze(bronze)
    table.merge_bronze(newer)
    want = sorted(map(repr, S.silver_from_bronze(bronze.unionByName(newer)).collect()))
    assert sorted(map(repr, table.read().collect())) == want
    table.merge_bronze(newer)
    assert sorted(map(repr, table.read().collect())) == want
