"""Version history jobs and the skew-safe sequencing operator."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelbase.operators.history import sequence
from reelbase.plans import history
from tests.helpers import assert_same


NAMES = ["latest_bundle_per_movie", "stale_movies", "bundle_version_history",
         "movie_vote_growth", "credit_features", "person_credit_index"]


def sql_of(name):
    return getattr(history, name.upper() + "_SQL")


@pytest.mark.parametrize("name", NAMES)
def test_history_matches_sql(spark, sf01, name):
    assert_same(getattr(history, name)(spark, sf01), sql_of(name), sf01)


@pytest.mark.parametrize("name", ["bundle_version_history", "latest_bundle_per_movie",
                                  "movie_vote_growth"])
def test_history_on_odd_rows(spark, odd, name):
    assert_same(getattr(history, name)(spark, odd), sql_of(name), odd)


def test_sequence_matches_window_on_a_hot_key(spark):
    rnd = random.Random(7)
    # One key holds most rows, so it must span several range partitions.
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 50), rnd.randint(0, 10_000),
             f"f{i:05d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "k long, t long, f string")
    got = sequence(df, "k", ["t", "f"], ["t"], n_partitions=7)
    w = Window.partitionBy("k").orderBy("t", "f")
    want = df.select("k", "t", "f", F.row_number().over(w).cast("int").alias("version"),
                     F.lead("t").over(w).alias("next_t"))
    a = sorted(tuple(r) for r in got.select("k", "t", "f", "version", "next_t").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b
