"""Linked tables, keyword search, past rankings and refetched movies."""

import json
import math
import re

import pytest

from reelbase.operators.checks import require_matches
from reelbase.plans import keywords, relational
from reelbase.plans.silver import BUILD_KPI_SQL, kpi_from_silver, silver_from_bronze
from reelbase.sources import tables
from tests.bundles import bronze, credits, movie
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_linked_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(relational.catalog_tables(spark, data), relational.CATALOG_TABLES_SQL, data)


def test_entity_names_and_places(spark, tmp_path):
    genres = [{"id": 7, "name": " "}, {"id": None, "name": "x"}, {"id": 8, "name": "War|Peace"}, {"id": 7, "name": "Old"}]
    people = credits(cast=("Ann", "Ann"), cast_ids=[1, 2], crew=None)
    people["crew"] = [{"department": "d", "id": 1, "job": "Writer", "name": "Ann B"}] * 2
    rows = bronze(spark, [("a", movie(id=1, genres=(), collection=None), people, 1), ("b", movie(id=2, status="Planned"), credits(), 1),
                          ("c", movie(id=3) | {"genres": genres, "production_countries": [{"iso_3166_1": " ", "name": "x"}]}, None, 1)])
    root = f"file://{tmp_path}/tables"
    relational.write_catalog_tables(rows, root)
    links = {(r.movie_id, r.kind, r.entity_key): r.position for r in relational.read_links(spark, root).collect()}
    assert {k: v for k, v in links.items() if k[1] in ("cast", "crew", "genre", "country")} == {
        (1, "country", "FR"): 0, (1, "cast", "1"): 0, (1, "cast", "2"): 1, (1, "crew", "1"): 0,
        (3, "genre", "7"): 0, (3, "genre", "8"): 2}
    names = {(r.kind, r.entity_key): r.name for r in relational.read_entities(spark, root).collect()}
    assert names["person", "1"] == "Ann B" and names["person", "2"] == "Ann"
    assert names["genre", "7"] == "Old" and names["genre", "8"] == "War|Peace"
    assert spark.read.parquet(f"{root}/movies").count() == 2
    with pytest.raises(ValueError, match="movie_id"):
        require_matches(relational.read_links(spark, root), spark.createDataFrame([(1,)], "movie_id long"), ["movie_id"])


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_keyword_search(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(keywords.keyword_search(spark, data), keywords.KEYWORD_SEARCH_SQL, data, ordered=folder == "sf01")


def test_search_of_odd_texts(spark, tmp_path):
    films = [(1, "The Lantern", None, "lantern, LANTERN's light"), (2, "Lanterns", "été", None), (3, "ÉTÉ 2", None, "a lantern"),
             (4, "???", None, None)]
    root = f"file://{tmp_path}/index"
    keywords.write_word_index(spark.createDataFrame(films, "id long, title string, tagline string, overview string"), root)
    texts = {i: re.findall(r"\w+", " ".join(x for x in parts if x).lower()) for i, *parts in films}
    mean = sum(map(len, texts.values())) / len(texts)

    def score(i, words):
        total = 0
        for w in words:
            f, d = texts[i].count(w), sum(w in t for t in texts.values())
            total += math.log(1 + (4 - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(texts[i]) / mean)
        return total

    got = keywords.search_words(spark, root, "Été! lantern; LANTERN").collect()
    want = sorted(((i, score(i, ["été", "lantern"])) for i in (1, 2, 3)), key=lambda x: -x[1])
    assert [r.id for r in got] == [i for i, _ in want] and {r.id: r.n_matched for r in got} == {1: 1, 2: 1, 3: 2}
    assert all(math.isclose(r.score, s) for r, (_, s) in zip(got, want))
    assert keywords.search_words(spark, root, " -- ").count() == keywords.search_words(spark, root, "absent").count() == 0


def replies_of(spark, rows):
    """Made-up captured replies: (movie_id, endpoint, status, fetched_at, body)."""
    return spark.createDataFrame(rows, "movie_id long, endpoint string, http_status int, fetched_at long, body string")


def test_word_index_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keywords, "ROWS_A_FILE", 50)
    films = [(i, f"Film {i}", None, "the sea the sea") for i in range(100)] + [(100, None, None, None)]
    films = spark.createDataFrame(films, "id long, title string, tagline string, overview string")
    keywords.write_word_index(films, str(tmp_path))
    words = spark.read.parquet(f"{tmp_path}/words")
    assert words.count() == 400 and len(words.inputFiles()) > 4
    assert {tuple(r) for r in words.where("id = 7").collect()} == {("film", 7, 1), ("7", 7, 1), ("the", 7, 2), ("sea", 7, 2)}
    assert spark.read.parquet(f"{tmp_path}/movies").where("n_words = 0").count() == 1
