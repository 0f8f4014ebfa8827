"""Gold results over a small made-up catalog, against rows worked out by hand.

It holds ties, two films of one name, a repeated genre, groups without any known
revenue and films outside every collection.
"""

import pytest

from reelbase.plans import gold
from tests.bundles import bronze, credits, movie

M = 1_000_000


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("catalog")
    ann, bo, nobody = (credits(crew=(("Ann", "Director"),)), credits(crew=(("Bo", "Director"),)),
                       credits(crew=()))
    films = [
        (movie(id=1, title="Alpha", budget=20 * M, revenue=100 * M, genres=("Action", "Drama"),
               vote_average=8.0), ann),
        (movie(id=2, title="Beta", budget=10 * M, revenue=100 * M, genres=("Drama",), vote_average=6.0), ann),
        (movie(id=3, title="Gamma", budget=0, revenue=0, genres=("Drama", "Drama"), collection=None,
               release_date="2021-05-01"), bo),
        (movie(id=4, title="Gamma", budget=40 * M, revenue=10 * M, genres=None, collection=None,
               release_date="2021-06-01", vote_count=0), bo),
        (movie(id=5, title="Delta", budget=None, revenue=None, genres=None, collection="Void",
               release_date="2022-01-01"), nobody),
        (movie(id=6, title="Epsilon", budget=5 * M, revenue=0, genres=None, collection="Void",
               release_date="2022-01-01"), nobody),
    ]
    rows = [(f"f{m['id']}", m, c, 1) for m, c in films]
    bronze(spark, rows).write.parquet(f"{folder}/film_bundles.parquet")
    return str(folder)


EXPECTED = {
    "highest_revenue": [("Alpha", 100, 20, 80), ("Beta", 100, 10, 90), ("Gamma", 10, 40, -30)],
    "highest_budget": [("Gamma", 40, 10, -30), ("Alpha", 20, 100, 80), ("Beta", 10, 100, 90),
                       ("Epsilon", 5, None, None)],
    "highest_profit": [("Beta", 90, 100, 10), ("Alpha", 80, 100, 20), ("Gamma", -30, 10, 40)],
    "lowest_profit": [("Gamma", -30, 10, 40)],
    "highest_roi": [("Beta", 10, 100, 10, 90), ("Alpha", 5, 100, 20, 80), ("Gamma", 0.25, 10, 40, -30)],
    "lowest_roi": [("Gamma", 0.25, 10, 40, -30)],
    "most_voted": [("Alpha", 100, 8), ("Beta", 100, 6), ("Gamma", 100, 7), ("Delta", 100, 7), ("Epsilon", 100, 7)],
    "highest_rated": [("Alpha", 8, 100), ("Gamma", 7, 100), ("Delta", 7, 100), ("Epsilon", 7, 100), ("Beta", 6, 100)],
    "lowest_rated": [("Beta", 6, 100)],
    "profit_top_ten": [("Beta", 90), ("Alpha", 80), ("Gamma", -30)],
    "collection_value_counts": [("Saga", 2), ("Void", 2), (None, 2)],
    "genre_combo_counts": [(None, 3), ("Action|Drama", 1), ("Drama", 1), ("Drama|Drama", 1)],
    "genre_counts": [("Drama", 4), ("Action", 1)],
    "franchise_leaderboard": [("Saga", 2, 30, 15, 200, 100, 7), ("Void", 2, 5, 5, None, None, 7)],
    "director_leaderboard": [("Ann", 2, 200, 7.5, 7), ("Bo", 2, 10, 0.25, 7)],
    "roi_by_primary_genre": [("Action", 5), ("Drama", 10)],
    "yearly_revenue": [(2020, 200), (2021, 10), (2022, 0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_gold_rows(spark, catalog, name):
    assert [tuple(r) for r in getattr(gold, name)(spark, catalog).collect()] == EXPECTED[name]
