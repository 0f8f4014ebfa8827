"""Builders of small Bronze rows for tests (all content made up)."""

from reelbase.schemas import BRONZE_SCHEMA


def movie(id=1, title="Film", status="Released", budget=10_000_000, revenue=50_000_000,
          runtime=100, vote_count=100, vote_average=7.0, release_date="2020-01-02",
          genres=("Action",), collection="Saga", tagline="Tag", overview="Story",
          languages=("English",), countries=("France",), companies=("Studio",),
          popularity=5.0, **extra):
    m = {
        "adult": False,
        "belongs_to_collection": None if collection is None else
        {"id": 9, "name": collection, "poster_path": None},
        "budget": budget,
        "genres": None if genres is None else [{"id": i, "name": g} for i, g in enumerate(genres)],
        "homepage": "", "id": id, "imdb_id": None, "original_language": "en",
        "original_title": title, "overview": overview, "popularity": popularity,
        "poster_path": "/p.jpg",
        "production_companies": [{"id": 1, "name": c, "origin_country": "FR"} for c in companies],
        "production_countries": [{"iso_3166_1": "FR", "name": c} for c in countries],
        "release_date": release_date, "revenue": revenue, "runtime": runtime,
        "spoken_languages": [{"english_name": e, "iso_639_1": "xx", "name": e.upper()}
                             for e in languages],
        "status": status, "tagline": tagline, "title": title, "video": False,
        "vote_average": vote_average, "vote_count": vote_count,
    }
    m.update(extra)
    return m


def credits(cast=("A", "B"), crew=(("Dir", "Director"),), cast_ids=None):
    ids = cast_ids or list(range(100, 100 + len(cast)))
    return {
        "cast": None if cast is None else [
            {"character": "c", "id": pid, "name": n, "order": i}
            for i, (n, pid) in enumerate(zip(cast, ids))],
        "crew": None if crew is None else [
            {"department": "d", "id": 500 + i, "job": j, "name": n}
            for i, (n, j) in enumerate(crew)],
        "id": 1,
    }


def bronze(spark, rows):
    """rows: iterable of (file_name, movie dict or None, credits dict or None, fetched_at)."""
    return spark.createDataFrame(
        [{"file_name": f, "movie": m, "credits": c, "fetched_at": t} for f, m, c, t in rows],
        BRONZE_SCHEMA)
