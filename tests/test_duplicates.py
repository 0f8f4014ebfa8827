"""Collections' gaps, the directory of persons, and films under several ids."""

import datetime

import pytest

from reelbase.plans import duplicates, gold, gold_sql, persons
from tests.helpers import assert_same

JOBS = [(gold.collection_member_gaps, gold_sql.COLLECTION_MEMBER_GAPS_SQL),
        (persons.person_directory, persons.PERSON_DIRECTORY_SQL),
        (duplicates.duplicate_movies, duplicates.DUPLICATE_MOVIES_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
def test_matches_sql(spark, sf01, odd, job, sql):
    for folder in (sf01, odd):
        assert_same(job(spark, folder), sql, folder)


def test_matches_carry_over(spark):
    day = datetime.date
    movies = [(5, "The Film!", day(2000, 5, 1), [1, 2]), (3, "the film", day(2001, 1, 1), [2, 3]),
              (9, "THE  FILM", day(2002, 1, 1), [3]), (4, "The Film", day(2004, 1, 1), [1, 2, 3]),
              (6, "The Film", day(2001, 1, 1), [7]), (7, "?!", day(2001, 1, 1), [1]), (8, " - ", day(2001, 1, 1), [1]),
              (10, "The Film", None, [1]), (11, "Thé Film", day(2000, 1, 1), [1]), (12, "The Film", day(2000, 1, 1), [])]
    frame = spark.createDataFrame(movies, "id long, title string, release_date date, persons array<long>")
    found = {(r.id, r.film_id, r.n_ids) for r in duplicates.duplicates_among(frame).collect()}
    assert found == {(3, 3, 3), (5, 3, 3), (9, 3, 3)}
    assert duplicates.duplicates_among(frame.limit(0)).count() == 0
