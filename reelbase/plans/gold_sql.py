"""DuckDB statements of the Gold results over the stored Bronze table.

Each constant states what one Gold job returns, starting from the Silver and
KPI rules in ``silver.SILVER_SQL``. The tests run them in DuckDB and compare
with the Spark jobs.
"""

from reelbase.plans.silver import SILVER_SQL


def _q(body: str) -> str:
    return SILVER_SQL + body


HIGHEST_REVENUE_SQL = _q("""SELECT title, revenue_musd, budget_musd, profit_musd FROM kpi
WHERE revenue_musd IS NOT NULL ORDER BY revenue_musd DESC, id LIMIT 20""")
HIGHEST_BUDGET_SQL = _q("""SELECT title, budget_musd, revenue_musd, profit_musd FROM kpi
WHERE budget_musd IS NOT NULL ORDER BY budget_musd DESC, id LIMIT 20""")
HIGHEST_PROFIT_SQL = _q("""SELECT title, profit_musd, revenue_musd, budget_musd FROM kpi
WHERE profit_musd IS NOT NULL ORDER BY profit_musd DESC, id LIMIT 3""")
LOWEST_PROFIT_SQL = _q("""SELECT title, profit_musd, revenue_musd, budget_musd FROM kpi
WHERE profit_musd IS NOT NULL ORDER BY profit_musd ASC, id LIMIT 1""")
HIGHEST_ROI_SQL = _q("""SELECT title, roi, revenue_musd, budget_musd, profit_musd FROM kpi
WHERE budget_musd >= 10 AND roi IS NOT NULL ORDER BY roi DESC, id LIMIT 3""")
LOWEST_ROI_SQL = _q("""SELECT title, roi, revenue_musd, budget_musd, profit_musd FROM kpi
WHERE budget_musd >= 10 AND roi IS NOT NULL ORDER BY roi ASC, id LIMIT 1""")
MOST_VOTED_SQL = _q("""SELECT title, vote_count, vote_average FROM kpi
WHERE vote_count IS NOT NULL ORDER BY vote_count DESC, id LIMIT 5""")
HIGHEST_RATED_SQL = _q("""SELECT title, vote_average, vote_count FROM kpi
WHERE vote_count >= 10 AND vote_average IS NOT NULL ORDER BY vote_average DESC, id LIMIT 10""")
LOWEST_RATED_SQL = _q("""SELECT title, vote_average, vote_count FROM kpi
WHERE vote_count >= 10 AND vote_average IS NOT NULL ORDER BY vote_average ASC, id LIMIT 1""")
MOST_POPULAR_SQL = _q("""SELECT title, popularity, vote_average, vote_count FROM kpi
WHERE popularity IS NOT NULL ORDER BY popularity DESC, id LIMIT 5""")
PROFIT_TOP_TEN_SQL = _q("""SELECT title, profit_musd FROM kpi
WHERE profit_musd IS NOT NULL ORDER BY profit_musd DESC, id LIMIT 10""")

SEARCH_GENRES_ACTOR_SQL = _q("""SELECT title, release_date, genres, "cast", vote_average,
  vote_count, popularity FROM kpi
WHERE list_contains(list_transform(string_split(genres, '|'), lambda t: lower(t)), 'science fiction')
  AND list_contains(list_transform(string_split(genres, '|'), lambda t: lower(t)), 'action')
  AND list_contains(list_transform(string_split("cast", '|'), lambda t: lower(t)), 'rowan vale')
ORDER BY vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, id""")
SEARCH_ACTOR_DIRECTOR_SQL = _q("""SELECT title, release_date, runtime, director, "cast",
  vote_average, vote_count FROM kpi
WHERE list_contains(list_transform(string_split("cast", '|'), lambda t: lower(t)), 'ines marlowe')
  AND contains(lower(director), 'tobias wrenfield')
ORDER BY runtime ASC NULLS FIRST, id""")
TITLE_SEARCH_SQL = _q("""SELECT id, title, release_date, vote_average FROM kpi
WHERE contains(lower(title), 'lantern') ORDER BY title, id""")
ACTOR_FILMOGRAPHY_SQL = _q("""SELECT id, title, release_date, director, vote_average,
  revenue_musd FROM kpi
WHERE list_contains(list_transform(string_split("cast", '|'), lambda t: lower(t)), 'rowan vale')
ORDER BY release_date ASC NULLS LAST, id""")
BELOW_REVENUE_MULTIPLE_SQL = _q("""SELECT title, budget_musd, revenue_musd, profit_musd, roi
FROM kpi WHERE revenue_musd < 5 * budget_musd""")

COLLECTION_VALUE_COUNTS_SQL = _q("""SELECT belongs_to_collection, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, belongs_to_collection ASC NULLS LAST LIMIT 20""")
GENRE_COMBO_COUNTS_SQL = _q("""SELECT genres, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, genres ASC NULLS LAST LIMIT 20""")

SPOKEN_LANGUAGE_COMBO_COUNTS_SQL = _q("""SELECT spoken_languages, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, spoken_languages ASC NULLS LAST LIMIT 20""")

COUNTRY_COMBO_COUNTS_SQL = _q("""SELECT production_countries, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, production_countries ASC NULLS LAST LIMIT 20""")

COMPANY_COMBO_COUNTS_SQL = _q("""SELECT production_companies, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, production_companies ASC NULLS LAST LIMIT 20""")

ORIGINAL_LANGUAGE_COUNTS_SQL = _q("""SELECT original_language, count(*) AS count FROM kpi
GROUP BY 1 ORDER BY count DESC, original_language ASC NULLS LAST LIMIT 20""")


def _token_count_sql(col: str, out: str) -> str:
    return _q(f"""SELECT {out}, count(*) AS count FROM (
  SELECT unnest(string_split({col}, '|')) AS {out} FROM kpi WHERE {col} IS NOT NULL)
GROUP BY 1 ORDER BY count DESC, {out}""")


GENRE_COUNTS_SQL = _token_count_sql("genres", "genre")
SPOKEN_LANGUAGE_COUNTS_SQL = _token_count_sql("spoken_languages", "language")
COUNTRY_COUNTS_SQL = _token_count_sql("production_countries", "country")
COMPANY_COUNTS_SQL = _token_count_sql("production_companies", "company")

FRANCHISE_LEADERBOARD_SQL = _q("""SELECT belongs_to_collection, count(*) AS n_movies,
  sum(budget_musd) AS total_budget_musd, avg(budget_musd) AS mean_budget_musd,
  sum(revenue_musd) AS total_revenue_musd, avg(revenue_musd) AS mean_revenue_musd,
  avg(vote_average) AS mean_rating
FROM kpi WHERE belongs_to_collection IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
ORDER BY total_revenue_musd DESC NULLS LAST, belongs_to_collection""")
DIRECTOR_LEADERBOARD_SQL = _q("""SELECT director, count(*) AS n_movies,
  sum(revenue_musd) AS total_revenue_musd, avg(roi) AS mean_roi, avg(vote_average) AS mean_rating
FROM kpi WHERE director IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
ORDER BY total_revenue_musd DESC NULLS LAST, director""")
ROI_BY_PRIMARY_GENRE_SQL = _q("""SELECT split_part(genres, '|', 1) AS primary_genre,
  avg(roi) AS mean_roi FROM kpi WHERE roi IS NOT NULL AND genres IS NOT NULL
GROUP BY 1 ORDER BY mean_roi, primary_genre""")
YEARLY_REVENUE_SQL = _q("""SELECT CAST(year(release_date) AS INTEGER) AS year,
  coalesce(sum(revenue_musd), 0) AS total_revenue_musd FROM kpi
WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1""")
REVENUE_BOX_STATS_SQL = _q(""", v AS (
  SELECT belongs_to_collection IS NOT NULL AS is_franchise, revenue_musd AS x FROM kpi
  WHERE revenue_musd IS NOT NULL
), q AS (
  SELECT is_franchise, count(*) AS n, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1
), w AS (
  SELECT q.is_franchise, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM v JOIN q USING (is_franchise) GROUP BY 1
)
SELECT q.is_franchise, n, q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM v WHERE v.is_franchise = q.is_franchise
     AND (v.x < w.whisker_low OR v.x > w.whisker_high)) AS n_outliers
FROM q JOIN w USING (is_franchise) ORDER BY is_franchise DESC""")
DIRECTOR_TOTAL_REVENUE_SQL = _q("""SELECT director,
  coalesce(sum(revenue_musd), 0) AS total_revenue_musd FROM kpi WHERE director IS NOT NULL
GROUP BY 1 ORDER BY total_revenue_musd DESC, director LIMIT 10""")
DIRECTOR_MEAN_REVENUE_SQL = _q("""SELECT director, avg(revenue_musd) AS mean_revenue_musd
FROM kpi WHERE director IS NOT NULL GROUP BY 1 ORDER BY mean_revenue_musd NULLS LAST, director""")
GUIDE_LINE_EXTENT_SQL = _q("""SELECT max(budget_musd) AS max_budget_musd, 0.0 AS x_start,
  0.0 AS y_start, trunc(max(budget_musd)) + 499 AS x_end,
  5 * (trunc(max(budget_musd)) + 499) AS y_end FROM kpi""")
CHART_FRAME_SQL = _q("""SELECT id, title, release_date, budget_musd, revenue_musd, roi,
  profit_musd, popularity, vote_average, genres, belongs_to_collection, director FROM kpi""")
BUDGET_REVENUE_POINTS_SQL = _q("""SELECT id, title, budget_musd, revenue_musd,
  5 * budget_musd AS guide_revenue_musd FROM kpi
WHERE budget_musd IS NOT NULL AND revenue_musd IS NOT NULL""")
RATING_POPULARITY_POINTS_SQL = _q("""SELECT id, title, vote_average, popularity, revenue_musd,
  0.15 * revenue_musd AS bubble_size FROM kpi
WHERE vote_average IS NOT NULL AND popularity IS NOT NULL""")
ACTOR_LEADERBOARD_SQL = _q("""SELECT actor, count(*) AS n_movies,
  sum(revenue_musd) AS total_revenue_musd, avg(vote_average) AS mean_rating FROM (
  SELECT DISTINCT id, unnest(string_split("cast", '|')) AS actor, revenue_musd, vote_average
  FROM kpi WHERE "cast" IS NOT NULL)
WHERE actor <> '' GROUP BY 1 HAVING count(*) >= 3
ORDER BY total_revenue_musd DESC NULLS LAST, actor""")
COMPANY_LEADERBOARD_SQL = _q("""SELECT company, count(*) AS n_movies,
  sum(revenue_musd) AS total_revenue_musd, avg(roi) AS mean_roi FROM (
  SELECT DISTINCT id, unnest(string_split(production_companies, '|')) AS company,
    revenue_musd, roi FROM kpi WHERE production_companies IS NOT NULL)
WHERE company <> '' GROUP BY 1 ORDER BY total_revenue_musd DESC NULLS LAST, company""")
ACTOR_DIRECTOR_PAIRS_SQL = _q("""SELECT actor, director, count(*) AS n_movies,
  CAST(min(year(release_date)) AS INTEGER) AS first_year,
  CAST(max(year(release_date)) AS INTEGER) AS last_year FROM (
  SELECT DISTINCT id, unnest(string_split("cast", '|')) AS actor, director, release_date
  FROM kpi WHERE director IS NOT NULL AND "cast" IS NOT NULL)
WHERE actor <> '' GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY n_movies DESC, actor, director""")
GENRE_PAIR_COUNTS_SQL = _q(""", t AS (
  SELECT DISTINCT id, unnest(string_split(genres, '|')) AS g FROM kpi WHERE genres IS NOT NULL
)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS n_movies
FROM t a JOIN t b ON a.id = b.id AND a.g < b.g
GROUP BY 1, 2 ORDER BY n_movies DESC, genre_a, genre_b""")
GENRE_YEAR_REVENUE_SQL = _q("""SELECT CAST(year(release_date) AS INTEGER) AS year, genre,
  count(*) AS n_movies, coalesce(sum(revenue_musd), 0) AS total_revenue_musd,
  avg(roi) AS mean_roi FROM (
  SELECT DISTINCT id, release_date, unnest(string_split(genres, '|')) AS genre, revenue_musd, roi
  FROM kpi WHERE release_date IS NOT NULL AND genres IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2""")
COUNTRY_YEAR_COUNTS_SQL = _q("""SELECT country, CAST(year(release_date) AS INTEGER) AS year,
  count(*) AS n_movies FROM (
  SELECT DISTINCT id, release_date, unnest(string_split(production_countries, '|')) AS country
  FROM kpi WHERE release_date IS NOT NULL AND production_countries IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2""")
FRANCHISE_TIMELINE_SQL = _q("""SELECT belongs_to_collection, count(*) AS n_movies,
  min(release_date) AS first_release, max(release_date) AS last_release,
  CAST(year(max(release_date)) - year(min(release_date)) AS INTEGER) AS span_years,
  sum(revenue_musd) AS total_revenue_musd,
  arg_max(title, (revenue_musd, -id)) FILTER (WHERE revenue_musd IS NOT NULL) AS best_title
FROM kpi WHERE belongs_to_collection IS NOT NULL GROUP BY 1
ORDER BY n_movies DESC, belongs_to_collection""")
COLLECTION_MEMBER_GAPS_SQL = _q("""SELECT belongs_to_collection, id, release_date, previous_id,
  previous_release_date, CAST(year(release_date) - year(previous_release_date) AS INTEGER) AS gap_years
FROM (SELECT *, lag(id) OVER w AS previous_id, lag(release_date) OVER w AS previous_release_date
      FROM kpi WHERE belongs_to_collection IS NOT NULL AND release_date IS NOT NULL
      WINDOW w AS (PARTITION BY belongs_to_collection ORDER BY release_date, id))
WHERE previous_id IS NOT NULL""")
TOP_MOVIES_PER_GENRE_SQL = _q("""SELECT genre, CAST(rank AS INTEGER) AS rank, id, title,
  revenue_musd FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY revenue_musd DESC, id) AS rank FROM (
    SELECT DISTINCT id, title, revenue_musd, unnest(string_split(genres, '|')) AS genre
    FROM kpi WHERE revenue_musd IS NOT NULL AND genres IS NOT NULL))
WHERE rank <= 3 ORDER BY genre, rank""")
DECADE_GENRE_SHARE_SQL = _q(""", d AS (
  SELECT id, genres, CAST(year(release_date) - year(release_date) % 10 AS INTEGER) AS decade
  FROM kpi WHERE release_date IS NOT NULL
), nd AS (SELECT decade, count(*) AS n_decade FROM d GROUP BY 1),
g AS (SELECT DISTINCT id, decade, unnest(string_split(genres, '|')) AS genre FROM d
      WHERE genres IS NOT NULL)
SELECT decade, genre, count(*) AS n_movies, count(*) / any_value(n_decade) AS share
FROM g JOIN nd USING (decade) GROUP BY 1, 2 ORDER BY decade, share DESC, genre""")
RUNTIME_RATING_BUCKETS_SQL = _q("""SELECT CAST(floor(runtime / 15) * 15 AS INTEGER) AS bucket_start,
  count(*) AS n_movies, avg(vote_average) AS mean_rating, avg(revenue_musd) AS mean_revenue_musd
FROM kpi WHERE runtime IS NOT NULL GROUP BY 1 ORDER BY 1""")
LANGUAGE_SUMMARY_SQL = _q("""SELECT original_language, count(*) AS n_movies,
  count(roi) AS n_with_roi, avg(roi) AS mean_roi, avg(vote_average) AS mean_rating,
  coalesce(sum(revenue_musd), 0) AS total_revenue_musd FROM kpi GROUP BY 1
ORDER BY n_movies DESC, original_language NULLS LAST""")
DIRECTOR_CAREER_SQL = _q("""SELECT director, count(*) AS n_movies,
  CAST(min(year(release_date)) AS INTEGER) AS first_year,
  CAST(max(year(release_date)) AS INTEGER) AS last_year,
  arg_max(title, (vote_average, -id)) FILTER (WHERE vote_count >= 10 AND vote_average IS NOT NULL)
    AS best_title,
  max(vote_average) FILTER (WHERE vote_count >= 10) AS best_rating
FROM kpi WHERE director IS NOT NULL GROUP BY 1 ORDER BY director""")
REVENUE_BUDGET_FIT_SQL = _q(""", p AS (
  SELECT ln(budget_musd) AS x, ln(revenue_musd) AS y FROM kpi
  WHERE budget_musd > 0 AND revenue_musd > 0
)
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM p""")

FRANCHISE_COMPARISON_SQL = _q("""SELECT belongs_to_collection IS NOT NULL AS is_franchise,
  count(*) AS n_movies, avg(revenue_musd) AS mean_revenue_musd,
  quantile_disc(roi, 0.5) AS median_roi, avg(budget_musd) AS mean_budget_musd,
  avg(popularity) AS mean_popularity, avg(vote_average) AS mean_rating
FROM kpi GROUP BY 1 ORDER BY 1 DESC""")
