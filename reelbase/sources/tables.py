"""Loading the stored catalog tables.

Tables live as Parquet under one data folder, one dataset per name
(``<data_dir>/<name>.parquet``). Reads are lazy: Catalyst prunes the columns
and nested fields a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE = "film_bundles"
RESPONSES = "api_responses"
REQUESTS = "id_requests"
LANDING_FILES = "bundle_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed Bronze bundles: file_name, movie, credits, fetched_at."""
    return load(spark, data_dir, BRONZE)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured replies of the movie service."""
    return load(spark, data_dir, RESPONSES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested movie ids per download run."""
    return load(spark, data_dir, REQUESTS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of the newest landing folder: file_name, content, modified_at."""
    return load(spark, data_dir, LANDING_FILES)
