"""Online course listings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from cohortwise.operators.keyed import upsert
from cohortwise.session import materialize, new_work_dir
from cohortwise.sources import schemas
from cohortwise.sources.records import (
    read_parquet,
    read_records,
    read_table,
    table_path,
    table_paths,
)

LOAD_TIME = "2026-07-01 00:00:00"
DATABASE_URL_KEY = "spark.cohortwise.listings.url"
