"""Course description I/O, as part files or as a single JSON document. Both formats have one course per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.ranking import with_running_total
from cohortwise.session import new_work_dir
from cohortwise.sources import files, records, schemas, versions

_DESCRIPTIONS_FILE = "descriptions.json"
_HEAD = b'{"programs": [], "courses": [\n'
_TAIL = b"]}\n"


def write_description_parts(courses: DataFrame, path: str) -> int:
    """Publish the courses as JSON Lines and return the row count.

    Each task writes its own part file. Reading the files in name order yields the courses sorted by code.
    """
    return records.write_json(
        courses.orderBy(*courses.columns), path, schemas.DESCRIBED_COURSE
    )["rows"]


def write_descriptions(courses: DataFrame, path: str) -> int:
    """Publish the courses as a single JSON document sorted by code, and return the row count.

    Tasks sort and serialize in parallel. A file can have only one writer, so the part files are then concatenated.
    """
    spark = courses.sparkSession
    staging_dir = new_work_dir(courses.sparkSession, "descriptions")
    course_json = F.to_json(
        F.struct(*courses.columns).cast(schemas.DESCRIBED_COURSE),
        {"ignoreNullFields": "false"},
    )
    lines_df = courses.orderBy(*courses.columns).select(
        F.concat(F.lit(","), course_json)
    )
    row_count = records.publish_version(lines_df, staging_dir, DataFrameWriter.text)[
        "rows"
    ]
    with versions.publishing(spark, path) as version_dir:
        part_paths = records.list_data_files(
            spark, versions.resolve(spark, staging_dir)
        )
        files.concatenate(
            spark,
            f"{version_dir}/{_DESCRIPTIONS_FILE}",
            part_paths,
            _HEAD,
            _TAIL,
            skip=len(","),
        )
    return row_count


def read_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read the courses published by ``write_descriptions``, adding ``position`` and ``program_count`` columns."""
    file_path = f"{versions.resolve(spark, path)}/{_DESCRIPTIONS_FILE}"
    header = files.read_prefix(
        spark, file_path, lambda prefix: "\n" in prefix
    ).partition("\n")[0]
    program_count = F.json_array_length(
        F.get_json_object(F.lit(header + _TAIL.decode()), "$.programs")
    )
    course = F.from_json(
        F.ltrim("value", F.lit(",")),
        schemas.DESCRIBED_COURSE,
        {"maxStringLen": str(2**31 - 1)},
    )
    lines_df = spark.read.text(file_path).filter(
        ~F.col("value").isin(header, _TAIL.decode().strip())
    )
    normalized_course = course.cast(schemas.DESCRIBED_COURSE.lower())
    parsed_df = lines_df.select(
        normalized_course, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    numbered_df = with_running_total(
        parsed_df.toDF("course", "split", "line"),
        "position",
        F.lit(1),
        "line",
        F.col("split"),
    )
    return numbered_df.select(
        "course.*", F.col("position").cast("int"), program_count.alias("program_count")
    )
