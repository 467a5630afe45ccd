"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "position_reports": (
        "seq bigint, time_s int, vid bigint, spd int, xway int, lane int, dir int, seg int, pos int"
    ),
    "report_lines": "seq bigint, file_name string, line string",
    "vehicles": "vid bigint, vehicle_class string",
    "speed_zones": (
        "zone_id bigint, window_s int, speed_limit int, start_segment int, end_segment int"
    ),
    "road_segments": (
        "segment_id bigint, xway int, dir int, seg int, speed_limit int, district string, "
        "has_depot boolean"
    ),
    "road_links": "from_segment_id bigint, to_segment_id bigint",
    "incident_log": "incident_id bigint, xway int, dir int, seg int, start_s int, end_s int",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [column.split()[0] for column in schema.split(",")]


def read_table_at(
    spark: SparkSession, path: str, name: str = "position_reports"
) -> DataFrame:
    """Read a Parquet table or folder, selecting only the columns in ``SCHEMAS[name]``."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).selectExpr(*column_names(schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table_at(spark, f"{data_dir}/{name}.parquet", name)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed position reports. ``seq`` is a unique arrival sequence number."""
    return read_table(spark, data_dir, "position_reports")


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the text feed, with their source file and arrival order."""
    return read_table(spark, data_dir, "report_lines")
