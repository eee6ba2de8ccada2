"""Load the input tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from cabstand import schema

# Tables with a fixed schema. For others, such as the day features, the schema is inferred.
TABLE_SCHEMAS = {
    "trips": schema.TRIPS,
    "trip_feed": schema.TRIP_FEED,
    "new_trips": schema.NEW_TRIPS,
    "trip_csv": schema.CSV_LINES,
    "new_trip_csv": schema.CSV_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))
