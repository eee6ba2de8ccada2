"""Test helpers for order-insensitive table comparison and running SQL on Parquet tables."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-7, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the input (``read``) and output (``written``) records of jobs run inside the block."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, column in zip(table.schema.names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}[{i}]": pc.list_element(column, i) for i in range(max_length)
            }
        else:
            columns[name] = column

    # Sort by non-float columns first, so that rounding differences cannot misalign rows.
    float_cols = {
        n: pc.round(c, 5) for n, c in columns.items() if pa.types.is_floating(c.type)
    }
    sort_keys = pa.table(
        {n: c for n, c in columns.items() if n not in float_cols} | float_cols
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
    )
    return pa.table(columns).take(indices)
