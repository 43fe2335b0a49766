"""Test helpers for building inputs, querying test datasets and comparing results."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.session import temporary_settings
from skyledger.sources.datasets import DATASETS
from skyledger.sources.tables import Warehouse

START = datetime(2024, 1, 1)


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet datasets in ``folder``."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql).to_arrow_table()


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from mappings or tuples. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00."""
    return START + timedelta(hours=hours)


def observation(hour: int, city: str = "Ash", load: float = 1000, **values) -> dict:
    """Build an observation row with timestamp ``at(hour)`` and ingestion time ``at(load)``."""
    row = {
        "city": city,
        "country": "Elm",
        "latitude": 10.0,
        "longitude": 20.0,
        "timestamp": at(hour),
        "date": at(hour).date(),
        "hour_of_day": at(hour).hour,
        "precipitation": 0.0,
        "wmo_weather_code": 0,
        "weather_description": "Clear sky",
        "heat_index_category": "unknown",
        "wind_category": "unknown",
        "ingested_at": at(load),
        **values,
    }
    return {**row, "is_rainy_hour": row["precipitation"] > 0}


def observations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.OBSERVATION_SCHEMA, rows)


def record(hour: int = 0, city: str = "Ash", fetched: float = 1000, **values) -> dict:
    """Build a raw record with timestamp ``at(hour)`` and fetch time ``at(fetched)``."""
    location = {"city": city, "country": "Elm", "latitude": 10.0, "longitude": 20.0}
    return {
        "batch_id": 1,
        "fetched_at": at(fetched),
        **location,
        "timestamp": f"{at(hour):%Y-%m-%dT%H:%M}",
        **values,
    }


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, schemas.BATCHED_RECORD_SCHEMA, rows)


def attempt(
    position: int,
    attempt_number: int = 1,
    status: int | None = 200,
    body: str | None = None,
    **values,
) -> dict:
    """Build an HTTP attempt log row for run 1."""
    request = {"run_id": 1, "list_position": position, "attempt": attempt_number}
    return {
        **request,
        "received_at": at(attempt_number),
        "http_status": status,
        "body": body,
        **values,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_table(table: pa.Table) -> pa.Table:
    # Round float columns and sort by them last so floating-point error does not affect row order.
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pa.array(np.round(table[name].to_numpy().clip(-1e100, 1e100), 7))
        for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, wanted {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        matches = pc.fill_null(pc.equal(actual_col, expected_col), False).to_numpy()
        matches = (
            matches
            | pc.and_(pc.is_null(actual_col), pc.is_null(expected_col)).to_numpy()
        )
        if pa.types.is_floating(actual_col.type):
            matches = matches | np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, atol=1e-9
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            not mismatches.size
        ), f"{name}: got {actual.take(mismatches).to_pylist()}, wanted {expected.take(mismatches).to_pylist()}"


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping | Sequence]
) -> None:
    """Assert that rows match in any order. ``expected`` is a DataFrame or rows accepted by ``make_dataframe``."""
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else make_arrow_table(actual.schema, expected)
    )
    assert_tables_equal(actual.toArrow(), expected_table)


def list_data_files(warehouse: Warehouse) -> set[Path]:
    """Return all Parquet files in the warehouse, including superseded ones."""
    return set(Path(warehouse.location).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each physical plan node whose name contains ``node_name``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    values, nodes = [], [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node_name in node.nodeName() and node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
    return values


def collect_file_scans(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[str, int]]:
    """Run ``action`` and return the description and output row count of each non-empty file scan."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in to_list(store.executionsList())
        }

    previous_ids, scans = get_execution_ids(), []
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        action()
    for execution_id in sorted(get_execution_ids() - previous_ids):
        metric_values = {
            pair._1(): pair._2()
            for pair in to_list(store.executionMetrics(execution_id).toSeq())
        }
        for node in to_list(store.planGraph(execution_id).allNodes()):
            if re.match("FileScan|BatchScan", node.desc()):
                (accumulator_id,) = (
                    m.accumulatorId()
                    for m in to_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                scans.append(
                    (
                        node.desc(),
                        int(metric_values.get(accumulator_id, "0").replace(",", "")),
                    )
                )
    return [scan for scan in scans if scan[1]]
