"""Helpers for reading, writing and comparing small tables outside Spark."""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from foldwise.sources.tables import Inputs

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables. `str()` returns its path, so it can be passed as a job's source."""

    folder: Path

    def __str__(self) -> str:
        return str(self.folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def frame(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    def records(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def write(self, name: str, rows: Sequence | pa.Table) -> "Tables":
        """Write tuples or dicts to Parquet using the table's declared schema. Arrow tables are written as is."""
        if not isinstance(rows, pa.Table):
            fields = [
                field.replace("`", "").split()
                for field in Inputs().schema(name).split(", ")
            ]
            schema = pa.schema(
                {column: _ARROW_TYPES[data_type] for column, data_type in fields}
            )
            row_dicts = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in rows
            ]
            rows = pa.Table.from_pylist(row_dicts, schema)
        pq.write_table(rows, self.folder / f"{name}.parquet")
        return self

    def query(self, sql: str) -> pa.Table:
        """Run a DuckDB query with each table registered as a view."""
        with duckdb.connect() as connection:
            for file in self.folder.glob("*.parquet"):
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            return connection.sql(sql).to_arrow_table()


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(file, float_precision="round_trip")
            for file in sorted(folder.glob("*.csv"))
        ]
    )


def collect_to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_rows_equal(
    actual_df: DataFrame,
    expected: pa.Table | Sequence[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that rows match, ignoring order: floats within a tolerance, nulls and all other values exactly."""
    actual = actual_df.toArrow()
    if isinstance(expected, pa.Table):
        assert [(field.name, field.type) for field in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
    else:
        row_dicts = [
            dict(zip(actual.column_names, row, strict=True)) for row in expected
        ]
        expected = pa.Table.from_pylist(
            row_dicts, pa.schema([(field.name, field.type) for field in actual.schema])
        )
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_array_equal(
                actual[name].is_null(), expected[name].is_null(), f"nulls of {name}"
            )
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol,
                atol,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name
