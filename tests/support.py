"""Helpers for building small test datasets and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reviewtally.sources.streams import open_feed
from reviewtally.statements import get_job_sql

EPOCH = datetime(1970, 1, 1)
# Start time of test feeds, in Unix epoch seconds.
START_EPOCH_SECONDS = 1_721_008_800

_SPEC_TYPE = pa.struct(
    {"color": pa.string(), "memory_gb": pa.int32(), "screen_in": pa.float64()}
)
ARROW_SCHEMAS = {
    "stored_reviews": pa.schema(
        {
            "object_id": pa.string(),
            "comment_id": pa.int64(),
            "reference_name": pa.string(),
            "time_stamp": pa.int32(),
            "crawled_at": pa.timestamp("us"),
            "score": pa.int32(),
            "body": pa.string(),
            "price": pa.decimal128(10, 2),
            "is_mobile": pa.bool_(),
            "tags": pa.list_(pa.string()),
            "spec": _SPEC_TYPE,
        }
    ),
    "feed_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "received_at": pa.timestamp("us"),
            "raw_line": pa.string(),
        }
    ),
    "brand_rules": pa.schema(
        {"priority": pa.int64(), "brand": pa.string(), "aliases": pa.list_(pa.string())}
    ),
    "title_labels": pa.schema(
        {"reference_name": pa.string(), "checked_brand": pa.string()}
    ),
}


def epoch_to_datetime(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def make_review_rows(reviews: Iterable[dict]) -> list[dict]:
    """Build review rows with sequential default object IDs. Other omitted fields become null when loaded."""
    return [
        {"object_id": f"{index:024x}", **review} for index, review in enumerate(reviews)
    ]


def make_feed_rows(lines: Iterable[tuple[float, str]]) -> list[dict]:
    """Build feed rows with sequential IDs from (seconds after START_EPOCH_SECONDS, text) pairs."""
    return [
        {
            "line_id": line_id,
            "received_at": epoch_to_datetime(START_EPOCH_SECONDS + offset),
            "raw_line": text,
        }
        for line_id, (offset, text) in enumerate(lines)
    ]


def _from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return _from_arrow(spark, pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]))


def make_reviews_df(spark: SparkSession, reviews: Iterable[dict]) -> DataFrame:
    return make_table_df(spark, "stored_reviews", make_review_rows(reviews))


def make_df_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return _from_arrow(
        spark, pa.table({name: list(values) for name, values in columns.items()})
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table's rows round-robin to three Parquet files. Omitted tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for file_index in range(3):
            table = pa.Table.from_pylist(tables.get(name, [])[file_index::3], schema)
            pq.write_table(
                table, data_dir / f"{name}.parquet" / f"{file_index}.parquet"
            )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str = "stored_reviews") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9e}"
        return repr(value) if isinstance(value, list | dict) else value

    rows = collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def run_reference_sql(job: Callable, data_dir: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB against the tables in data_dir."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in ARROW_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(get_job_sql(job)).to_arrow_table()


def assert_matches_reference_sql(
    result_df: DataFrame, job: Callable, data_dir: str
) -> None:
    actual = result_df.toArrow()
    expected = run_reference_sql(job, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected), f"on {data_dir}"


def list_data_files(directory: Path) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = output_dir / "progress" / "stream" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class Inbox:
    """An input directory where tests write Parquet files for a streaming file source."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, table_name: str = "feed_lines"
    ):
        self._spark = spark
        self._schema = ARROW_SCHEMAS[table_name]
        self.folder = base_dir / "inbox"
        self.folder.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / f".{file_index}"
        pq.write_table(pa.Table.from_pylist(rows, self._schema), staging_path)
        staging_path.rename(self.folder / f"{file_index}.parquet")

    def feed(self) -> DataFrame:
        return open_feed(self._spark, str(self.folder))
