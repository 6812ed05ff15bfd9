"""Builders for small test inputs. All names, cards and transactions are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillgate.schemas import FIELDS, TABLE_SCHEMAS

HEADER = ",".join(FIELDS)
BASE_TIMESTAMP = datetime(2024, 1, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_VALID_FIELDS = {
    "id": "1",
    "date": "2024-01-01 10:00:00",
    "client_id": "1",
    "card_id": "1",
    "amount": "$5.00",
    "use_chip": "Chip",
    "merchant_id": "7",
    "merchant_city": "Town",
    "merchant_state": "QA",
    "zip": "12345.0",
    "mcc": "5000",
    "errors": None,
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_raw_row(
    file_id: str = "7_1.csv",
    line_no: int = 1,
    arrived_at: datetime = BASE_TIMESTAMP,
    **overrides,
) -> dict:
    """Build a raw transaction row from defaults that pass all validation, then apply ``overrides``."""
    return (
        {"file_id": file_id, "line_no": line_no, "arrived_at": arrived_at}
        | _VALID_FIELDS
        | overrides
    )


def make_file_version(
    file_id: str, arrived_at: datetime, *row_overrides: dict
) -> list[dict]:
    """Build one version of a file, with one row per dict of overrides."""
    return [
        make_raw_row(file_id, line_no, arrived_at, **fields)
        for line_no, fields in enumerate(row_overrides, start=1)
    ]


def make_stored_row(**overrides) -> dict:
    return (
        _VALID_FIELDS
        | {
            "id": 1,
            "date": BASE_TIMESTAMP,
            "amount": 5.0,
            "zip": "12345",
            "reject_reason": "-",
        }
        | overrides
    )


def make_merchant(merchant_id: str, name: str = "Corner Shop") -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_name": name,
        "business_type": "Dry Goods",
        "merchant_state": "QA",
    }


def make_contact(merchant_id: str | None, email: str | None) -> dict:
    return {"merchant_id": merchant_id, "email": email}


def format_csv_cell(text: str, force_quotes: bool = False) -> str:
    return (
        '"' + text.replace('"', '""') + '"'
        if force_quotes or set(text) & set('",')
        else text
    )


def make_csv_line(**overrides) -> str:
    return ",".join(
        format_csv_cell(value or "") for value in (_VALID_FIELDS | overrides).values()
    )


def make_csv_file(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def upload_files(root: Path, files: dict[str, str | bytes]) -> None:
    for name, body in files.items():
        path = root / "rawFiles" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body if isinstance(body, bytes) else body.encode())
