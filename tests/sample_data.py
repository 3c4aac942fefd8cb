"""Small test tables. All values are synthetic, including the malformed CSV content."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillcast import schemas
from tillcast.schemas import COLUMN_TYPES, CSV_HEADERS, FILE_LAYOUTS, TableSpec

LAYOUTS = (
    schemas.STORE_DAYS,
    schemas.STORES,
    schemas.FUTURE_DAYS,
    schemas.DAY_UPDATES,
    schemas.UPLOADS,
    schemas.UPLOAD_ROWS,
    schemas.CSV_FILES,
)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
Rows = Iterable[Mapping[str, Any]]


def day(number: int) -> date:
    """Return the date for a 1-based day number. Day 1 is a Monday."""
    return date(2014, 12, 1) + timedelta(days=number - 1)


def make_timestamp(number: int, hour: int = 20) -> datetime:
    return datetime(2014, 12, 1, hour, tzinfo=UTC) + timedelta(days=number - 1)


def report(
    row_id: int, store: int, number: int, sales: int | None, **overrides: Any
) -> dict:
    """Build a sales report for day ``number``, with valid defaults for unspecified fields."""
    return {
        "row_id": row_id,
        "store": store,
        "day_of_week": day(number).isoweekday(),
        "sale_date": day(number),
        "sales": sales,
        "customers": 100,
        "is_open": 1,
        "promo": 0,
        "state_holiday": "0",
        "school_holiday": 0,
        "received_at": make_timestamp(number),
        **overrides,
    }


def to_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``, filling missing columns with nulls."""
    schema = pa.schema((name, ARROW_TYPES[COLUMN_TYPES[name]]) for name in spec.columns)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows))


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for spec in LAYOUTS:
        table = to_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


# Boundary values for every threshold, integer limits, and edge-case strings.
EDGE_CASE_SALES = [
    None,
    -(2**31),
    -2,
    -1,
    0,
    0,
    6,
    7,
    402,
    403,
    2000,
    40000,
    40001,
    2**31 - 1,
]
EDGE_CASE_CUSTOMERS = [None, -5, 0, 0, 1, 100, 6999, 7000, 2**31 - 1]
EDGE_CASE_FLAGS = [None, -1, 2]
EDGE_CASE_STRINGS = [None, "", " a", "A", "0.0", "None", "nan", "it's \\ \""]
EDGE_CASE_STRINGS += ["é", "e\u0301", "～", "🎉"]
EDGE_CASE_CSV_FIELDS = [
    "",
    "NA",
    " NaN ",
    "7.0",
    "7.5",
    "1e3",
    "0x1F",
    "-3",
    "99999999999",
    "2014-02-30",
]
EDGE_CASE_CSV_FIELDS += ["2014-2-3", "1,5", 'say "hi", ok', "\t4", "٣"]
HOT_STORE = 7
STORE_IDS = [-70, 0, 1, 2, 3, HOT_STORE, 63, 64, 2**40]


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with dirty data. One (store, day) key has over a third of the history."""
    rng = random.Random(seed)

    def maybe_edge_case(edge_cases: list, default: Any) -> Any:
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    def make_dirty_report(row_id: int, store: int, number: int) -> dict:
        return report(
            row_id,
            store,
            number,
            maybe_edge_case(EDGE_CASE_SALES, rng.randrange(500, 9000, 50)),
            customers=maybe_edge_case(EDGE_CASE_CUSTOMERS, rng.randrange(200, 900)),
            day_of_week=maybe_edge_case([None, 0, 7], day(number).isoweekday()),
            is_open=maybe_edge_case(EDGE_CASE_FLAGS, int(rng.random() < 0.8)),
            promo=maybe_edge_case(EDGE_CASE_FLAGS, rng.randrange(2)),
            state_holiday=maybe_edge_case(
                EDGE_CASE_STRINGS if number < 45 else ["late"], rng.choice("000ab")
            ),
            school_holiday=maybe_edge_case(EDGE_CASE_FLAGS, rng.randrange(2)),
            received_at=make_timestamp(
                number + rng.choice([0, 0, 1, 2, 30]), rng.choice([0, 23])
            ),
        )

    def make_skewed_report(
        row_id: int, first_day: int, last_day: int, hot_day: int
    ) -> dict:
        if rng.random() < 0.35:
            return make_dirty_report(row_id, HOT_STORE, hot_day)
        return make_dirty_report(
            row_id, rng.choice(STORE_IDS), rng.randint(first_day, last_day)
        )

    def make_store_row(store: int) -> dict:
        return {
            "store": store,
            "store_type": rng.choice(["a", "a", "b", *EDGE_CASE_STRINGS]),
            "assortment": rng.choice(["a", "c", *EDGE_CASE_STRINGS]),
            "competition_distance": rng.choice(
                [None, math.nan, 0.0, 120.5, 3000.0, 75000.0]
            ),
            "competition_since_month": rng.choice([None, 1, 1, 12, 13]),
            "competition_since_year": rng.choice([None, 1899, 2014, 2015, 2015]),
            "promo2": rng.choice([None, 0, 1, 1, 1, 2]),
            "promo2_since_week": rng.choice([None, 1, 3, 50, 53]),
            "promo2_since_year": rng.choice([None, 2013, 2014, 2015]),
            "promo_interval": rng.choice(["Jan,Apr,Jul,Oct", None, *EDGE_CASE_STRINGS]),
        }

    def make_csv_file(file_id: int) -> dict:
        kind = list(FILE_LAYOUTS)[file_id % 4]
        columns = [name for name in FILE_LAYOUTS[kind].columns if rng.random() > 0.02]
        rng.shuffle(columns)
        defaults = {
            "int": "3",
            "bigint": str(rng.randrange(5)),
            "double": "-2.25",
            "string": "a",
        }
        records = [[*(CSV_HEADERS[name] for name in columns), "Note"]]
        for _ in range(rng.choice([0, 1, 3, 12])):
            fields = [
                defaults.get(COLUMN_TYPES[name], "2016-02-29") for name in columns
            ] + ["a, b"]
            if rng.random() < 0.4:
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
            records.append(
                maybe_edge_case(
                    [fields[1:], [*fields, ""], records[0], [], [" "]], fields
                )
            )

        def quote_field(text: str) -> str:
            skip_quoting = not set(text) & set(',"') and rng.random() < 0.9
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        eol = rng.choice(["\n", "\r\n"])
        body = eol.join(
            ",".join(map(quote_field, fields)) for fields in records
        ) + rng.choice(["", eol])
        return {
            "file_id": file_id,
            "kind": maybe_edge_case([None, "History"], kind),
            "file_name": f"{kind}.csv",
            "arrived_at": make_timestamp(rng.randrange(3)),
            "body": maybe_edge_case(
                [None, "", "\ufeff", "\ufeff" + body, eol + body], body
            ),
        }

    history = [
        make_skewed_report(row_id, 1, 55, 20)
        for row_id in rng.sample(range(-50, 2000), 700)
    ]
    history += [
        report(5000, 4, 3, 700),
        report(5001, 5, 60, None),
        report(5002, 6, 9, 0),
    ]
    updates = [
        {**row, "update_id": update_id, "updated_at": row["received_at"]}
        for update_id in range(120)
        for row in [
            make_skewed_report(
                rng.choice(history[:60])["row_id"] + rng.randrange(2), 1, 70, 20
            )
        ]
    ]
    return {
        "store_days": history,
        "stores": [
            *(make_store_row(store) for store in [*STORE_IDS[1:], 5, 6, 99]),
            {**make_store_row(4), "competition_distance": math.inf},
        ],
        "future_days": [
            *(
                {**make_skewed_report(0, 53, 68, 58), "future_id": i}
                for i in range(150)
            ),
            {**report(0, 1234, 60, None), "future_id": 1000},
        ],
        "day_updates": [*updates, *updates[:10]],
        "uploads": [
            {"upload_id": i, "requested": requested, "uploaded_at": make_timestamp(70)}
            for i, requested in enumerate(
                ["preview", "download", "Preview", None, "preview"]
            )
        ],
        "upload_rows": [
            {
                **make_skewed_report(0, 70, 80, 75),
                **make_store_row(1),
                "upload_id": upload_id,
                "row_no": 3 * i,
            }
            for upload_id in (0, 1, 2, 3, 9)
            for i in rng.sample(range(40), 25)
        ],
        "csv_files": [make_csv_file(file_id) for file_id in range(120)],
    }
