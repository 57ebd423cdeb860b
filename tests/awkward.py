"""Small input tables with a high rate of edge cases. All data is synthetic and intentionally malformed."""

import datetime as dt
import math
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    HEADER,
    RECEIVED_AT,
    make_arrow_table,
    make_item,
    record,
    make_sheet_rows,
    make_zip,
)
from wastelens.schemas import RAW_COLUMNS
from wastelens.sources.tables import TABLE_SCHEMAS, table_path

DAYS = [
    "2023-12-31",
    "2024-02-26",
    "2024-02-29",
    "2024-03-03",
    "2024-03-04",
    "2024-04-02",
    "2024-04-26",
]
INVALID_DATES = [
    *(
        None,
        "",
        "n/a",
        "2024-03",
        " " * 10,
        "unreadable",
        "2024-02-30",
        "0000-00-00",
        "0000-01-01",
    ),
    *(
        " 2024-03-03",
        "2024-03-03\n",
        "\t2024-03-04\r",
        "2024-03-03 ",
        "2024-3-4",
        "2024-3-04 ",
        "2024-03-4T",
    ),
    *(
        "2024/03/03",
        "03/04/2024",
        "3/4/2024",
        "20240303",
        "2024-03-03T25:61:61",
        "２０２４-03-03",
        "2024-03-0🙁",
    ),
]
COLUMN_VALUES = {
    "id": [None, -(2**63), 2**63 - 1, *range(150)],
    "image_id": [None, "", "007", "img_1"],
    "date_collected": DAYS * 12 + INVALID_DATES,
    "label_date": DAYS * 10
    + ["0023-11-14", "2099-12-31", "2024-03-10"]
    + INVALID_DATES,
    "retailer_type": [None, "", "café", "CAFÉ", "corner shop", " corner  shop"],
    "retailer_detail": [
        *(
            None,
            "",
            "Tiny",
            "Tina",
            "Sample Grocers",
            "Simple Grocers",
            "sample grocer ",
            "Sample Groce🍎",
        ),
        *["Sample Grocer"] * 5,
    ],
    "food_type": [
        None,
        "",
        "perishable",
        "PERISHABLE",
        "perishable ",
        "READY-TO-EAT",
        "packaged",
        "shelf stable",
    ],
    "food_detail": [
        None,
        "",
        "?",
        "YOGURT",
        " yogurt",
        'rolls, "day old"',
        "борщ",
        "ｍ",
        "🍡",
        *["yogurt"] * 4,
    ],
    "label_type": [None, "", "safety", " Safety ", "\tsafety"],
    "label_language": [None, "", "À UTILISER AVANT", "à utiliser avant"],
    "approximate_dollar_value": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -2.5,
        0.125,
        1.005,
        2.5,
        2.75,
        3.0,
        450.0,
    ],
    "collection_lat": [None, math.nan, 0.0, 91.0, -0.0005, *[40.5004, 40.5014] * 5],
    "collection_long": [None, 0.0, -180.0, 181.0, *[-73.5004, -73.5014, -73.6] * 4],
    "label_explanation": [
        *(None, "", " \t", "?!", 'says "keep cold"', "code L7\\", "two\nlines"),
        "lid is faint. " * 1500,
    ],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)

    def make_random_item() -> dict:
        return make_item(
            **{name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
        )

    def make_csv_records(
        count: int, columns=RAW_COLUMNS, quote_all: bool = False
    ) -> list[str]:
        return [record(columns, quote_all, **make_random_item()) for _ in range(count)]

    raw_rows = [make_random_item() for _ in range(500)]
    raw_rows += (
        raw_rows[:30]
        + [dict.fromkeys(RAW_COLUMNS)] * 2
        + [make_item(id=900), make_item(id=901), make_item(id=901)]
    )
    timestamps = [
        dt.datetime(2024, 5, day, *time)
        for day in (1, 3, 4)
        for time in ((0, 0), (9, 15), (23, 59, 59))
    ]
    updates = [
        {
            "update_id": update_id,
            "sent_at": rng.choice(timestamps),
            "withdrawn": rng.random() < 0.2,
        }
        | make_random_item()
        for update_id in range(150)
    ]
    updates += updates[:10]
    updates += [
        {"update_id": n, "sent_at": timestamps[0], "withdrawn": False} | make_item(id=n)
        for n in (900, 901, 902)
    ]

    reordered_columns = ("bag_no", *reversed(RAW_COLUMNS[2:-1]), "id")
    files = {
        "plain.csv": [
            HEADER,
            *make_csv_records(40),
            "",
            " ",
            "1,2",
            record() + ",",
            record(id="tbd", collection_lat="3,49"),
        ],
        "tournée 2.csv": [
            ",".join(f'"{name}"' for name in reordered_columns),
            *make_csv_records(20, reordered_columns, quote_all=True),
        ],
        "twice.csv.csv": [HEADER, record(), record()],
        "header only.csv": [HEADER],
        "one column.csv": ["id", "1", "1234567890123456789", '""'],
        "no lines.csv": [],
        "LOUD.CSV": [HEADER, record()],
        "notes.txt": ["Nothing found today"],
    }
    almost_30_days = dt.timedelta(days=30, microseconds=-1)
    received_at_by_file = {
        "tournée 2.csv": RECEIVED_AT - dt.timedelta(microseconds=1),
        "notes.txt": RECEIVED_AT + almost_30_days,
    }
    file_rows, line_rows = make_sheet_rows(
        files,
        received_at_by_file | {"twice.csv.csv": RECEIVED_AT - dt.timedelta(days=9)},
    )
    file_rows.append(
        {"file_id": 50, "file_name": "no header.csv", "received_at": RECEIVED_AT}
    )
    line_rows += [
        {"file_id": 50, "line_no": 2, "line_text": record()},
        {"file_id": 99, "line_no": 1, "line_text": HEADER},
        {"file_id": 99, "line_no": 2, "line_text": record()},
    ]

    valid_zip = make_zip(
        {"finds.csv": "\r\n".join(files["plain.csv"]), "about.txt": "Nothing to add"}
    )
    zip_payloads = [valid_zip, valid_zip, None, b"", valid_zip[:-30]]
    factors = [
        {
            "factor_id": factor_id,
            "product": rng.choice([None, "", "Yogurt ", "yogurt", "БОРЩ"]),
            "valid_from": rng.choice(
                [None, dt.date(2024, 2, 29), dt.date(2024, 4, 1), dt.date(2030, 1, 1)]
            ),
            "kg_co2e_per_dollar": rng.choice(
                [None, math.nan, math.inf, factor_id / 8, factor_id / 16]
            ),
        }
        for factor_id in range(60)
    ]
    return {
        "waste_raw": raw_rows,
        "waste_updates": updates,
        "source_files": file_rows,
        "source_lines": line_rows,
        "source_archives": [
            {"archive_id": n, "archive_name": f"{n}.zip", "zip_bytes": payload}
            for n, payload in enumerate(zip_payloads)
        ],
        "emission_factors": factors,
    }


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
