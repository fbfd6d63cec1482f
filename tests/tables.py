"""Input tables for tests. All listings, addresses and malformed files here are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotline.sources.tables import HOME_TYPES, TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_PRICES = [
    None,
    "",
    " ",
    "$",
    "0",
    "$0.00",
    "-5",
    "-$5,000",
    "TBD",
    "450K",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "12f",
    "0x1p4",
    "€280000",
    "1-2",
    "١٢٣",
    "\t99",
    "99\n",
    "$1",
    "16777217",
    "4.5E+05",
    " $ 365,000 ",
    "+7500",
    ".5",
    "5.",
    "1,2,3$",
]
EDGE_CASE_DATES = [
    "",
    " ",
    "unknown",
    "2019",
    "2019-7",
    "2019-7-4",
    " 2003-03-31 ",
    "2021-02-30",
    "2020-02-29",
    "1900-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "3012-04-02",
    "20190315",
    "03/15/2019",
    "2018-11-04T23:30:00-08:00",
    "2018-11-04 at\nnoon",
    "2018-11T",
    "12019-01-01",
    "+2019-01-01",
    "1999-13-23",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "null",
    '36" doors',
    '"As is"',
    "a,b",
    "washer\\dryer",
    "ends\\",
    "one\ntwo",
    "one\r\ntwo",
    "lone\rreturn",
    "\n",
    "  padded  ",
    "#1 view",
    "Café 庭 🏡",
    '""',
]
# Delivery files covering duplicate names, nested paths, names Spark treats as hidden, and empty files.
NESTED_DELIVERIES = {
    "day=1/a.csv": "listing_id,price\n1,900\n",
    "day=2/a.csv": "listing_id,price\n2,$900\n",
    "_b.csv": "\ufefflisting_id\r\n3\r\n3,too long\r\n",
    "sub/a + 50% [x]/c.csv": "listing_id\n4",
    "_late/d.csv": "listing_id\n5\n",
    "nothing.csv": "",
}


def write_deliveries(source: Path, files: dict[str, str]) -> str:
    """Write ``files`` and a non-data ``_SUCCESS`` marker to the delivery directory of ``source``."""
    for name, content in {**files, "_SUCCESS": ""}.items():
        path = source / "listing_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(source)


def arrow_table(name: str, rows) -> pa.Table:
    """Build the input table ``name`` from dicts, filling missing columns with nulls."""
    fields = [
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_source(source_dir: Path, **rows) -> str:
    """Write all input tables to ``source_dir``; unspecified tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        if not (source_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                arrow_table(name, rows.get(name, [])), source_dir / f"{name}.parquet"
            )
    return str(source_dir)


def add_part(source_dir: Path, name: str, rows) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Stage and rename atomically so a running stream never reads a partially written file.
    pq.write_table(arrow_table(name, rows), source_dir / "arriving")
    (source_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def random_home(rng: random.Random) -> dict:
    """Generate a home with occasional edge cases in any field, skewed to ZIP 601 and 3 bed/2 bath."""

    def sample_value(typical, edge_cases):
        return typical if rng.random() < 0.85 else rng.choice(edge_cases)

    size = rng.choice([1500.0, float(rng.randrange(600, 4000, 50))])
    price = int(size * rng.uniform(100, 300)) // 5000 * 5000
    sold_date = date(1990, 1, 1) + timedelta(days=rng.randrange(12000))
    return {
        "price": sample_value(
            rng.choice([f"${price:,}", f"{price}.0"]), EDGE_CASE_PRICES
        ),
        "bed": sample_value(
            rng.choice([3.0, 3.0, 2.0, 4.0]), [*MISSING_VALUES, 0.0, -0.0, 9.0, 120.0]
        ),
        "bath": sample_value(rng.choice([2.0, 2.0, 1.0, 2.5]), [*MISSING_VALUES, 7.5]),
        "acre_lot": sample_value(
            rng.randrange(1, 200) / 100, [*MISSING_VALUES, 0.0, -1.0, 43560.0]
        ),
        "street": sample_value(
            f"{rng.randrange(900)} Elm St", ["1 Elm St, Apt 2", '"Elm" End', None]
        ),
        "city": sample_value(
            rng.choice(["Avon", "Brée", "Cole"]), [" BRÉE ", "Bree", "", " ", None]
        ),
        "state": sample_value(
            rng.choice(["Eastia", "Westia"]), [" EASTIA", "westia ", "", None]
        ),
        "zip_code": sample_value(
            rng.choice([601, rng.randrange(600, 640)]), [None, 0, 99999, -1]
        ),
        "house_size": sample_value(size, [*MISSING_VALUES, 0.0, -10.0, size * 10]),
        "prev_sold_date": sample_value(
            rng.choice([None, str(sold_date), str(sold_date)]), EDGE_CASE_DATES
        ),
    }


def random_delivery_csv(rng: random.Random, n_records: int) -> str:
    """Generate CSV with random column order, quoting, null token, line ending and malformed rows."""
    header = ["listing_id", *HOME_TYPES, "status"][: rng.choice([10, 11, 12])]
    rng.shuffle(header)
    null_token = rng.choice(["", "NA", "N/A", "NULL"])
    eol = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff", eol]))
    writer = csv.writer(
        buffer, lineterminator=eol, quoting=rng.choice([0, csv.QUOTE_ALL])
    )
    writer.writerow(header)
    for _ in range(n_records):
        record = {
            "listing_id": rng.choice([None, 7, 2**62 + 1, rng.randrange(999)]),
            **random_home(rng),
        }
        if record["zip_code"]:
            record["zip_code"] = rng.choice(["{:05}", "{}.0", " {} "]).format(
                record["zip_code"]
            )
        record["bed"] = rng.choice([record["bed"]] * 9 + ["3+"])
        values = (record.get(name) for name in header)
        fields = [
            null_token if value is None else str(value).replace("\n", " ")
            for value in values
        ]
        writer.writerows(
            rng.choice([[fields]] * 12 + [[fields] * 2, [fields[:4]], [fields + [1]]])
        )
        buffer.write(
            rng.choice([""] * 20 + [eol, f'7,"cut off, sorry{eol}', f" {eol}"])
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(eol)])


def make_edge_case_tables(
    seed: int = 1, n_listings: int = 700
) -> dict[str, list[dict]]:
    """Generate edge-case data for all input tables, enforcing only their key constraints."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, 0, 2**53 + 1, *rng.sample(range(1, 10**6), n_listings)]
    homes = [random_home(rng) for _ in ids]
    homes[10:40] = [homes[9]] * 30
    listings = [
        {"listing_id": listing_id, **home, "remarks": rng.choice(EDGE_CASE_TEXTS)}
        for listing_id, home in zip(ids, homes, strict=True)
    ]

    changed_ids = [*ids[:80], *range(-150, 0), *[ids[5]] * 100]
    changes = [
        {
            "change_id": change_id,
            "listing_id": rng.choice(changed_ids),
            "change_type": rng.choice(["new", "update", "update", "remove", "REMOVE"]),
            "changed_at": datetime(2025, 1, 1)
            + timedelta(hours=rng.randrange(0, 120, 7)),
            **random_home(rng),
        }
        for change_id in rng.sample(range(-100, 5000), 450)
    ]
    changes += [*rng.sample(changes, 40), *[changes[0]] * 50]
    rng.shuffle(changes)

    contents = [None, "", "\ufeff", "\n\n", "listing_id,price", "bed,bed,Bed\n1,2,3\n"]
    contents += [
        random_delivery_csv(rng, size) for size in (150, 30, 30, 20, 20, 10, 5)
    ]
    contents.append(contents[-1])

    def random_coords() -> dict:
        lat = rng.uniform(25, 49)
        lng = rng.uniform(-125, -67)
        return {
            "lat": rng.choice([lat] * 40 + MISSING_VALUES),
            "lng": rng.choice([lng] * 40 + MISSING_VALUES),
        }

    zip_coords = [{"zip": zip_code, **random_coords()} for zip_code in range(604, 636)]
    zip_coords += [
        {"zip": zip_code, "lat": 18.25, "lng": -66.75} for zip_code in (601, 602, 603)
    ]
    release_dates = [None, date(2025, 1, 1), date(2025, 2, 1)]
    return {
        "listings": listings,
        "listing_changes": changes,
        "listing_files": [
            {
                "file_id": file_id,
                "file_name": f"homes_{file_id}.csv",
                "content": content,
            }
            for file_id, content in enumerate(contents)
        ],
        "stores": [
            {"zip": zip_code}
            for zip_code in (602, 602, 603, None, None, 610, 615, 620, 638, 777)
        ],
        "zip_coords": zip_coords,
        "zip_revisions": [
            {
                "revision_id": revision_id,
                "zip": rng.choice([None, 601, *range(625, 645)]),
                "released_on": rng.choice(release_dates),
                **random_coords(),
            }
            for revision_id in rng.sample(range(-20, 500), 60)
        ],
    }
