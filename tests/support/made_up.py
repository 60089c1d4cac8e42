"""Small test tables with missing values, ties, duplicates and edge-case strings.

All rows and files are synthetic, including the deliberately malformed CSV records.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firstlook.sources import schemas
from firstlook.sources.tables import LAYOUTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "world",
    "World ",
    "",
    "NA",
    "Île d'Or, Sud",
    "Zed",
    "Ａ",
    "\U0001f3e0",
]

LISTING_HEADER = ",".join(schemas.LISTING_FILES.columns)
EPIDEMIC_HEADER = ",".join(schemas.EPIDEMIC_DAYS.columns)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty and omitted fields are null."""
    for name in LAYOUTS:
        write_part_files(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_part_files(
    folder: Path, table_name: str, rows: list[dict], n_parts: int = 3
) -> None:
    """Distribute rows round-robin across Parquet part files, or write one file if there are no rows."""
    for part in range(n_parts if rows else 1):
        write_table(folder / f"{part}.parquet", table_name, rows[part::n_parts])


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows as one Parquet file with the schema of the named table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in LAYOUTS[table_name].types.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write each file as UTF-8 without newline translation."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    archives = {
        "listing_files": LISTING_FILES,
        "crime_files": CRIME_FILES,
        "epidemic_files": EPIDEMIC_FILES,
        "share_price_files": SHARE_PRICE_FILES,
    }
    return {
        "listings": _generate_listings(rng),
        "crime_months": _generate_crime_months(rng),
        "epidemic_days": _generate_epidemic_days(rng),
        "epidemic_updates": _generate_epidemic_updates(rng),
    } | {
        name: [
            {"file_name": file_name, "content": content}
            for file_name, content in files.items()
        ]
        for name, files in archives.items()
    }


def _generate_listings(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "id": 10**10 + 3 * i,
            "name": choice(
                [None, "null", " NA", "NaN", "N/A", 'a "b",\nc\\', *EDGE_CASE_NAMES]
            ),
            "host_id": choice([None, 7, 7, 7, i // 2, 1000 + i]),
            "host_name": choice([None, *EDGE_CASE_NAMES]),
            "neighbourhood_group": choice([None, "North", "North", "South", "south"]),
            "neighbourhood": choice(
                [None, *["Quillmere"] * 5, "quillmere", *EDGE_CASE_NAMES]
            ),
            "latitude": choice(
                [None, math.nan, *(round(rng.uniform(-0.02, 0.02), 4),) * 9]
            ),
            "longitude": choice(
                [None, math.nan, *(round(rng.uniform(-0.03, 0.02), 3),) * 9]
            ),
            "room_type": choice(
                [None, "Entire home", "Entire home", "entire home", "Shared room"]
            ),
            "price": choice(
                [None, 0, 50, 50, 60, rng.randrange(200), 2 ** rng.randrange(20)]
            ),
            "minimum_nights": choice([None, 2]),
            "number_of_reviews": rng.randrange(16),
            "last_review": choice([None, "2020-02-29", "2018-11-04", "1999-12-31"]),
            "reviews_per_month": choice(
                [None, math.nan, 0.25, 0.35, -0.75, 2.675, rng.random()]
            ),
            "calculated_host_listings_count": choice([None, 1, 1, 2]),
        }
        for i in range(400)
    ]
    tied_fields = {"neighbourhood_group": "East", "room_type": "Loft", "price": 700}
    rows += [
        {"id": -5, "neighbourhood": "Twin A", **tied_fields},
        {"id": 0, "neighbourhood": "Twin B", **tied_fields},
        {"id": 1, "neighbourhood": "Unpriced", "neighbourhood_group": "West"},
    ]
    rows += [rows[0]] * 200 + rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def _generate_crime_months(rng: random.Random) -> list[dict]:
    rows = []
    for area, years in {
        3: range(2015, 2020),
        1: [2014, 2015, 2017],
        -2: [2019],
        9: [2001],
    }.items():
        null_rates = {
            name: rng.choice([0, 0, 0.1, 0.7, 1]) for name in schemas.CRIME_COUNTS
        }
        null_rates[schemas.HOMICIDES] = {3: 0.05, 1: 0, -2: 0, 9: 1}[area]
        null_rates[schemas.VEHICLES_RECOVERED] = 1 if area == 9 else 0.2
        for year in years:
            for month in range(1, 13):
                counts = {
                    name: (
                        None if rng.random() < rate else rng.randrange(9) * (area != -2)
                    )
                    for name, rate in null_rates.items()
                }
                if year == 2015 or rng.random() > 0.08:
                    constants = {"roubo_banco": 7, "roubo_taxi": None}
                    rows.append(
                        {"area_id": area, "vano": year, "mes": month}
                        | counts
                        | constants
                    )
    return rng.sample(rows, len(rows))


def _generate_measures(rng: random.Random, day: int) -> dict:
    defaults = {
        "total_cases": 3.0 * day,
        "new_cases": 3.0,
        "total_deaths": day // 9,
        "new_deaths": 0,
    }
    return {
        name: rng.choice([None, math.nan, -2, 0, rng.randrange(40), *[value] * 5])
        for name, value in defaults.items()
    }


def _generate_epidemic_days(rng: random.Random) -> list[dict]:
    rows = [
        {
            "iso_code": rng.choice([None, "XYZ"]),
            "location": location,
            "date": schemas.EXPORT_DATE - timedelta(days=60 - day),
            **_generate_measures(rng, day),
        }
        for location in ["World", *EDGE_CASE_NAMES]
        for day in range(rng.randrange(30), rng.choice([45, 61, 61, 61]))
        if rng.random() > 0.1
    ]
    rows += [
        {"location": "Silent", "date": schemas.EXPORT_DATE},
        {
            "location": "Spared",
            "date": date(2020, 3, 1),
            "new_cases": 0,
            "new_deaths": 0,
        },
    ]
    return rng.sample(rows, len(rows))


def _generate_epidemic_updates(rng: random.Random) -> list[dict]:
    invalid_dates = [
        None,
        "",
        "2020-06-31",
        "2020-7-1",
        " 2020-07-20",
        "2020-07-20\n",
        "today",
    ]
    rows = []
    for update_id in rng.sample(range(300), 300):
        release_day = rng.choice([21, 22, 23, 25, 26])
        day = date(2020, 7, release_day) - timedelta(
            days=rng.choice([0, 1, 1, 2, 5, 30, 70])
        )
        rows.append(
            {
                "update_id": update_id,
                "published_at": datetime(2020, 7, release_day, rng.choice([0, 12, 23])),
                "withdrawn": rng.random() < 0.25,
                "iso_code": rng.choice([None, "NEW"]),
                "location": rng.choice(
                    [None, "World", "Newland", "Zed", "Zed", *EDGE_CASE_NAMES]
                ),
                "date": (
                    rng.choice(invalid_dates) if rng.random() < 0.1 else day.isoformat()
                ),
                **_generate_measures(rng, 70),
            }
        )
    # A future-dated record is the latest for one release and is then withdrawn.
    # One release day has no valid updates.
    future_record = {"location": "Zed", "date": "2021-01-01", "total_deaths": 1.0}
    rows += [
        {
            "update_id": 301,
            "published_at": datetime(2020, 7, 22, 1),
            "withdrawn": False,
            **future_record,
        },
        {
            "update_id": 300,
            "published_at": datetime(2020, 7, 23, 1),
            "withdrawn": True,
            **future_record,
        },
        {
            "update_id": 302,
            "published_at": datetime(2020, 7, 24, 1),
            "withdrawn": False,
        },
    ]
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def make_listing_record(**overrides: object) -> str:
    """Build a listing CSV record from valid defaults and the given raw field overrides."""
    defaults = (
        "1,Loft,7,Ana,North,Quillmere,1.5,-2.25,Entire home,90,2,3,2020-02-29,0.5,1,365"
    )
    record = dict(zip(schemas.LISTING_FILES.columns, defaults.split(","))) | overrides
    return ",".join(map(str, record.values()))


LISTING_FILES = {
    "plain.csv": "\n".join(
        [
            LISTING_HEADER,
            make_listing_record(),
            make_listing_record(),
            "",
            make_listing_record(
                id=2, name='"a, ""b""\r\n\nc\\"', price='"NA"', neighbourhood="Zed"
            ),
            make_listing_record(
                id='"3"', name='""""', host_name='""', room_type="null", price=4000
            ),
            make_listing_record(
                id="-0004", name=" NA ", host_name="back\\", latitude=7, last_review=""
            ),
            make_listing_record(
                id=5, name="lone\rreturn   温馨", neighbourhood="N/A", price=0
            ),
            make_listing_record(
                id=6, neighbourhood="Top", price=700, availability_365='""'
            ),
            make_listing_record(
                id=7, neighbourhood="Top", price=4000, neighbourhood_group="South"
            ),
        ]
    ),
    "bad [1] + 50% é.csv": "\r\n".join(
        [
            "\N{BOM}" + LISTING_HEADER,
            make_listing_record(id=8, name='"ends with a break\r\n"'),
            make_listing_record() + ",extra",
            "9,short",
            " ",
            '""',
            "",
            make_listing_record(id="NA"),
            make_listing_record(id='""', price="+5"),
            make_listing_record(price="1.0", last_review="2019-02-29"),
            make_listing_record(last_review="2020-2-3"),
            make_listing_record(latitude="1e3"),
            make_listing_record(longitude=".5"),
            make_listing_record(host_id="1" * 19),
            make_listing_record(price="١"),
            make_listing_record(price='"5\n"'),
            make_listing_record(id="9" * 18, host_id="NaN", latitude="NaN"),
            "",
            "",
        ]
    ),
    "header_only.csv": LISTING_HEADER,
    "few_columns.csv": '\n"price",id\n10,11\n12,\nx,\n',
}

CRIME_FILES = {
    "a.csv": (
        "vano,mes,hom_doloso,roubo_veiculo,furto_veiculos,recuperacao_veiculos,roubo_em_coletivo\n"
        "1995,2,831,1,2,NA,4\n1995,1,831,1,,1,5\n2015,7,272,2,1,1,\n2015,6,272,2,1,0,6\n"
        "2015,6,300,0,0,1,7\n2015,8,,0,0,1,8\n2015,9,many,0,0,1,8\n,9,1,0,0,1,8\n"
    ),
    "b.csv": "hom_doloso,dano_publico,mes,vano\r\n1,null,1,2000\r\n31,5,2,2000",
    "c.csv": "mes,vano,roubo_veiculo,furto_veiculos,recuperacao_veiculos\n1,2000,0,0,3\n",
    "d.csv": "vano,mes,hom_doloso\n2000,1,0\n2000,1,0\n",
    "only_bad.csv": "vano,mes\n2000\n",
}

EPIDEMIC_FILES = {
    "part_B.csv": (
        f"{EPIDEMIC_HEADER}\n"
        "W,World,2020-07-20,900.0,9.0,90.0,1.0\n"
        'A,"Île, d\'Or",2020-02-26,1,3,0,0\nA,"Île, d\'Or",2020-02-27,1,1,0,-4\n'
        'A,"Île, d\'Or",2020-03-18,9,1,2,2\nA,"Île, d\'Or",2020-07-20,50,1,7,100\n'
        "Z,Zed,2020-07-20,1,1,1,1\nZ,Zed,2020-07-20,2,2,2,2\n"
        "N,NA,2020-07-20,1,1,1,1\nQ,Quiet,2020-07-20,,,,\n"
    ),
    "part_a.csv": (
        "date,location,total_cases,total_deaths\n"
        "2020-07-20,Zed,50,NA\n2020-07-20,Zed,lots,3\n2020-06-31,Zed,1,1\n2020-07-20,zed ,50,7\n"
    ),
}

SHARE_PRICE_FILES = {
    "ONE.ZZ.csv": (
        "Date,Open,High,Low,Close,Adj Close,Volume\n2019-07-01,1.5,2,1,1.25,1.2,5000000000\n"
        "2019-07-03,null,null,null,null,null,null\n2019-07-04,1,3,1,2.5,NA,7\n"
        "2019-07-04,1,3,1,2.5,NA,7"
    ),
    "TWO.ZZ.csv": (
        '\N{BOM}Volume,Date,Open,High,Low,Close,"Adj Close"\r\n1,2020-02-29,1,2,3,4,5\r\n'
    ),
}
