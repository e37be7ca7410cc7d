"""Input tables for tests. All places, addresses and corrupted lines here are synthetic."""

import math
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadbeat.schema import MEASURES, SOURCE_FIELDS, TABLE_SCHEMAS
from tests.brute_force import geohash_at, centre_of

HOUR = timedelta(hours=1)
HEADER = ",".join(SOURCE_FIELDS).upper()
NORTH = "Kuzğın/İlmar, Öreya"
SOUTH = "Sâlın/İlmar, Öreya"
EMPTY = "Boş/İlmar, Öreya"


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables, empty unless rows are given, and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_reading(
    geohash: str | None, time: datetime | None, speed: int | None = 50, **overrides
) -> dict:
    """Build a reading with valid defaults and optional field overrides."""
    return {
        "date_time": time,
        "longitude": 20.5,
        "latitude": 10.25,
        "geohash": geohash,
        "minimum_speed": 5,
        "maximum_speed": 120,
        "average_speed": speed,
        "number_of_vehicles": 10,
        "source_file": "traffic_202101_00.csv",
    } | overrides


def make_geocode_response(
    geohash: str, time: datetime, *addresses: str | None, **overrides
) -> dict:
    """Build a geocoder response with one result per address."""
    results = [
        {"formatted_address": address, "place_type": "building"}
        for address in addresses
    ]
    return {"geohash": geohash, "fetched_at": time, "results": results} | overrides


def make_csv_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the `csv_lines` rows for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_sparse_tables() -> dict[str, list[dict]]:
    """Build non-empty tables in which nearly every field is null or empty."""
    time = datetime(2021, 1, 1)
    null_reading = {"source_file": "x"}
    located_reading = null_reading | {
        "geohash": "s3y0zj",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    return {
        "readings": [
            null_reading,
            null_reading,
            null_reading | {"geohash": "s3y0zh"},
            located_reading,
        ],
        "reading_updates": [{"update_id": 1, "received_at": time}] * 2,
        "csv_lines": make_csv_lines("traffic_202201_00.csv", ""),
        "geocodes": [
            make_geocode_response("s3y0zh", time, results=None),
            make_geocode_response("s3y0zj", time, ""),
        ],
        "geocode_updates": [make_geocode_response("", time, results=None, lookup_id=1)],
        "address_points": [{"point_id": 1}],
        "districts": [{"district": ""}],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small dataset covering edge cases and malformed input."""
    rng = random.Random(7)
    road_cells = [geohash_at(18_300 + step, 20_030 + step // 2) for step in range(12)]
    boundary_cells = [
        geohash_at(0, 9_000),
        geohash_at(32_767, 9_000),
        geohash_at(5, 32_767),
        geohash_at(6, 32_767),
    ]
    malformed = [
        None,
        "",
        "GEOHASH",
        road_cells[0].upper(),
        f" {road_cells[1]} ",
        road_cells[2][:5],
        f"{road_cells[3]}\n",
    ]
    geohashes = [*road_cells, *boundary_cells, *malformed, "ğ😀", "￿"]
    readings = _generate_readings(rng, road_cells + boundary_cells, geohashes)
    geocodes, geocode_updates = _generate_geocode_responses(
        rng, [g for g in geohashes if g is not None]
    )
    return {
        "readings": readings,
        "reading_updates": _generate_updates(rng, readings),
        "csv_lines": _files(road_cells),
        "geocodes": geocodes,
        "geocode_updates": geocode_updates,
        "address_points": _generate_address_points(rng, road_cells + boundary_cells),
        "districts": [
            {"district": name} for name in (NORTH, SOUTH, EMPTY, "O'Quote \"%_\\/X, Y")
        ],
    }


def _generate_readings(
    rng: random.Random, valid_cells: list[str], geohashes: list[str | None]
) -> list[dict]:
    # The time ranges span the Unix epoch, a leap day, DST transitions and year boundaries.
    start_dates = [
        (1969, 12, 31),
        (2020, 2, 29),
        (2020, 3, 7),
        (2020, 10, 31),
        (2020, 12, 31),
    ]
    start_dates += [(2021, 3, 13), (2021, 12, 31), (2022, 3, 12), (2022, 12, 31)]
    edge_case_files = [
        "",
        "../up.csv",
        "traffic_202213_00.csv",
        "traffic_202212_00.csv",
        "dosya ğ.csv",
    ]
    edge_case_coords = [None, 0.0, -0.0, 999.0, 90.0, -90.0, 180.0, 45.0, -1e-30]
    rows = []
    for geohash in geohashes:
        latitude, longitude = (
            centre_of(geohash) if geohash in valid_cells else (10.25, 20.5)
        )
        for start_date in start_dates:
            measures = {}
            for hour_offset in range(14):
                if not measures or rng.random() < 0.35:
                    measures = {name: rng.randint(1, 70) for name in MEASURES}
                    if rng.random() < 0.3:
                        edge_case_value = rng.choice(
                            [None, 0, -1, 255, 2**31 - 1, -(2**31)]
                        )
                        measures[rng.choice(MEASURES)] = edge_case_value
                for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 1, 3])):
                    time = datetime(*start_date, 18) + hour_offset * HOUR
                    time += timedelta(seconds=rng.choice([0] * 6 + [1800, 3599.999999]))
                    row = make_reading(
                        geohash,
                        time,
                        latitude=latitude,
                        longitude=longitude,
                        **measures,
                    )
                    row["source_file"] = f"traffic_{time:%Y%m}_00.csv"
                    if rng.random() < 0.1:
                        row["source_file"] = rng.choice(edge_case_files)
                    if rng.random() < 0.02:
                        row["date_time"] = None
                    if geohash not in valid_cells and rng.random() < 0.3:
                        row["latitude"], row["longitude"] = rng.choices(
                            edge_case_coords, k=2
                        )
                    rows.append(row)
    noon = datetime(2021, 5, 5, 12)
    rows += [
        make_reading("nolat", noon, latitude=None),
        make_reading("nan", noon, latitude=math.nan),
    ]
    rows += [
        make_reading("inf", noon, longitude=math.inf),
        make_reading("untimed", None),
    ]
    rows += [
        make_reading("halves", noon, latitude=None),
        make_reading("halves", noon, longitude=None),
    ]
    rows += [make_reading("huge", noon, 2**31 - 1, number_of_vehicles=2**31 - 1)] * 3
    rows += [
        make_reading("idle", noon.replace(year=y), number_of_vehicles=0)
        for y in (2021, 2022)
    ]
    rows += [row for row in rows if row["source_file"] == "traffic_202002_00.csv"]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random, readings: list[dict]) -> list[dict]:
    updates = []
    for i, row in enumerate(rng.choices(readings[:120], k=300)):
        event_time = (
            row["date_time"] and row["date_time"] + rng.choice([0, 0, 0, 900]) * HOUR
        )
        received_at = (event_time or datetime(2021, 1, 1)) + rng.choice(
            [-1, 2, 48, 49, 2000]
        ) * HOUR
        speed = rng.choice([None, 0, 20, 60, 90])
        overrides = {
            "date_time": event_time,
            "average_speed": speed,
            "received_at": received_at,
        }
        updates.append(row | overrides | {"update_id": i - 20})
    return updates + rng.choices(updates, k=60)


def _generate_geocode_responses(
    rng: random.Random, geohashes: list[str]
) -> tuple[list[dict], list[dict]]:
    valid_addresses = [
        f"Eski, Ana Rd. No:1, 70105 {NORTH}",
        f"Yeni, 70200 {SOUTH}",
        f"{NORTH} exit, {SOUTH}",
    ]
    edge_case_addresses = [
        None,
        "",
        valid_addresses[0].upper(),
        unicodedata.normalize("NFD", valid_addresses[1]),
        "Kuzgin/Ilmar, \tOreya",
        "12345 /,",
        "a/b, 123456 Upper/Lower/City ,  Land ",
        "12345/City, Land",
        "near O'Quote \"%_\\/X, Y",
        "Uzun " * 900 + SOUTH,
    ]
    fetch_times = [datetime(2020, 3, 7, 20) + n * HOUR / 2 for n in range(12)]
    fetch_times += [
        datetime(1960, 1, 1),
        datetime(2020, 12, 31, 23),
        datetime(2021, 6, 1),
    ]
    extra_geohashes = ["nolat", "untimed", "halves", "huge", "idle"]
    geocodes = [
        make_geocode_response(g, fetch_times[3], rng.choice(valid_addresses))
        for g in geohashes[6:] + extra_geohashes
    ]
    geocodes += [
        make_geocode_response(f"odd{n}", fetch_times[0], address, None, SOUTH)
        for n, address in enumerate(edge_case_addresses)
    ]
    geocodes += [
        make_geocode_response(geohashes[1], fetch_times[3]),
        make_geocode_response(geohashes[2], fetch_times[3], results=None),
        make_geocode_response(
            geohashes[3],
            fetch_times[3],
            results=[None, {"formatted_address": valid_addresses[2]}],
        ),
        make_geocode_response(
            geohashes[4], fetch_times[3], "Nowhere", "Nowhere at all"
        ),
        make_geocode_response(geohashes[5], fetch_times[3], None, NORTH),
    ]
    updates = [
        make_geocode_response(
            rng.choice([*geohashes[2:10], "new"]),
            rng.choice(fetch_times),
            rng.choice([*valid_addresses[:2], None]),
            lookup_id=i - 10,
        )
        for i in range(90)
    ]
    updates += [make_geocode_response(geohashes[1], fetch_times[0], lookup_id=500)] * 2
    return geocodes, updates + rng.choices(updates, k=10)


def _generate_address_points(rng: random.Random, cells: list[str]) -> list[dict]:
    coords = [(None, 20.5), (999.0, 999.0), (0.0, 0.0), (math.nan, 1.0), (90.0, 77.0)]
    coords += [(centre_of(cells[-4])[0], 179.9999), (10.25, 20.5), (10.25, 20.5)]
    for latitude, longitude in map(centre_of, cells[:7]):
        coords += [
            (latitude + rng.gauss(0, 0.01), longitude + rng.gauss(0, 0.01))
            for _ in range(6)
        ]
    return [
        {
            "point_id": 100 - i,
            "latitude": latitude,
            "longitude": longitude,
            "formatted_address": None if i > 10 and rng.random() < 0.2 else f"No:{i}",
        }
        for i, (latitude, longitude) in enumerate(coords + coords[10:20])
    ]


def _files(road_cells: list[str]) -> list[dict]:
    valid_lines = [
        f"2020-03-08T02:00:00,21.04,20.03,{cell},5,90,40,{n}"
        for n, cell in enumerate(road_cells)
    ]
    line_prefix = f"2021-12-31 23:30:00,21.04,20.03,{road_cells[7]}"
    edge_case_lines = [
        "",
        " \t ",
        ",,,,,,,",
        "1234",
        "#comment,1,2,x",
        HEADER.lower(),
        '"Date_Time"',
        "date_timer,1,2,x,1,2,3,4",
        line_prefix,
        f"{line_prefix},1,2,3,4,extra" + "," * 30_000,
        f"{line_prefix},1.5,2,3,4",
        f"{line_prefix},1,2147483648,-2147483648,n/a",
        f"{line_prefix},,,,",
        f'"2022-02-28 10:00:00","21.04","20.03","{road_cells[8]}","1","","-3","2147483647"',
        '2022-02-28 10:00:00,"21,04",20.03,"a,""b""",1,2,3,4',
        '2022-02-28 10:00:00,21,-20,"' + "long " * 4000 + '",1,2,3,4',
        "2022-02-28 10:00:00,no fix,20.03, Ab\\ ,1,2,3,4",
        "2022-02-28 10:00:00,21.04,20.03,,1,2,3,4",
        "2022-02-29 10:00:00,21.04,20.03,ğ😀,1,2,3,4",
        "2022-02-28 25:00:00,21.04,20.03,x,1,2,3,4",
    ]
    reordered_header = (
        'date_time,LATITUDE,Longitude,note,geohash,geohash,a,b,c,"average_speed"'
    )
    rows = make_csv_lines(
        "traffic_202003_00.csv", HEADER, *valid_lines, *edge_case_lines, *valid_lines
    )
    rows += make_csv_lines("traffic_202003_01.csv", *valid_lines)
    rows += make_csv_lines(
        "traffic_202101_00.csv",
        reordered_header,
        *valid_lines,
        f"{line_prefix},own,other,1,2,3,44",
        HEADER,
    )
    rows += make_csv_lines("traffic_202102_00.csv", "", HEADER, *valid_lines)
    rows += make_csv_lines("traffic_202201_00.csv", HEADER)
    rows += make_csv_lines("traffic_202203_00.csv", HEADER.lower(), *edge_case_lines)
    rows += make_csv_lines("traffic_202204_07.csv", "", "")
    ignored_files = [
        "traffic_202301_00.csv",
        "traffic_202013_00.csv",
        "traffic_202003_00.csv.tmp",
        "",
    ]
    ignored_files += [
        "../traffic_202004_00.csv",
        "traffic_202003_00.csv+1",
        "traffic_202005_00.csv\n",
    ]
    ignored_files += ["ğ"]
    for name in ignored_files:
        rows += make_csv_lines(name, HEADER, *valid_lines)
    return rows
