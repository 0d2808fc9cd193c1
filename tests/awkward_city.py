"""Synthetic test data for a small city, with many ties, nulls and near-duplicate names."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal

from aforo.schema import CONSUMPTION_FEED, MEASURES
from tests.support import (
    make_geojson_row,
    make_weather_reading,
    record,
    make_square_ring,
)

BOROUGHS = [
    "Álamo",
    unicodedata.normalize("NFD", "Álamo"),
    "ALAMO ",
    "Peñón",
    "penon",
    "Ñandú",
    'Nube, "alta"',
    "O'Higgins",
    "",
    "...",
    "NA",
]
NEIGHBOURHOODS = [
    "Centro",
    "Cantro",
    "Cantros",
    "CENTRO",
    "Loma",
    "Lima",
    "",
    "x" * 255,
    "😀 Sol",
]
TIERS = ["ALTO", "MEDIO", "BAJO", "POPULAR", "Alto", ""]
AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "1",
    "1",
    "2.675",
    "10",
    "10",
    "-3.3",
    "900",
    "0.0000000001",
]
TEMPERATURES = [
    "10",
    "10.0000000001",
    "27.9999999999",
    "28",
    "30",
    "30",
    "-99.9",
    "17.125",
]

# Ids of otherwise valid dimension members that are duplicated in the legacy warehouse.
DUPLICATE_IDS = [501, 502]


def generate_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def choice_or_null(options, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(options)

    def random_coordinate(base: int) -> Decimal:
        return base + Decimal(rng.randrange(-8, 9)) * Decimal("0.002")

    locations = [
        (
            rng.choice(BOROUGHS),
            rng.choice(NEIGHBOURHOODS),
            random_coordinate(0),
            random_coordinate(0),
        )
        for _ in range(60)
    ]
    dates = [
        date(year, month, 28)
        for year in (2019, 2020, 2022)
        for month in (2, 3, 4, 8, 12)
    ]
    records = []
    for _ in range(900):
        borough, neighbourhood, lat, lon = rng.choice(locations[:1] * 30 + locations)
        records.append(
            {
                **{name: choice_or_null(AMOUNTS, 0.2) for name in MEASURES},
                "fecha_referencia": choice_or_null(
                    [*dates, date(2020, 2, 29), date(2019, 1, 5)]
                ),
                "anio": choice_or_null([2019, 2020]),
                "bimestre": choice_or_null([1, 2, 9]),
                "indice_des": choice_or_null(TIERS),
                "alcaldia": choice_or_null([borough]),
                "colonia": choice_or_null([neighbourhood]),
                "latitud": choice_or_null([lat] * 20 + [random_coordinate(0), 45]),
                "longitud": choice_or_null([lon]),
            }
        )
    records += records[:40]
    records += [
        record(alcaldia="Sin cifras", total=None, prom=None),
        record(alcaldia="En ceros", total=0, prom=0),
        record("2022-06-30", alcaldia="Deudora", total="-0.3", prom="-0.004"),
        record("2019-10-31", total="12345678901234.565", prom="123456.0000000001"),
        record(alcaldia="Sin nivel", indice_des=None),
    ]

    start_times = [datetime(2019, 1, 1), datetime(2019, 4, 5), datetime(2019, 12, 27)]
    start_times += [datetime(2020, 2, 25), datetime(2020, 8, 1), datetime(2022, 5, 1)]
    timestamps = [
        start + timedelta(hours=2 * step)
        for start in start_times
        for step in range(110)
    ]
    readings = [
        make_weather_reading(
            choice_or_null(timestamps),
            choice_or_null(TEMPERATURES, 0.3),
            choice_or_null(AMOUNTS),
            choice_or_null([0, 33, 50, 255]),
        )
        for _ in range(500)
    ]
    readings += [
        *readings[:20],
        make_weather_reading("2022-08-10T00:00", None, None, None),
    ]

    def make_csv_lines(
        prefix: str, rows: list[list], null_token: str = "NA"
    ) -> list[tuple]:
        def format_field(value) -> str:
            quoted = '"' + str(value).replace('"', '""') + '"'
            quoting_optional = str(value) != null_token and not {",", '"'} & set(
                str(value)
            )
            formatted = (
                str(value) if quoting_optional and rng.random() < 0.8 else quoted
            )
            return null_token if value is None else formatted

        lines = [",".join(map(format_field, row)) for row in rows]
        for i, malformed_template in zip(
            range(7, len(lines), 60), ['{}"', "{},1", "x{}", "", " {}"]
        ):
            lines[i] = malformed_template.format(lines[i])
        files = [
            ["header", *lines[offset : offset + 20]]
            for offset in range(0, len(lines), 20)
        ]
        return [
            (f"{prefix}{file_no}.csv", line_no, line, null_token)
            for file_no, file in enumerate(files)
            for line_no, line in enumerate(file, start=1)
        ]

    ids = [*range(1, 12), 2**40]
    legacy_dates = [date(2018, 12, 29) + timedelta(days) for days in range(6)]
    return {
        "staging_consumo": records,
        "staging_clima": readings,
        "consumo_csv": make_csv_lines(
            "c", [list(map(row.get, CONSUMPTION_FEED.names)) for row in records]
        ),
        "clima_csv": make_csv_lines("a", [list(row.values()) for row in readings[:300]])
        + make_csv_lines("b", [list(row.values()) for row in readings[300:]], ""),
        "mapa_geojson": [
            make_geojson_row(
                "b.geojson",
                (
                    "ÁLAMO",
                    make_square_ring(-0.01, -0.01, 0.02),
                    make_square_ring(-0.004, -0.004, 0.008),
                ),
                ("Peñón", [[0, 0], [0.0171, 0.0013], [0.0007, 0.0173], [0, 0]]),
                ("alamo", make_square_ring(5, 5)),
                ("Sin cifras", make_square_ring(-100, 18, 2)),
                ("En ceros", make_square_ring(7, 7)),
                ("Deudora", make_square_ring(8, 8)),
                ("Lejana", make_square_ring(9, 9)),
            ),
            make_geojson_row("a.geojson", (None, make_square_ring(0.006, -0.02, 0.02))),
            {
                "file_name": "c.geojson",
                "body": json.dumps({"features": [{"geometry": None}]}),
            },
            {"file_name": "d.geojson", "body": '{"features": [{"geometry": null}'},
        ],
        "alcaldias_mapa": list(
            zip(["ÁLAMO", "Penón", "Nandú", "O Higgins", "Sin nivel", ""])
        ),
        "dashboard_requests": [
            (
                request_id,
                choice_or_null(range(-1, 9)),
                choice_or_null([-5, 0, 1, 3, 20, 99]),
                choice_or_null(
                    [*BOROUGHS, "  álamo!", "o-higgins", " ", "Atlántida", "sin cifras"]
                ),
            )
            for request_id in range(200)
        ],
        "old_dim_tiempo": [
            (
                key,
                choice_or_null(legacy_dates, 0.2),
                *map(choice_or_null, [[2018], [0, 1, 12, 13], [1, 32], [6, 7]]),
            )
            for key in ids
        ]
        + [(key, "2018-10-31", 2018, 10, 31, 5) for key in DUPLICATE_IDS],
        "old_dim_ubicacion": [
            (
                key,
                choice_or_null([locations[0][0], "y" * 256], 0.2),
                choice_or_null([locations[0][1], "Vieja"], 0.2),
                1,
                None,
            )
            for key in ids
        ]
        + [(key, "Sur", "Gemela", key, 1) for key in DUPLICATE_IDS],
        "old_dim_indice_des": list(
            zip(ids, ["ALTO", "ALTO", None, None, "z" * 51, "😀" * 50])
        ),
        "old_fact_consumo": [
            (
                2**33 + key,
                *[choice_or_null([*ids[:8], 2**40, 2**40 + 1]) for _ in range(3)],
            )
            + tuple(choice_or_null(AMOUNTS) for _ in MEASURES)
            for key in range(80)
        ]
        * 2
        + [(key, key, key, ids[1], *[1] * len(MEASURES)) for key in DUPLICATE_IDS * 2],
        "old_fact_clima": [
            (
                key,
                choice_or_null([*ids, 99]),
                *[choice_or_null(TEMPERATURES) for _ in range(5)],
            )
            for key in range(20)
        ]
        + [(key, key, 30, 10, 20, 50, 1) for key in DUPLICATE_IDS],
    }
