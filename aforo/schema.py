"""Column groups, numeric types and table schemas.

Column names match the source feeds: ``alcaldia`` is a borough, ``colonia`` a neighbourhood,
``indice_des`` a development tier and ``bimestre`` the two-month period of a year, 1 to 6.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
MEASURE = DecimalType(28, 10)
EXACT_SUM = DecimalType(38, 10)
REPORTED = DecimalType(38, 2)

PERIOD = ["anio", "bimestre"]
LOCATION = ["alcaldia", "colonia"]
POSITION = ["latitud", "longitud"]
SITE = [*LOCATION, *POSITION]

# Columns required to load a consumption record into the fact table.
FACT_KEY = ["fecha_referencia", *LOCATION, "indice_des"]

# Water usage types: domestic, non-domestic and mixed.
USAGE_TYPES = ["dom", "no_dom", "mixto"]

# Total and per-account (prom) cubic metres, overall and by usage type, in the feed's field order.
MEASURES = [
    "consumo_total_mixto",
    "consumo_prom_dom",
    "consumo_total_dom",
    "consumo_prom_mixto",
    "consumo_total",
    "consumo_prom",
    "consumo_prom_no_dom",
    "consumo_total_no_dom",
]

# Maximum length of each string column, in characters.
MAX_LENGTH = {"indice_des": 50, "colonia": 255, "alcaldia": 255}


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CONSUMPTION_FEED = struct(
    fecha_referencia=DATE,
    anio=INT,
    bimestre=INT,
    **dict.fromkeys(MEASURES, MEASURE),
    indice_des=TEXT,
    colonia=TEXT,
    alcaldia=TEXT,
    latitud=MEASURE,
    longitud=MEASURE,
)
WEATHER_FEED = struct(
    fecha_hora=TIMESTAMP_NTZ, temperatura=MEASURE, humedad_relativa=INT, lluvia=MEASURE
)

DAILY_WEATHER = {
    "temp_maxima": MEASURE,
    "temp_minima": MEASURE,
    "temp_promedio": MEASURE,
    "humedad_promedio": MEASURE,
    "lluvia_total": EXACT_SUM,
}

# The five tables of the star schema. The first column of each is its surrogate key.
STAR = {
    "dim_tiempo": struct(
        id_tiempo=LONG, fecha=DATE, anio=INT, mes=INT, dia=INT, bimestre=INT
    ),
    "dim_ubicacion": struct(
        id_ubicacion=LONG,
        alcaldia=TEXT,
        colonia=TEXT,
        latitud=MEASURE,
        longitud=MEASURE,
    ),
    "dim_indice_des": struct(id_indice_des=LONG, indice_des=TEXT),
    "fact_consumo_agua": struct(
        id_fact=LONG,
        id_tiempo=LONG,
        id_ubicacion=LONG,
        id_indice_des=LONG,
        **dict.fromkeys(MEASURES, MEASURE),
    ),
    "fact_clima": struct(id_fact_clima=LONG, id_tiempo=LONG, **DAILY_WEATHER),
}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's table name, surrogate key (``id``) and natural key (``key``)."""

    table: str
    id: str
    key: list[str]


DATES = Dimension("dim_tiempo", "id_tiempo", ["fecha"])
LOCATIONS = Dimension("dim_ubicacion", "id_ubicacion", LOCATION)
TIERS = Dimension("dim_indice_des", "id_indice_des", ["indice_des"])

# Join locations last: it is the only dimension that grows with the data and may need a shuffle.
DIMENSIONS = [DATES, TIERS, LOCATIONS]

CONSUMPTION_FACT = "fact_consumo_agua"
WEATHER_FACT = "fact_clima"
FOREIGN_KEYS = {CONSUMPTION_FACT: DIMENSIONS, WEATHER_FACT: [DATES]}


def own_id(table: str) -> str:
    """Return the name of a warehouse table's surrogate key column."""
    return STAR[table].names[0]
