import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from aforo.sources.jobs import geojson_features
from aforo.sources.sinks import WRITERS, write_json
from tests.support import make_square_ring, table, values


def test_geojson_keeps_irregular_features_and_skips_malformed_documents(
    spark, tmp_path
):
    rings = [make_square_ring(0, 0, 3), make_square_ring(1, 1)]
    features = [
        {
            "properties": {"NOMGEO": "Peñón"},
            "geometry": {"type": "Polygon", "coordinates": rings},
        },
        {
            "properties": {"NOMGEO": "Peñón"},
            "geometry": {"type": "Point", "coordinates": [1, 2]},
        },
        {
            "properties": None,
            "geometry": {"type": "MultiPolygon", "coordinates": [rings]},
        },
        {"properties": {"NOMGEO": ""}, "geometry": None},
    ]
    valid_json = json.dumps({"features": features}, indent=1)
    # The malformed documents are synthetic test data.
    documents = {
        "whole": valid_json,
        "cut": valid_json[:-2],
        "long": valid_json + "}",
        "bare": "{}",
        "list": "[]",
    }
    documents |= {
        "member": valid_json + ',"x":1',
        "twice": f"{valid_json},{valid_json}",
        "closed": valid_json + "]",
    }
    (tmp_path / "mapa_geojson").mkdir()
    for name, body in documents.items():
        (tmp_path / "mapa_geojson" / name).write_text(body)
    assert values(geojson_features(spark, str(tmp_path))) == [
        ("whole", 1, "Peñón", "Polygon", rings),
        ("whole", 2, "Peñón", "Point", None),
        ("whole", 3, None, "MultiPolygon", None),
        ("whole", 4, "", None, None),
    ]


@pytest.mark.parametrize("kind", WRITERS)
def test_writer_round_trips_text_and_rejects_existing_path(spark, tmp_path, kind):
    rows = list(
        enumerate([None, "", " a ", 'say "sí", twice', "two\nlines", "back\\slash"])
    )
    df = table(spark, rows, "no int, text string")
    path = str(tmp_path / "result")
    assert values(WRITERS[kind](df, path)) == rows
    with pytest.raises(AnalysisException, match="already exists"):
        WRITERS[kind](df, path)


def test_json_writes_decimals_as_numbers_and_keeps_null_fields(spark, tmp_path):
    df = table(
        spark, [(3, Decimal("1.50"), None)], "key int, x decimal(9, 2), y string"
    )
    write_json(df, str(tmp_path / "result"), split_by="key")
    [part_file] = tmp_path.glob("result/by_key=3/part-*")
    assert json.loads(part_file.read_text()) == {"key": 3, "x": 1.5, "y": None}
