"""Published tiles hold the markers, each on its own tile, and are replaced whole."""

import json
from pathlib import Path

from parkflow.operators.tiles import map_markers, tile_documents
from parkflow.sinks.geojson import publish_documents

SCHEMA = "dt string, id string, lotType string, availableLots string, lat string, lon string"
SLOT = "2024-03-10T05:00:00Z"


def test_markers_merge_near_places(spark):
    rows = [(SLOT, "A", "C", "30", "1.3", "103.8"), (SLOT, "A", "C", "10", "1.3", "103.8"), (SLOT, "B", None, "5", "1.30001", "103.80001"),
            (SLOT, "C", "C", "7", "-60", "-179.5"), (SLOT, "off", "C", "7", "86", "10"), (SLOT, "off", "C", "7", "100", "10"), (SLOT, "off", "C", "7", "9" * 400, "10"),
            (SLOT, "off", "C", "7", "1.3", "180.5"), (SLOT, "off", "C", "n/a", "1.3", "103.8"), (SLOT, "off", "C", "1", "1e0", "103.8"), (None, "off", "C", "1", "1", "103.8")]
    found = {(r.zoom, r.x, r.y): r for r in map_markers(spark.createDataFrame(rows, SCHEMA), range(0, 3)).collect()}
    assert len(found) == 6
    near = found[2, int((103.8 + 180) / 360 * 128), 63]
    assert (near.places, near.available, near.with_room) == (2, 35, 1)
    assert abs(near.lat - 1.300005) < 1e-9 and abs(near.lon - 103.800005) < 1e-9
    assert found[0, 0, 22].places == 1
    assert map_markers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_hold_all_markers_and_are_replaced(spark, scratch):
    rows = [(SLOT, f"S{i}", "C", str(i), f"{1.2 + i % 20 / 100:.2f}", f"{103.6 + i // 20 / 50:.2f}") for i in range(300)]
    for free in (0, 1):
        history = spark.createDataFrame([(*r[:3], str(int(r[3]) + free), *r[4:]) for r in rows], SCHEMA)
        markers = map_markers(history, range(8, 13))
        n = publish_documents(tile_documents(markers), f"{scratch}/tiles")
    files = [p for p in Path(f"{scratch}/tiles").rglob("*") if p.is_file()]
    assert len(files) == n and all(p.suffix == ".geojson" for p in files)
    published = set()
    for file in files:
        slot, zoom, x, y = file.relative_to(f"{scratch}/tiles").with_suffix("").parts
        assert slot == "20240310T050000Z"
        for feature in json.loads(file.read_text())["features"]:
            published.add((int(zoom), int(x), int(y), *feature["properties"].values(), *feature["geometry"]["coordinates"]))
    assert published == {(r.zoom, r.x // 32, r.y // 32, r.places, r.available, r.with_room, r.lon, r.lat) for r in markers.collect()}
