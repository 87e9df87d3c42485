"""CSV and JSON exports and imports, and layer publishing, as exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from listing_lake.schemas import LISTING_RECORD, RECORD_COLUMNS
from listing_lake.sources import files

# Made-up listing rows for the test, chosen to break naive CSV and JSON handling.
AWKWARD_ROWS = [
    ("id1", "2024-02-08T04:56:25.800081", "casa-demo.test", "Apartament, 2 camere", "112 500 €", "36 m²",
     "2 camere", "Vitan, Sectorul 3", "https://www.casa-demo.test/ro/oferta/a-1"),
    ("id2", "2024-02-08T04:56:25.800081", "casa-demo.test", 'Spune "da"\nacum', "N/A", "",
     None, "  spații  ", "https://www.casa-demo.test/ro/oferta/a-2"),
    ("id3", None, "casa-demo.test", "Garsonieră ăâîșț", "1.000 €", "20 m²", "1 camera", "Drumul Taberei",
     None),
    ("id3", None, "casa-demo.test", "Garsonieră ăâîșț", "1.000 €", "20 m²", "1 camera", "Drumul Taberei",
     None),
]


def _frame(spark):
    return spark.createDataFrame(AWKWARD_ROWS, LISTING_RECORD)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _normalised(rows):
    return [tuple(None if v in ("N/A", "") else v for v in r) for r in rows]


def test_csv_round_trip(spark):
    target = tempfile.mkdtemp(prefix="csv-")
    files.write_bronze_csv(_frame(spark), target)
    back = files.read_bronze_csv(spark, target)
    assert back.columns == RECORD_COLUMNS
    assert _sorted(back.collect()) == _sorted(_normalised(AWKWARD_ROWS))


def test_csv_files_start_with_bom_and_header(spark):
    target = tempfile.mkdtemp(prefix="csv-")
    files.write_bronze_csv(_frame(spark).coalesce(1), target)
    part = [f for f in os.listdir(target) if f.startswith("part-")][0]
    with open(os.path.join(target, part), encoding="utf-8") as fh:
        first = fh.readline()
    assert first.rstrip("\r\n") == "﻿" + ",".join(RECORD_COLUMNS)


def test_csv_overwrites_target(spark):
    target = tempfile.mkdtemp(prefix="csv-")
    files.write_bronze_csv(_frame(spark), target)
    files.write_bronze_csv(_frame(spark).limit(1), target)
    assert files.read_bronze_csv(spark, target).count() == 1


def test_json_lines_round_trip_keeps_markers(spark):
    target = tempfile.mkdtemp(prefix="json-")
    files.write_bronze_json(_frame(spark), target)
    back = files.read_bronze_json(spark, target, "lines")
    assert _sorted(back.collect()) == _sorted(AWKWARD_ROWS)
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read() for f in os.listdir(target)
                   if f.startswith("part-"))
    assert '"rooms":null' in text
    assert "ăâîșț" in text


def test_json_array_read_and_wrong_layout(spark):
    import json

    folder = tempfile.mkdtemp(prefix="json-array-")
    records = [dict(zip(RECORD_COLUMNS, r)) for r in AWKWARD_ROWS]
    with open(os.path.join(folder, "table.json"), "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False, indent=2)
    back = files.read_bronze_json(spark, folder, "array")
    assert _sorted(back.collect()) == _sorted(AWKWARD_ROWS)

    lines = tempfile.mkdtemp(prefix="json-lines-")
    files.write_bronze_json(_frame(spark), lines)
    with pytest.raises(files.WrongLayout):
        files.read_bronze_json(spark, lines, "array")
    with pytest.raises(Exception):
        files.read_bronze_json(spark, folder, "lines").collect()


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_publish_layer_replaces_target(spark, fmt):
    work = tempfile.mkdtemp(prefix="publish-")
    source = os.path.join(work, "source")
    _frame(spark).write.parquet(source)
    root = os.path.join(work, "lake")
    uri = files.publish_layer(spark, source, root, "listings", "bronze", fmt)
    first = _sorted(files.read_layer(spark, uri, fmt).select(*RECORD_COLUMNS).collect())
    uri = files.publish_layer(spark, source, root, "listings", "bronze", fmt)
    second = _sorted(files.read_layer(spark, uri, fmt).select(*RECORD_COLUMNS).collect())
    assert first == second
    expected = _sorted(AWKWARD_ROWS)
    if fmt == "csv":
        expected = _sorted([tuple(None if v == "" else v for v in r) for r in AWKWARD_ROWS])
    assert first == expected


def test_publish_missing_source_raises_and_writes_nothing(spark):
    work = tempfile.mkdtemp(prefix="publish-")
    with pytest.raises(files.SourceMissing):
        files.publish_layer(spark, os.path.join(work, "absent"), os.path.join(work, "lake"), "listings")
    assert not os.path.exists(os.path.join(work, "lake"))


def test_lines_after_a_long_blank_beginning_are_no_array(spark, tmp_path):
    (tmp_path / "t.json").write_text(" " * 5000 + "\n" * 5000 + '{"url": "a"}\n{"url": "b"}\n', encoding="utf-8")
    with pytest.raises(files.WrongLayout):
        files.read_bronze_json(spark, str(tmp_path), "array")
    (tmp_path / "t.json").write_text("﻿\n" + " " * 5000 + '[{"url": "a"},\n{"url": "b"}]', encoding="utf-8")
    assert {r.url for r in files.read_bronze_json(spark, str(tmp_path), "array").collect()} == {"a", "b"}
