"""Tests for landing batches, JSON array files, scratch storage and upsert tables."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from stationlake.sources import json_arrays, landing, storage
from stationlake.sources.json_arrays import read_array_files, write_array_files
from stationlake.sources.revised_table import UpsertTable
from stationlake.sources.tables import read_input
from tests.builders import DAY, envelope, make_df, records, values


def test_envelopes_round_trip_through_landing_batch(spark, tmp_path):
    payloads = [
        '{"lat": 1.00499999999999999999, "name": "\\u00e9\\n"}',
        '{\r\n"a": [1.0,\n2]}',
    ]
    landing.write_batch(records(spark, payloads), str(tmp_path), "batch")
    assert sorted(values(landing.read_batch(spark, str(tmp_path), "batch"))) == [
        (0, "batch.json", payloads[0]),
        (1, "batch.json", '{  "a": [1.0, 2]}'),
    ]


def test_write_batch_overwrites_only_target_batch(spark, tmp_path):
    for name, count in (("first", 3), ("second", 2), ("first", 1)):
        landing.write_batch(records(spark, ["{}"] * count), str(tmp_path), name)
    assert [
        landing.read_batch(spark, str(tmp_path), name).count()
        for name in ("first", "second")
    ] == [1, 2]


def test_malformed_line_is_kept_as_record(spark, tmp_path):
    # The second line is intentionally truncated.
    lines = ['{"record_id": 1, "envelope": {}}', '{"record_id": 2, "envelope": {"muni']
    (tmp_path / "batch").mkdir()
    (tmp_path / "batch" / "part-0.txt").write_text("\n".join(lines))
    actual = values(
        landing.read_batch(spark, str(tmp_path), "batch"), "record_id", "envelope"
    )
    assert [payload for _, payload in actual] == ["{}", lines[1]]
    assert all(record_id is not None for record_id, _ in actual)


def test_read_batch_supports_single_array_file(spark, tmp_path):
    envelopes = [json.loads(envelope()), {"lat": "somewhere"}]
    name = landing.forecast_batch_name(DAY)
    (tmp_path / f"{name}.json").write_text(json.dumps(envelopes, indent=2))
    actual = sorted(
        values(
            landing.read_batch(spark, str(tmp_path), name),
            "record_id",
            "file_name",
            "envelope",
        )
    )
    assert [
        (record_id, file_name, json.loads(payload))
        for record_id, file_name, payload in actual
    ] == [
        (1, "weather_municipalities_2026-06-23.json", envelopes[0]),
        (2, "weather_municipalities_2026-06-23.json", envelopes[1]),
    ]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_write_batch_rejects_invalid_batch_name(spark, tmp_path, name):
    with pytest.raises(ValueError):
        landing.write_batch(records(spark, []), f"{tmp_path}/landing", name)


def test_missing_or_incomplete_batch_raises(spark, tmp_path):
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    for name in ("missing", "unfinished"):
        with pytest.raises(FileNotFoundError):
            landing.read_batch(spark, str(tmp_path), name)
    with pytest.raises(FileNotFoundError):
        landing.find_latest_historical_batch(spark, str(tmp_path))


def test_latest_historical_batch_is_last_valid_name_in_sort_order(spark, tmp_path):
    for suffix in (
        "2026-03-01_to_2026-03-02.json",
        "2026-01-01_to_2026-06-23",
        "2026-13-01_to_2026-13-02",
        "notes",
    ):
        (tmp_path / f"weather_historical_{suffix}").touch()
    expected = landing.historical_batch_name(date(2026, 3, 1), date(2026, 3, 2))
    assert landing.find_latest_historical_batch(spark, str(tmp_path)) == expected


def test_array_files_are_split_into_ordered_parts(spark, tmp_path, many_partitions):
    payloads = [json.dumps({"n": i}, separators=(",", ":")) for i in range(150)]
    write_array_files(
        records(spark, payloads, "100% a+b/ü.json"), f"{tmp_path}/out", part_bytes=100
    )

    parts = sorted(tmp_path.glob("out/*/*/part-*"))
    assert len(parts) > 10
    assert [
        element["n"] for part in parts for element in json.loads(part.read_text())
    ] == list(range(150))
    actual = sorted(values(read_array_files(spark, f"{tmp_path}/out")))
    assert actual == [
        ("100% a+b/ü.json", position, payload)
        for position, payload in enumerate(payloads, start=1)
    ]


@pytest.mark.parametrize(
    "made_up_damage", ['[{"a": 1}, {"a"', '{"a": 1}', '[{"a": 1}] [{"a": 2}]', ""]
)
def test_invalid_json_array_file_raises(spark, tmp_path, made_up_damage):
    (tmp_path / "sound.json").write_text("[{}]")
    (tmp_path / "damaged.json").write_text(made_up_damage)
    with pytest.raises(ValueError, match=r"Not a JSON array: \S*damaged.json$"):
        read_array_files(spark, str(tmp_path)).collect()


def test_oversized_array_file_raises_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "MAX_FILE_BYTES", 3)
    (tmp_path / "large.json").write_text("[{}]")
    with pytest.raises(ValueError, match="Too large.*large.json"):
        read_array_files(spark, f"{tmp_path}/large.json")


def test_reads_location_catalog_from_csv(spark, tmp_path):
    header = "ordinal,municipality,province,municipality_type,lat,lon,on_dashboard"
    (tmp_path / "places.csv").write_text(
        f'{header}\n1,"Ford, ""Old""",Highveld,Local,-25.5,28,true\n'
    )
    df = read_input(spark, str(tmp_path / "places.csv"), "location_catalog")
    assert values(df) == [(1, 'Ford, "Old"', "Highveld", "Local", -25.5, 28.0, True)]


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    assert Path(storage.create_scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )


SCHEMA_DDL = "name string, value int"


def test_upsert_table_keeps_latest_row_per_key_and_history(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA_DDL), ["name"], compact_after=2
    )
    assert values(table.read()) == []
    for rows in ([("a", 1), ("b", 1)], [("b", 2)], [("a", None), ("c", 3)], [("b", 4)]):
        table.upsert(make_df(spark, SCHEMA_DDL, rows))

    assert dict(values(table.read())) == {"a": None, "b": 4, "c": 3}
    assert dict(values(table.read(as_of=1))) == {"a": 1, "b": 2}
    assert dict(values(table.changes(2))) == {"a": None, "c": 3}
    assert values(
        table.read(matching=make_df(spark, "name string", [("b",), ("b",), ("z",)]))
    ) == [("b", 4)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_upsert_is_atomic_and_idempotent_on_replay(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA_DDL), ["name"])
    table.upsert(make_df(spark, SCHEMA_DDL, [("a", 1)]))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "create_marker", lambda *_: 1 / 0)
        table.upsert(make_df(spark, SCHEMA_DDL, [("a", 2)]))
    assert values(table.read()) == [("a", 1)]

    table.upsert(make_df(spark, SCHEMA_DDL, [("a", 3)]), revision=1)
    table.upsert(make_df(spark, SCHEMA_DDL, [("a", 4)]), revision=1)
    assert values(table.read()) == [("a", 3)]


def test_upsert_ignores_late_row_with_lower_precedence(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA_DDL),
        ["name"],
        precedence=[desc("value")],
    )
    for rows in (
        [("a", 5), ("b", 5), ("c", 5)],
        [("a", 4), ("b", 5), ("c", 6), ("c", 7)],
    ):
        table.upsert(make_df(spark, SCHEMA_DDL, rows))
    assert sorted(values(table.read())) == [("a", 5), ("b", 5), ("c", 7)]


def test_array_file_elements_preserve_raw_text(spark, tmp_path):
    payloads = [
        '{ "rain": 0.00499999999999999999,\n "note": "],[\\"{" }',
        "{}",
        "[1e400]",
    ]
    (tmp_path / "batch.json").write_text(
        f'\n[{payloads[0]} , 7, "a,b",null,\n{payloads[1]},{payloads[2]}]\n'
    )
    df = landing.read_batch(spark, str(tmp_path), "batch").orderBy("record_id")
    assert values(df, "envelope") == [payloads[0], "7", "a,b", None, *payloads[1:]]


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def count_scratch_tables():
        return len(
            list(Path(spark.conf.get("spark.checkpoint.dir")).glob("short-lived-*"))
        )

    with storage.Scratch(spark) as scratch:
        first_df, second_df = (
            scratch.materialize(spark.range(3), "short-lived") for _ in range(2)
        )
        scratch.release(first_df)
        assert (count_scratch_tables(), second_df.count()) == (1, 3)
    assert count_scratch_tables() == 0


def test_compaction_does_not_read_or_rewrite_unchanged_partitions(spark, tmp_path):
    schema = "day date, value int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        ["day"],
        "day",
        compact_after=1,
    )

    def upsert_days(*days):
        for value, day in enumerate(days):
            table.upsert(make_df(spark, schema, [(date(2026, 6, day), value)]))

    upsert_days(1, 2)
    [old_file] = tmp_path.glob("rows/*/folder_date=2026-06-01/*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(b"Made-up damage, which would stop any reader.")
    upsert_days(2, 3, 4, 3)
    assert values(table.read(dates=["2026-06-03"]), "value") == [3]
    assert list(tmp_path.glob("rows/*/folder_date=2026-06-01/*.parquet")) == [old_file]

    old_file.write_bytes(original_bytes)
    assert len(table.superseded_folders()) == 7
    replace(table).clean_up()
    assert len(table.superseded_folders()) == 7
    table.clean_up()
    assert table.superseded_folders() == []
    assert [(day.day, value) for day, value in sorted(values(table.read()))] == [
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 2),
    ]
