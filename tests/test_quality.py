"""Tests that every data quality rule can pass and fail, and that quality gates report all failures."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from stationlake.quality import rules
from stationlake.quality.rule_table import enforce_rule_table, evaluate_rule_table
from stationlake.quality.rules import QualityGateError, enforce, evaluate_suite
from stationlake.quality.suites import (
    BRONZE_SUITE,
    GOLD_SUITE,
    check_layer,
    build_silver_suite,
)
from stationlake.warehouse import measurements
from stationlake.warehouse.loader import LOADED_TABLES, load_records
from stationlake.warehouse.rebuild import rebuild_silver
from stationlake.warehouse.store import LAYERS
from stationlake.warehouse.tables import RAW_HOURLY, WEATHER_HOURLY
from stationlake.warehouse.verify import verify
from tests.builders import (
    envelope,
    make_df,
    place,
    make_reading,
    records,
    table,
    values,
    make_warehouse,
)

ALL_RULES = {**BRONZE_SUITE, **build_silver_suite(expected_places=9), **GOLD_SUITE}


@pytest.fixture(scope="module")
def sound_relations(spark):
    places = [place(i, province=f"Province {i}") for i in range(9)]
    warehouse = make_warehouse(spark, places).create_views()
    load_records(warehouse, records(spark, [envelope(of=entry) for entry in places]))
    return {name: warehouse.read(name) for name in ALL_RULES}


def failed(relations):
    return set(
        values(
            evaluate_suite(ALL_RULES, relations).filter("NOT passed"),
            "relation_name",
            "check_name",
            "comparator",
        )
    )


def test_valid_warehouse_passes_all_48_rules(sound_relations):
    assert values(evaluate_suite(ALL_RULES, sound_relations), "passed") == [True] * 48


def test_each_of_the_48_rules_can_fail(sound_relations):
    def make_invalid_rows(df):
        def set_numeric_columns(value):
            numeric_cols = [
                name
                for name, sql_type in df.dtypes
                if sql_type.startswith(("decimal", "int", "bigint"))
            ]
            return df.withColumns(
                {
                    name: lit(-value if name == "temperature_min_c" else value)
                    for name in numeric_cols
                }
            )

        nulls_df = df.select(*(lit(None).cast(sql_type) for _, sql_type in df.dtypes))
        return set_numeric_columns(500).union(set_numeric_columns(-500)).union(nulls_df)

    failed_on_invalid = failed(
        {name: make_invalid_rows(df) for name, df in sound_relations.items()}
    )
    failed_on_empty = failed(
        {name: df.limit(0) for name, df in sound_relations.items()}
    )
    assert (
        len(
            failed_on_invalid
            | {rule for rule in failed_on_empty if rule[1] == "row_count"}
        )
        == 48
    )


def test_gate_reports_all_failures_including_null_metrics(spark):
    suite = {
        "notes": [
            rules.missing_count("text").equals(0),
            rules.minimum("number").at_least(0),
            rules.duplicate_count("text", "number").equals(0),
        ]
    }
    with pytest.raises(QualityGateError, match="2 quality rules failed") as exc_info:
        enforce(
            evaluate_suite(
                suite,
                {
                    "notes": make_df(
                        spark, "text string, number int", [("", None), ("", None)]
                    )
                },
            )
        )
    assert {(row.check_name, row.observed) for row in exc_info.value.failures} == {
        ("min(number)", None),
        ("duplicate_count", 1),
    }


def test_invalid_rule_does_not_abort_or_fail_rule_table(spark):
    datasets = {
        "hourly": table(
            spark,
            "hourly_readings",
            [make_reading(recorded_at=datetime(2026, 6, 23), uv_index=3)],
        )
    }

    def evaluate_rules(threshold):
        rule = {
            "dataset": "hourly",
            "metric": "max",
            "comparator": "<=",
            "threshold": threshold,
        }
        rule_rows = [
            {**rule, "rule_id": n, "column_names": [name]}
            for n, name in enumerate(["uv_index", "feed"])
        ]
        return evaluate_rule_table(table(spark, "check_rules", rule_rows), datasets)

    assert sorted(values(evaluate_rules(3.0))) == [
        (0, 3.0, "pass"),
        (1, None, "invalid"),
    ]
    enforce_rule_table(evaluate_rules(3.0))
    with pytest.raises(QualityGateError, match="rule 0 observed 3.0"):
        enforce_rule_table(evaluate_rules(2.99))


def test_verify_after_gate_does_not_rescan_relations(spark, monkeypatch):
    warehouse = load_records(
        make_warehouse(spark).create_views(), records(spark, [envelope()])
    ).warehouse
    calls, per_date = [], measurements._per_date
    monkeypatch.setattr(
        measurements, "_per_date", lambda *args: calls.append(args) or per_date(*args)
    )
    for layer in LAYERS:
        check_layer(warehouse, layer, expected_places=9)
    dated_relation_count = (
        verify(warehouse).filter("relation_name != 'dim_municipalities'").count()
    )
    assert len(calls) == dated_relation_count


def test_gate_scans_only_changed_dates_and_still_reports_old_failures(
    spark, monkeypatch, capsys, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})
    warehouse = make_warehouse(spark).create_views()
    per_date = measurements._per_date
    monkeypatch.setattr(
        measurements,
        "_per_date",
        lambda *args: per_date(*args).explain() or per_date(*args),
    )

    def run_checks():
        results = [
            row
            for layer in LAYERS
            for row in values(check_layer(warehouse, layer, expected_places=9))
        ]
        row_counts = dict(values(verify(warehouse), "relation_name", "row_count"))
        filters = re.findall(r"PartitionFilters: \[(.*?)\]", capsys.readouterr().out)
        full_scan_df = evaluate_suite(
            ALL_RULES, {name: warehouse.read(name) for name in ALL_RULES}
        )
        assert sorted(results) == sorted(values(full_scan_df))
        assert (
            row_counts["weekly_trends"]
            == row_counts["city_comparison"]
            == warehouse.read("weather_daily").count()
        )
        scanned_dates = {
            tuple(sorted(set(re.findall(r"\d{4}-\d\d-\d\d", text)))) for text in filters
        }
        return (
            "weather_hourly",
            "max(temperature_c)",
            "<=",
            60,
            61,
            False,
        ) in results, scanned_dates

    def load_day(day, overrides=None, tables=LOADED_TABLES):
        payload = envelope({"fetched_at": str(day), **(overrides or {})}, first_day=day)
        load_records(warehouse, records(spark, [payload]), tables)

    load_day(date(2026, 6, 23))
    assert run_checks() == (False, {("2026-06-23",)})
    load_day(
        date(2020, 1, 1),
        {"data.hourly.temperature_2m.0": 61},
        [RAW_HOURLY, WEATHER_HOURLY],
    )
    assert run_checks() == (True, {("2020-01-01",)})
    load_day(date(2026, 6, 24))
    assert run_checks() == (True, {("2026-06-24",)})
    rebuild_silver(warehouse)
    assert run_checks()[0]
