"""Tests for JSON Lines and CSV previews. All input lines, valid or malformed, are synthetic."""

from pathlib import Path

from skyledger.loading.appends import load_preview_lines
from skyledger.loading.intake import validate_record_lines
from skyledger.schemas import (
    OBSERVATION_COLUMNS,
    PREVIEW_LINE_SCHEMA,
    RECORD_LINE_SCHEMA,
)
from skyledger.sources.previews import read_previews, write_previews
from skyledger.sources.text_lines import (
    parse_preview_lines,
    parse_record_lines,
    read_lines,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_dataframe,
    observation,
    observations,
    collect_tuples,
)

EDGE_CASE_NAMES = [
    ' a, "b" ',
    "back\\slash\\",
    "#hash",
    "Хумика",
    '"',
    "null",
    "x" * 5000,
]


def make_lines_df(spark, schema, lines):
    return make_dataframe(
        spark, schema, [(line_id, "file", line) for line_id, line in enumerate(lines)]
    )


def test_parse_record_lines_preserves_raw_values(spark):
    valid_line = (
        r'{"origin": {"city": "relay"}, "latitude": "1.5", "longitude": 2e0, "city": " Å ", "country": null,'
        r' "temperature_2m" : 1.50, "precipitation": [1.0, {"a": "]"}], "weathercode": true, "Timestamp": "x"}'
    )
    malformed_lines = ["", " ", "[]", "null", valid_line[:-1], valid_line + valid_line]
    accepted_df, rejected_df = parse_record_lines(
        make_lines_df(spark, RECORD_LINE_SCHEMA, [valid_line, "{}", *malformed_lines])
    )

    expected_values = {
        "city": " Å ",
        "longitude": 2.0,
        "temperature_2m": "1.50",
        "weathercode": "true",
    }
    assert_rows_equal(
        accepted_df.drop("file_name"),
        [
            {"line_id": 0, **expected_values, "precipitation": '[1.0, {"a": "]"}]'},
            {"line_id": 1},
        ],
    )
    assert_rows_equal(
        rejected_df,
        [(line_id, "file", line) for line_id, line in enumerate(malformed_lines, 2)],
    )


def test_preserves_raw_values_with_deep_nesting_and_escaped_keys(spark):
    nested_json = '[ {"a": ' * 150 + '1.0, "b": "]}"' + "}]" * 150
    line = rf'{{"other": {nested_json}, "temperature\u005f2m": 1.50, "precipitation": {nested_json}, "city": [], "weathercode": 1e2}}'
    accepted_df = parse_record_lines(
        make_lines_df(spark, RECORD_LINE_SCHEMA, [line])
    ).accepted
    assert collect_tuples(
        accepted_df, "temperature_2m", "precipitation", "city", "weathercode"
    ) == [("1.50", nested_json, "[]", "1e2")]


def test_every_record_line_is_accepted_or_quarantined(spark, warehouse):
    lines = ['{"city": "Ash"}', '{"city": "As', "", "{}", "[1]", '{"city": "As']
    accepted_df = validate_record_lines(
        warehouse, make_lines_df(spark, RECORD_LINE_SCHEMA, lines)
    )
    assert_rows_equal(accepted_df.select("line_id", "city"), [(0, "Ash"), (3, None)])
    quarantine_df = spark.table(f"{warehouse.namespace}.quarantined_record_lines")
    assert_rows_equal(
        quarantine_df, [(line_id, "file", lines[line_id]) for line_id in (1, 2, 4, 5)]
    )


def test_parses_long_line_without_truncation(spark):
    line = (
        '{"notes": "'
        + 'a\\"' * 200_000
        + '", "hops": ['
        + "[1]," * 100_000
        + '2], "windspeed_10m": 3.10}'
    )
    assert collect_tuples(
        parse_record_lines(make_lines_df(spark, RECORD_LINE_SCHEMA, [line])).accepted,
        "windspeed_10m",
    ) == [("3.10",)]


def test_preview_lines_are_loaded_or_quarantined(spark, warehouse):
    shared_fields = ',"",10,20,2024-01-01 05:00:00,2024-01-01,5,n/a,,"12,5",,0.0,,0,Clear sky,unknown,unknown,FALSE,'
    valid_line = '" A, ""B"""' + shared_fields + "2024-01-01T05:30:00+05:30"
    malformed_lines = [
        valid_line + ",extra",
        "A,B",
        '"open' + shared_fields.replace('"', "").replace("12,5", ""),
        " ",
    ]
    lines = [
        ",".join(OBSERVATION_COLUMNS),
        "",
        valid_line,
        valid_line,
        *malformed_lines,
    ]

    accepted_df = load_preview_lines(
        warehouse, make_lines_df(spark, PREVIEW_LINE_SCHEMA, lines)
    )

    assert sorted(collect_tuples(accepted_df, "line_id")) == [(2,), (3,)]
    assert_rows_equal(
        warehouse.observations().read(),
        [observation(5, ' A, "B"', load=0, country=None)] * 2,
    )
    quarantine_df = spark.table(f"{warehouse.namespace}.quarantined_preview_lines")
    assert_rows_equal(
        quarantine_df,
        [(line_id, "file", line) for line_id, line in enumerate(malformed_lines, 4)],
    )


def test_preview_round_trip_preserves_values(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "", " ", "two\nlines", "carriage\r\nreturn\r"]
    values = {
        "temperature_c": 0.1 + 0.2,
        "windspeed_kmh": 1e-300,
        "ingested_at": at(1658.123456789),
    }
    rows = [observation(1658, name, country=name, **values) for name in names] + [
        observation(0, country=None)
    ]
    source_df = observations(spark, rows).selectExpr("1L AS run_id", "*")
    write_previews(source_df, str(tmp_path))
    assert sorted(
        collect_tuples(read_previews(spark, str(tmp_path))), key=repr
    ) == sorted(collect_tuples(source_df), key=repr)


def test_preview_replaces_only_its_run_partition_after_commit(spark, tmp_path):
    def write_run_preview(run_id, city):
        return write_previews(
            observations(spark, [observation(0, city)]).selectExpr(
                f"{run_id}L AS run_id", "*"
            ),
            preview_dir,
        )

    preview_dir = str(tmp_path / "previews")
    assert read_previews(spark, preview_dir).isEmpty()
    write_run_preview(1, "First")
    write_run_preview(2, "Other")
    write_run_preview(1, "Second")
    success_marker = Path(write_run_preview(1, "Stopped"), "_SUCCESS")
    success_marker.unlink()
    assert sorted(
        collect_tuples(read_previews(spark, preview_dir), "run_id", "city")
    ) == [(1, "Second"), (2, "Other")]


def test_written_preview_parses_to_original_rows(spark, tmp_path):
    rows = [
        observation(hour, name, temperature_c=-3.25)
        for hour, name in enumerate(EDGE_CASE_NAMES)
    ]
    version_dir = write_previews(
        observations(spark, rows).selectExpr("1L AS run_id", "*"), str(tmp_path)
    )
    assert (
        next(Path(version_dir).glob("run_id=1/*.csv"))
        .read_text()
        .startswith(",".join(OBSERVATION_COLUMNS) + "\n")
    )

    accepted_df, rejected_df = parse_preview_lines(
        read_lines(spark, f"{version_dir}/run_id=1", "csv_text")
    )
    assert_rows_equal(accepted_df.drop("line_id"), rows)
    assert rejected_df.isEmpty()
