"""End-to-end CLI tests, from loading a zip file or folder to generating the report. All records are synthetic."""

import json
from datetime import date

import pytest

from beatbook import Warehouse
from beatbook.cli import main
from beatbook.schemas import CRIMES
from beatbook.sources.landing import read_landing_area
from tests.awkward_tables import make_csv_text, make_zip_bytes
from tests.support import assert_rows_equal


def make_street_csv(month, num_rows, crime_type="Drugs"):
    location = {
        "lsoa_code": "A",
        "longitude": "-2",
        "latitude": "53",
        "reported_by": "North",
        "falls_within": "North",
    }
    return make_csv_text(
        CRIMES,
        [{**location, "crime_id": "c", "month": month, "crime_type": crime_type}]
        * num_rows,
    )


def test_processes_two_releases_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args):
        return main(
            [command, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)],
            spark,
        )

    members = {
        "2025-01/a-street.csv": make_street_csv("2025-01", 20),
        "2026-01/a-street.csv": make_street_csv("2026-01", 30),
    }
    (tmp_path / "first.zip").write_bytes(
        make_zip_bytes(
            {**members, "2025-12/a-street.csv": make_street_csv("2025-12", 1)}
        )
    )
    first_release_args = (
        "--release-date",
        "2026-01-01",
        "--as-of",
        "2026-03-01",
        "--zip",
        tmp_path / "first.zip",
    )
    assert run_cli("refresh", *first_release_args) == 0
    assert run_cli("load", *first_release_args) == 0
    assert run_cli("report") == run_cli("dashboards") == 0
    card_df = Warehouse(spark, str(tmp_path / "warehouse")).read("chart_crime_ytd_card")
    assert_rows_equal(
        card_df.drop("latest_month"),
        [(force, 30, 20, 10, 0.5) for force in ("North", None)],
    )
    stdout = capsys.readouterr().out
    assert (
        "3 month(s) loaded" in stdout
        and "already loaded" in stdout
        and "2026-01 vs 2025-01" in stdout
    )

    for month in ("2025-12", "2026-01", "2026-02"):
        (tmp_path / "second" / month).mkdir(parents=True)
    (tmp_path / "second/2026-01/a-street.csv").write_text(
        make_street_csv("2026-01", 10)
    )
    (tmp_path / "second/2026-02/a-street.csv").write_text(
        make_street_csv("2026-02", 1, crime_type="")
    )
    second_release_args = (
        "--release-date",
        "2026-02-01",
        "--as-of",
        "2026-04-01",
        "--folder",
        tmp_path / "second",
    )
    assert run_cli("screen", *second_release_args) == 1
    stdout = capsys.readouterr().out
    assert (
        "faulty records: 1" in stdout
        and "search values: 0" in stdout
        and "would lose rows: 2" in stdout
    )
    assert stdout.index("|2025-12 ") < stdout.index("|2026-01 ")
    assert run_cli("screen", *second_release_args, "--tolerated-loss", 0.9) == 1
    assert "would lose rows: 1" in capsys.readouterr().out
    assert run_cli("screen", *second_release_args, "--as-of", "2029-03-01") == 1
    assert "would lose rows: 0" in capsys.readouterr().out
    assert run_cli("load", *second_release_args) == 1
    assert run_cli("export", tmp_path / "export") == 0
    assert "2 file(s) exported" in capsys.readouterr().out
    assert (
        run_cli(
            "sql",
            "--output",
            tmp_path / "out",
            "SELECT year(month), count(*) FROM stg_crimes GROUP BY ALL",
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), [(2025, 20), (2026, 10)]
    )
    query_args = (
        "query",
        "ytd_full_baseline",
        "--tables",
        f"{tmp_path}/warehouse",
        "--output",
        f"{tmp_path}/change",
    )
    assert main(query_args, spark) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/change"), [("A", 10, 20, -10, -0.5, 0)]
    )


def test_unpack_backfill_and_follow_use_landing_area(spark, tmp_path, capsys):
    landing_dir, warehouse_dir, polls_dir = (
        tmp_path / name for name in ("landing", "warehouse", "polls")
    )

    def unpack(release_date, *volumes):
        paths = [tmp_path / f"{release_date}-{i}.zip" for i in range(len(volumes))]
        for path, volume in zip(paths, volumes):
            path.write_bytes(volume)
        return main(
            [
                "unpack",
                "--landing",
                str(landing_dir),
                "--release-date",
                release_date,
                *map(str, paths),
            ],
            spark,
        )

    def run_cli(command, *args):
        assert (
            main(
                [
                    command,
                    "--warehouse",
                    str(warehouse_dir),
                    "--landing",
                    str(landing_dir),
                    *args,
                ],
                spark,
            )
            == 0
        )
        return Warehouse(spark, str(warehouse_dir))

    first_members = {
        f"{month}/a-street.csv": make_street_csv(month, 2)
        for month in ("2025-12", "2026-01")
    }
    assert unpack("2026-01-01", make_zip_bytes(first_members)) == 0
    assert_rows_equal(
        run_cli("backfill", "--as-of", "2026-03-01")
        .read(CRIMES.table)
        .groupBy()
        .count(),
        [(4,)],
    )

    second_zip = make_zip_bytes(
        {"2025-12/": "", "2026-02/a-street.csv": make_street_csv("2026-02", 3)}
    )
    assert unpack("2026-02-01", second_zip, second_zip[:-9]) == 1
    assert_rows_equal(
        read_landing_area(spark, str(landing_dir)).select("release_date").distinct(),
        [(date(2026, 1, 1),)],
    )
    with pytest.raises(FileNotFoundError, match="not fully landed"):
        read_landing_area(spark, str(landing_dir), [date(2026, 2, 1)])
    assert unpack("2026-02-01", second_zip) == 0
    polls_dir.mkdir()
    for poll_id in (1, 2):
        poll = {
            "poll_id": poll_id,
            "polled_at": "2026-04-01T00:00:00Z",
            "release_date": f"2026-0{poll_id}-01",
        }
        (polls_dir / f"{poll_id}.json").write_text(json.dumps(poll))
    monthly_df = run_cli("follow", "--polls", str(polls_dir)).read(
        "agg_crimes_by_month_category"
    )
    assert_rows_equal(monthly_df.selectExpr("month(month)", "crimes"), [(1, 2), (2, 3)])
    assert "Release 2026-02-01: 2 month(s) loaded." in capsys.readouterr().out


@pytest.mark.parametrize("flags", [(), ("--skip-after-failure",)])
def test_refresh_continues_after_failed_check_unless_skip_flag_is_set(
    spark, tmp_path, flags
):
    (tmp_path / "release/2026-01").mkdir(parents=True)
    (tmp_path / "release/2026-01/a-street.csv").write_text(
        make_street_csv("2026-01", 1, crime_type="Piracy")
    )
    release_args = (
        "--release-date",
        "2026-01-01",
        "--as-of",
        "2026-03-01",
        "--folder",
        f"{tmp_path}/release",
    )
    assert (
        main(
            ["refresh", "--warehouse", f"{tmp_path}/warehouse", *release_args, *flags],
            spark,
        )
        == 1
    )
    assert (
        "agg_crimes_by_month_category"
        in Warehouse(spark, f"{tmp_path}/warehouse").tables
    ) == (not flags)


def test_runs_query_by_name(spark, sample_dir, capsys):
    assert main(["query", "location_coverage", "--tables", sample_dir], spark) == 0
    assert "Missing LSOA code" in capsys.readouterr().out


def test_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "stream_search_bursts" in capsys.readouterr().out
