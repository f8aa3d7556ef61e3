"""End-to-end CLI tests, from CSV ingestion to JSON report export."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from paystar import EMPLOYEE, cli, warehouse
from paystar.schema import FACT_TABLE
from paystar.streaming.files import read_loaded_records
from tests.support import FEB, make_staged_change, make_df, rows

# Synthetic company and employee data.
EXTRACTS = {
    "regions": '20,"Americas"',
    "countries": '"US","Northland",20',
    "locations": '1700,"1 Main St","00989","Alpha",,"US"',
    "departments": '90,"Board",,1700',
    "jobs": '"BOSS","President",20000,40000',
    "employees": '100,"Ada","One","AONE","1.555.0100","2013-06-17T00:00:00Z","BOSS",24000,,,90',
}


def test_load_stage_merge_extend_check_and_export(spark, tmp_path, capsys):
    def run_cli(command: str, *arguments) -> str:
        cli.main([command, str(tmp_path / "warehouse"), *map(str, arguments)], spark)
        return capsys.readouterr().out

    for table, record in EXTRACTS.items():
        (tmp_path / f"{table}.csv").write_text(
            f"header\n{record}\nbroken id{record[record.index(',') :]}\n"
        )
    update_file = tmp_path / "raise.txt"
    update_file.write_text(
        "header\n" + EXTRACTS["employees"].replace("24000,", "30000,.1")
    )

    run_cli(
        "load",
        tmp_path,
        "--csv",
        "--loaded-at",
        "2025-03-01",
        "--mail-domain",
        "corp.example",
    )
    run_cli("stage-files", update_file, "--batch-at", "2025-04-01")
    assert "true" in run_cli("merge")
    run_cli("append-years", 2025, "--effective-at", "2026-01-15")
    run_cli("check")
    assert "bad_id" in run_cli(
        "sql", "SELECT * FROM unreadable_records WHERE table_name = 'employees'"
    )
    assert "AONE@corp.example" in run_cli("sql", "SELECT email FROM employee_dim")
    output_dir = run_cli(
        "report",
        "employee_info",
        "--employee-id",
        100,
        "--eur",
        "--json",
        tmp_path / "out",
    )

    (record,) = map(
        json.loads,
        "".join(
            map(Path.read_text, Path(output_dir.strip()).glob("*.json"))
        ).splitlines(),
    )
    assert (record["year"], record["full_name"]) == (2025, "Ada One")
    assert record["total_compensation"] == pytest.approx(12 * 30_000 * 1.1 * 0.86)


def test_streams_process_available_data_and_stop(spark, store, awkward, tmp_path):
    warehouse.seed(store, awkward)
    changes_dir = tmp_path / "changes"
    csv_dir = tmp_path / "lines"
    make_df(spark, EMPLOYEE.staging_table, [make_staged_change(60, FEB)]).write.parquet(
        str(changes_dir)
    )
    csv_dir.mkdir()
    (csv_dir / "office.csv").write_text("header\n" + EXTRACTS["employees"])

    cli.main(["follow", store.root, str(changes_dir)], spark)
    cli.main(["follow-files", store.root, str(csv_dir)], spark)
    cli.main(["compact", store.root], spark)
    cli.main(["rebuild-facts", store.root, "--effective-at", "2026-03-01"], spark)

    assert store[FACT_TABLE].filter("employee_id = 60").count() == 3
    assert rows(
        read_loaded_records(spark, f"{store.root}/landed_records"), "employee_id"
    ) == [(100,)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [(["year_roster"], "year"), (["average_salary_all_years", "--top", "3"], "top")],
)
def test_report_error_names_missing_or_unsupported_option(
    spark, loaded_store, arguments, complaint
):
    with pytest.raises(SystemExit, match=f"'{complaint}'"):
        cli.main(["report", loaded_store.root, *arguments], spark)
