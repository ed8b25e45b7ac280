import pytest

from caremill import cli
from tests.support import to_tuples, utc


def test_parses_typed_options_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "patient_bulk_restamp",
            odd_dir,
            "--now",
            "2030-05-06T07:08",
            "--save",
            output_path,
        ]
    )
    assert set(to_tuples(spark.read.parquet(output_path).select("created_at"))) == {
        (utc(2030, 5, 6, 7, 8),)
    }


def test_prints_result_by_default(spark, odd_dir, capsys):
    cli.main(["member_claim_timeline", odd_dir, "--member-id", "M1"])
    assert "|1       |C" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_custom_sql_can_reference_source_and_derived_tables(spark, odd_dir, tmp_path):
    sql_file = tmp_path / "mine.sql"
    output_path = str(tmp_path / "result")
    sql_file.write_text(
        "SELECT dept_name FROM {departments} WHERE dept_name = :name"
        " UNION SELECT provider_group_name FROM {providers}"
    )
    options = ["--sql-file", str(sql_file), "--parameters", '{"name": "Engineer"}']
    cli.main(["sql_file_job", odd_dir, *options, "--save", output_path])
    assert sorted(to_tuples(spark.read.parquet(output_path))) == [
        ("Engineer",),
        ("Group",),
    ]

    sql_file.write_text("SELECT * FROM {nothing}")
    with pytest.raises(ValueError, match="no table 'nothing'"):
        cli.main(["sql_file_job", odd_dir, *options])
