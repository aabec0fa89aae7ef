from datetime import date

import pytest

from staywatch import cli


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        all(name in help_text for name in cli.find_jobs())
        and "load_examples" not in help_text
    )


def test_job_runs_with_settings_file(spark, odd_source, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "out")
    lines = [
        "period_end = 2024-12-31",
        "risky_countries = []",
        'risky_agency_prefixes = ["ref"]',
    ]
    settings_path.write_text("\n".join(lines))
    assert cli.read_settings(settings_path).period_end == date(2024, 12, 31)
    cli.main(
        [
            "risk_flags",
            "--source",
            odd_source,
            f"--settings={settings_path}",
            "--output",
            output_path,
        ]
    )
    flags_df = spark.read.parquet(output_path).selectExpr(
        "any(risky_agency)", "any(risky_destination)"
    )
    assert flags_df.first() == (True, False)


def test_prints_result_when_no_output_path_is_given(odd_source, capsys):
    cli.main(["monthly_class_counts", "--source", odd_source])
    assert "2024-03-01" in capsys.readouterr().out
