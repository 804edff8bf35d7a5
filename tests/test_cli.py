"""The command-line entry points."""

from meterline import cli


def test_load_month_and_report(spark, sf001, workdir, capsys):
    cli.main(["load-month", "--tables", sf001, "--warehouse", f"{workdir}/wh",
              "--service", "yellow", "--year", "2023", "--month", "1"])
    out = capsys.readouterr().out
    assert '"rows_inserted":' in out
    cli.main(["load-month", "--tables", sf001, "--warehouse", f"{workdir}/wh",
              "--service", "yellow", "--year", "2023", "--month", "1"])
    assert '"rows_inserted": 0' in capsys.readouterr().out
    cli.main(["report", "daily_trip_summary", "--tables", sf001, "--out", f"{workdir}/daily"])
    assert spark.read.parquet(f"{workdir}/daily").count() > 0
