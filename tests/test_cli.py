from types import SimpleNamespace

import pytest

from roomair.cli import main
from roomair.session import get_checkpoint_dir, new_scratch_path
from tests.builders import utc_time, deployment, device, make_reading, sample, values


@pytest.fixture
def data(dataset, real_now):
    return dataset(
        clean_readings=[make_reading(1, utc_time("2021-11-05 10:00"), 640)],
        raw_samples=[sample(1, utc_time("10:00"), 710)],
        devices=[device(1)],
        deployments=[deployment(1, site="Town Hall")],
    )


def test_job_accepts_arguments_as_cli_options(spark, data, tmp_path):
    options = [
        "--site-pattern",
        "%Hall",
        "--first",
        "2021-11-05",
        "--last",
        "2021-11-06",
    ]
    main(["site_extract", data, *options, "--save", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "co2") == [640]


@pytest.mark.usefixtures("spark")
def test_sql_command_can_query_views(data, capsys):
    main(["sql", data, "SELECT site, co2_zone_max FROM reading"])
    assert "Town Hall" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_sql_command_filters_by_day(data, capsys):
    main(
        [
            "sql",
            data,
            "SELECT 'rows=' || count(*) FROM reading",
            "--first-day",
            "2021-11-04",
        ]
    )
    assert "rows=0" in capsys.readouterr().out


def test_stream_processes_available_data_and_terminates(spark, data, tmp_path):
    store_dir = tmp_path / "store"
    main(
        [
            "follow_clean_minutes",
            str(store_dir),
            f"{data}/raw_samples*",
            str(tmp_path / "checkpoint"),
        ]
    )
    assert values(spark.read.parquet(f"{store_dir}/clean_readings.parquet"), "co2") == [
        710
    ]


def test_help_lists_jobs_and_streams(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "hourly_ingest" in help_text and "follow_alerts" in help_text


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_checkpoint_dir(session).startswith(str(tmp_path))
    assert get_checkpoint_dir(session) == dirs[1]
