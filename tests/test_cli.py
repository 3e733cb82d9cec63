from firmroll.cli import main
from firmroll.plans.catalog import PLANS
from firmroll.publishing.file_target import FileTarget
from tests.support import collect_sorted_tuples, write_exports


def test_import_refresh_and_status_end_to_end(spark, tmp_path, capsys, monkeypatch):
    write_exports(
        tmp_path,
        organizations=["1,,,,,trades,2025-06-01 08:00:00+02"],
        identifier_entries=["1,42,,,"],
        name_entries=['1,1,"Hotel Lúky, s.r.o.",2020-01-01,,'],
    )
    (tmp_path / "en.json").write_text('[{"keyword": "Lodging", "terms": ["hotel"]}]')
    register_path = f"{tmp_path}/register"
    target_path = f"{tmp_path}/target"
    monkeypatch.setenv("FIRMROLL_TARGET", target_path)

    assert main(["import", "--exports", str(tmp_path), "--output", register_path]) == 0
    dictionary_args = ["--dictionaries", str(tmp_path), "--country", "EN"]
    assert main(["refresh", "--source", register_path, *dictionary_args]) == 0
    assert main(["status", "--target", target_path]) == 0

    stdout = capsys.readouterr().out
    assert "name_entries: 1 rows" in stdout and "live in slot B" in stdout
    served_df = FileTarget(spark, target_path).read_active_snapshot().served()
    assert collect_sorted_tuples(served_df.select("ico", "keywords")) == [
        ("00000042", ["lodging"])
    ]


def test_missing_target_prints_one_line_error_and_exits_nonzero(capsys, monkeypatch):
    monkeypatch.delenv("FIRMROLL_TARGET", raising=False)
    assert main(["refresh", "--source", "anywhere"]) == 1
    assert capsys.readouterr().err == "firmroll: give --target or set FIRMROLL_TARGET\n"


def test_run_command_writes_plan_result(spark, awkward, tmp_path):
    assert (
        main(
            [
                "run",
                "segment_sizes",
                "--tables",
                awkward,
                "--result",
                f"{tmp_path}/sizes",
            ]
        )
        == 0
    )
    assert "share" in spark.read.parquet(f"{tmp_path}/sizes").columns


def test_list_command_prints_all_plans(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
