"""Tests for the command-line interface."""

import inspect

import pytest

from riskframe.cli import build_parser, main
from tests.support import read_csv_export

COMMANDS = [
    *(
        "demo out --rows 5",
        "load-log in out",
        "load-uploads in out --purpose predict",
        "features in out",
    ),
    *("fit-preprocessor in out", "preprocess in saved out", "export-model model out"),
    *("load-csv-log in out", "inspect in out --purpose predict"),
    *("explore in out", "query fraud_by_type in", "evaluate in out --column score"),
    *(
        "train in out",
        "train-boosted in out",
        "train-oversampled in out",
        "train-upload in out",
    ),
    *("train-upload --demo out", "search in out --false-alarm-budget 0.02"),
    *(
        "score in model out",
        "score-by-card in cards out",
        "train-and-score labelled in out --model random_forest",
    ),
    *(
        "request trained DEBIT 1 2 3 4 5",
        "stream-log in out --every 1s",
        "stream-score in model out",
    ),
    *(
        "stream-score-by-card in cards out",
        "stream-train-and-score in log out",
        "monitor-hours in out",
    ),
    *(
        "monitor-sliding in out",
        "monitor-types in out",
        "monitor-alerts in cards out",
        "monitor-arrivals in out",
    ),
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_args_match_job_signature(command):
    args = vars(build_parser().parse_args(command.split()))
    job_kwargs = {
        name: value
        for name, value in args.items()
        if name not in ("job", "master", "conf", "show", "every")
    }
    assert inspect.signature(args["job"]).bind("session", **job_kwargs)


@pytest.mark.parametrize(
    "command, text",
    [("--help", "train-boosted"), ("query --help", "exact area under the ROC")],
)
def test_help_lists_commands_and_queries(command, text, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert text in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
class TestRunning:
    def test_demo_payments_can_be_written_and_scored(self, odd_dir, tmp_path, capsys):
        assert main(["--show", "0", "demo", str(tmp_path), "--rows", "30"]) == 0
        assert not capsys.readouterr().out
        assert (
            main(
                [
                    "score-by-card",
                    f"{tmp_path}/demo_upload",
                    f"{odd_dir}/scorecards.parquet",
                    str(tmp_path),
                ]
            )
            == 0
        )
        assert "fraud_probability" in capsys.readouterr().out
        assert len(read_csv_export(tmp_path / "fraud_predictions")) == 30

    def test_named_query_prints_results(self, odd_dir, capsys):
        assert main(["query", "fraud_by_type", odd_dir]) == 0
        assert "CASH_OUT" in capsys.readouterr().out

    def test_stream_processes_available_data_and_stops(self, odd_dir, tmp_path, capsys):
        assert (
            main(["monitor-types", f"{odd_dir}/payment_feed.parquet", str(tmp_path)])
            == 0
        )
        assert "UNTIMED" in capsys.readouterr().out

    @pytest.mark.parametrize(
        "command, message",
        [
            ("train-upload out", "nothing to train on"),
            ("features no/such/log out", "nothing at no/such/log"),
            ("request trained DEBIT -1 0 0 0 0", "not negative: amount"),
        ],
    )
    def test_invalid_input_exits_with_error_message(self, command, message, capsys):
        assert main(command.split()) == 2
        assert message in capsys.readouterr().err
