"""Test the CLI end to end, from CSV input to model evaluation."""

import json
from datetime import datetime

import pytest

from tests.awkward_tables import wavy
from tests.support import day
from tillcast import cli


def run(capsys, *args) -> dict:
    assert cli.main([*map(str, args), "--show", "0"]) == 0
    return json.loads(capsys.readouterr().out)


def test_trains_lasso_from_csv_end_to_end(spark, tmp_path, output, capsys):
    source = tmp_path / "sales.csv"
    lines = [
        f"{day(d)},Shop {shop},Fresh fruit,{wavy(d + shop):.2f}"
        for shop in range(10)
        for d in range(60)
    ]
    source.write_text("\n".join(["Fecha,Sucursal,Familia,Venta neta s/IVA", *lines]))

    export_report = run(
        capsys,
        "export-files",
        "--source",
        source,
        "--output",
        output,
        "--more-than",
        50,
        "--min-len",
        60,
    )
    split_report = run(
        capsys,
        "split-files",
        "--source",
        f"{output}/files",
        "--output",
        f"{output}/splits",
        "--val",
        0.3,
    )
    train_report = run(
        capsys,
        "train-lasso",
        "--source",
        f"{output}/splits",
        "--output",
        f"{output}/lasso",
    )
    assert export_report["files"] == 10 and split_report["files"] == {
        "train": 5,
        "val": 3,
        "test": 2,
    }
    assert (
        train_report["splits"]["val"] == {"files": 3, "rows": 180}
        and train_report["weights"]
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["preview-exports", "--source", str(tmp_path / "nowhere")])
    assert exc_info.value.code == 1 and "Input not found" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "--show" in capsys.readouterr().out


def test_options_parse_to_expected_types():
    options = cli.build_parser().parse_args(
        "merge-daily --source a --output b --until 2024-07-01 --n-loads 3".split()
    )
    assert (options.until, options.n_loads, options.history) == (
        datetime(2024, 7, 1),
        3,
        None,
    )


def test_parses_feature_and_architecture_options():
    def parse(line: str):
        return cli.build_parser().parse_args(
            [*line.split(), "--source", "a", "--output", "b"]
        )

    assert parse("train-lasso --lags 1 2 --means").lags == [1, 2]
    assert (
        parse(
            "train-network --network transformer:lookback=14,layers=3"
        ).network.dimensions["layers"]
        == 3
    )
    assert dict(
        parse("search-features --feature-sets short=1,7/ wide=/28").feature_sets
    )["wide"].means == (28,)
    assert dict(parse("search-shapes --shapes small=lstm:first_units=8").shapes)[
        "small"
    ].shapes["l1_u"] == (8, 32)
