import pytest

from stockloom.cli import build_parser, main
from stockloom.commands import COMMANDS
from tests.chain import make_docket, make_order_line, sale, shelf, make_web_item
from tests.support import rows


def test_every_command_prints_help(capsys):
    for (group, _), jobs in COMMANDS.items():
        for name in jobs:
            with pytest.raises(SystemExit, match="0"):
                main([group, name, "--help"])
            assert f"stockloom {group} {name}" in capsys.readouterr().out


def test_daily_workflow_end_to_end(spark, extracts, tmp_path, capsys):
    source_dir = extracts(
        delivery_dockets=[make_docket(1, "A", {"P003": 2}, 0)],
        till_lines=[sale(1, "A", "P003", 1, 1)],
        reservation_changes=make_order_line(1, "A", "A", "P003", 2, held=2),
        store_stock=[shelf("A", "P003", 5, reserved=2)],
        web_products=[make_web_item("P003", 6)],
    ).folder
    source_args = [
        "--sources",
        source_dir,
        "--operations",
        str(tmp_path / "operations"),
    ]
    path_args = [*source_args, "--warehouse", str(tmp_path / "warehouse")]

    assert main(["warehouse", "build", *path_args]) == 0
    assert main(["warehouse", "check", *path_args]) == 1
    assert "Failed checks: no_rejects, stock_reconciles" in capsys.readouterr().err
    assert main(["warehouse", "add-items", *path_args, "--items", "P003"]) == 0
    assert (
        main(
            [
                "orders",
                "cancel-overdue",
                *source_args,
                "--days",
                "1",
                "--as-of",
                "2026-04-22",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "website",
                "refresh-and-record",
                *path_args,
                "--as-of",
                "2026-04-22T12:00+10:00",
            ]
        )
        == 0
    )
    assert main(["warehouse", "check", *path_args]) == 0

    report_path = str(tmp_path / "found")
    assert (
        main(
            [
                "report",
                "stock-search",
                *path_args,
                "--text",
                "p003",
                "--store-code",
                "SA",
                "--save",
                report_path,
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(report_path), "in_store_quantity", "reserved_quantity"
    ) == [(7, 0)]


def test_named_query_accepts_parameters_as_options(extracts, capsys):
    source_dir = extracts(
        reservation_changes=make_order_line(77, "A", "A", "P001", 2, held=2)
    ).folder
    assert (
        main(
            [
                "query",
                "cancel_overdue_orders",
                "--source-dir",
                source_dir,
                "--days",
                "5",
            ]
        )
        == 0
    )
    assert "Not collected within 5 days" in capsys.readouterr().out


def test_boolean_flag_uses_job_default():
    search_args = ["query", "stock_search", "--source-dir", "extracts"]
    assert build_parser().parse_args(search_args).low_only is True
    assert build_parser().parse_args([*search_args, "--no-low-only"]).low_only is False
    assert (
        build_parser()
        .parse_args(["report", "stock-search", "--sources", "extracts"])
        .low_only
        is False
    )
