import pytest

from tests.comparison import collect_sorted_rows
from tests.shops import MINI_SHOP, MINI_SUMMARY, write_shop_tables
from tillbook.cli import main
from tillbook.registry import all_jobs


@pytest.fixture
def storage(warehouse):
    return [
        "--warehouse",
        warehouse.folder.rpartition("/")[0],
        "--namespace",
        warehouse.database,
    ]


def test_etl_writes_to_specified_table_and_csv(mini_dir, warehouse, storage, tmp_path):
    csv_path = tmp_path / "summary.csv"
    output_args = [
        "--table",
        "customer_summary",
        "--csv",
        str(csv_path),
        "--single-file",
    ]
    assert main(["etl", "--data", mini_dir, *output_args, *storage]) == 0
    assert collect_sorted_rows(warehouse.read("customer_summary")) == MINI_SUMMARY
    assert (
        csv_path.read_text().splitlines()[2]
        == '2,"Bo ""B"" O\'Test, Jr",,1,10.00,10.0,Camping'
    )


def test_etl_exits_with_1_when_a_check_fails(storage, tmp_path, caplog):
    data_dir = write_shop_tables(
        tmp_path / "shop", **{**MINI_SHOP, "shop_order_items": [(1, 1, 1, 0)]}
    )
    assert (
        main(
            [
                "etl",
                "--data",
                data_dir,
                "--csv",
                str(tmp_path / "summary.csv"),
                *storage,
            ]
        )
        == 1
    )
    assert "positive_total_revenue" in caplog.text
    assert not (tmp_path / "summary.csv").exists()


def test_run_passes_options_and_writes_the_result(
    spark, mini_dir, warehouse, storage, tmp_path
):
    output_path = str(tmp_path / "result")
    options = ["--data", mini_dir, "--set", "share=1", "--output", output_path]
    assert main(["run", "sample_with_keys_intact", *options, *storage]) == 0
    assert (
        spark.read.parquet(output_path).count()
        == warehouse.read("customers").count()
        == 6
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["etl"],
        ["run", "no_such_job", "--data", "x"],
        ["run", "bulk_append", "--data", "x", "--set", "colour=red"],
        ["run", "cancellation_risk", "--data", "x", "--set", "cutoff=soon"],
    ],
)
def test_invalid_arguments_exit_with_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_jobs())
    assert all(description.endswith(".") for description in lines[1::2])
