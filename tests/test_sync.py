"""End-to-end tests for the sync job, its handler and the CLI."""

import pyarrow as pa
import pytest

from tallyhouse import cli, handler
from tallyhouse.schemas import PRICES, PRODUCTS
from tallyhouse.warehouse.parquet import ParquetWarehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"), [PRICES, PRODUCTS])


def test_unknown_deleter_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.parse(
            [
                "vacuum",
                "--root",
                "anywhere",
                "--deleter",
                "tests.buckets:no_such_function",
            ]
        )
    assert "no_such_function" in capsys.readouterr().err
