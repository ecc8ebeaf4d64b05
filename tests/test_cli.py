import json

import pytest

from tallyhouse.cli import main
from tests.support import write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_generate_load_and_query_end_to_end(spark, run, tmp_path):
    catalogue = tmp_path / "catalogue"
    movements = tmp_path / "movements"
    warehouse = tmp_path / "warehouse"
    run("generate", catalogue, movements, "--products", 10, "--movements", 500)
    summary = run("cycle", catalogue, movements, warehouse)
    accepted_count = summary["movements"]["accepted"]
    orphan_count = summary["movements"]["orphans"]
    assert summary["catalogue"] == {"valid": 10, "rejected": 0, "skipped": False}
    assert accepted_count + orphan_count == 500 and orphan_count > 0
    assert run("replay", warehouse) == {"replayed": 0, "still_pending": orphan_count}

    run("query", "running_stock", warehouse, "--output", tmp_path / "card")
    assert spark.read.parquet(str(tmp_path / "card")).count() == accepted_count


def test_validate_single_file(run, tmp_path):
    lines = ["sku,schema_version,movement_type,quantity,reason,occurred_at"]
    lines += [
        f"SKU-00001,1.0,OUT,{quantity},dock,2024-01-01" for quantity in (-1, -2, 3)
    ]
    write_file(tmp_path, "today.csv", "\n".join(lines))
    assert run("validate", tmp_path / "today.csv") == {
        "valid": 2,
        "quantity:out_positive": 1,
    }
    with pytest.raises(FileNotFoundError):
        run("validate", tmp_path / "tomorrow.csv")


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "anywhere")
