"""Tests that reject files are written and named on the executors, with the same output on any file system."""

from unittest import mock

import pyarrow as pa
import pytest

from tallyhouse import files
from tallyhouse.contracts import Contract, Field
from tallyhouse.plans.returns import write_reject_files
from tallyhouse.sources.inbox import Inbox
from tests.support import write_file


def texts(folder):
    return {
        str(part.relative_to(folder)): part.read_bytes().decode()
        for part in folder.glob("*/part-*")
    }


def test_write_reject_files_avoids_per_file_probes_and_renames(spark, tmp_path):
    for i in range(40):
        write_file(tmp_path / "in", f"{i}.csv", f"n\n1\nx{i}", modified=60)
    inbox = Inbox(spark, str(tmp_path / "in"))
    contract = Contract("1.0", (Field("n", "int"),))
    with (
        mock.patch.object(files, "probe", wraps=files.probe) as probe_spy,
        mock.patch.object(files, "rename", wraps=files.rename) as rename_spy,
    ):
        assert write_reject_files(inbox, contract, str(tmp_path / "back")) == 40
    assert (probe_spy.call_count, rename_spy.call_count) == (0, 0)
    assert texts(tmp_path / "back") == {
        f"{n}_rejected_19700101000100.csv/part-00000.csv": f"n,rejection_reason\nx{n},n:type\n"
        for n in range(40)
    }
