"""Tests for loading .xlsx files by path through the Python API and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from pricebook import Pricebook
from pricebook.jobs import all_jobs

RED_WINE_KEY = {"cspcid": "1042", "pid": "000000007307"}
JUNE_OFFER = {"cspcid": "1042", "date_from": "2026-06-01", "date_to": "2026-06-28"}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def book(spark, root):
    return Pricebook(spark, root)


@pytest.fixture
def deliver(tmp_path):
    def write_file(name, content):
        (tmp_path / name).write_bytes(content)
        return str(tmp_path / name)

    return write_file


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
