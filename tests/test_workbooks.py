"""Tests for .xlsx parsing, using handwritten XML and synthetic corrupt files."""

import io
import random
import zipfile

import pyarrow as pa
import pytest

from pricebook import workspace
from pricebook.plans.ingest.delivery_checks import workbook_cells
from tests.support.tables import collect_row_counts
from tests.support.xlsx_files import make_workbook

FORMATS = [
    "yyyy\\-mm\\-dd",
    "[$-409]mmm",
    "0&quot; mL&quot;",
    "0.00;[Red]\\-0.00",
    "h:mm",
    "[mm]",
    "0\\d",
]
STYLES = (
    "<numFmts>"
    + "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode="{code}"/>'
        for n, code in enumerate(FORMATS)
    )
    + '</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    + "".join(f'<xf numFmtId="{164 + n}"/>' for n in range(len(FORMATS)))
    + "</cellXfs>"
)
STRINGS = (
    '<si><t xml:space="preserve"> a &amp; b </t></si><si><t/></si>'
    "<si><r><rPr><b/></rPr><t>Wi</t></r><r><t>ne</t></r><rPh><t>hint</t></rPh></si>"
)


def corrupt_bytes(content, rng):
    corrupted = bytearray(content)
    for _ in range(rng.randrange(1, 4)):
        corrupted[rng.randrange(len(corrupted))] = rng.choice(
            [rng.randrange(256), *b"019-Ae "]
        )
    return bytes(corrupted)


def corrupt_zip_entry(content, rng):
    source = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    target_entry = rng.choice(source.namelist())
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source.namelist():
            archive.writestr(
                name,
                (
                    corrupt_bytes(source.read(name), rng)
                    if name == target_entry
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


@pytest.mark.parametrize("most_waves", [0, 32])
def test_workbook_cells_reads_directory_as_large_or_small_input(
    spark, tmp_path, monkeypatch, most_waves
):
    monkeypatch.setattr(workspace, "_MOST_WAVES", most_waves)
    (tmp_path / "_old").mkdir()
    (tmp_path / "june").mkdir()
    (tmp_path / "june" / "list 100% [é]+.xlsx").write_bytes(
        make_workbook({2: [None, "x"]})
    )
    (tmp_path / "empty one.xlsx").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not a workbook")
    edge_case_names = ["_a.xlsx", "june/.b.XLSX", "c.Xlsx", "_old/d.xlsx"]
    for name in edge_case_names:
        (tmp_path / name).write_bytes(make_workbook({1: [name]}))
    assert collect_row_counts(workbook_cells(spark, str(tmp_path))) == {
        **{(f"file:{tmp_path}/{name}", 1, 1, name): 1 for name in edge_case_names},
        (f"file:{tmp_path}/june/list 100% [é]+.xlsx", 2, 2, "x"): 1,
        (f"file:{tmp_path}/empty one.xlsx", 0, 0, None): 1,
    }
