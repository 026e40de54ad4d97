"""Tests for reading rewrite pairs from XLSX and CSV files."""

import io
from zipfile import ZipFile

import pytest

from siftworks.errors import InputError
from siftworks.plans.rewriting.pairs import pair_review_clean
from siftworks.sources.pairs import read_pair_sheet
from tests.support import write_files

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Synthetic workbook whose first sheet is not stored in sheet1.xml.
WORKBOOK_PARTS = {
    "xl/workbook.xml": f'<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="a" Target="worksheets/sheet1.xml"/><Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>
        </Relationships>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN_XMLNS}>
        <si><t> Non_Inclusiva </t></si><si><t>inclusiva</t></si><si><t>inclusiva_2</t></si><si><t>validazione</t></si>
        <si><r><t>uno </t></r><r><t>&amp; due</t></r></si><si><t>yes</t></si></sst>""",
    "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN_XMLNS}><sheetData>
        <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c t="s"><v>3</v></c></row>
        <row><c r="A2" t="s"><v>4</v></c><c r="B2"><v>12</v></c><c r="D2" t="s"><v>5</v></c><c r="AA2"/></row>
        <row><c r="A3"/></row>
        <row><c r="C4" t="inlineStr"><is><t>meglio così</t></is></c><c t="s"><v>5</v></c></row>
        </sheetData></worksheet>""",
}


def make_workbook():
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, part in WORKBOOK_PARTS.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def test_read_pair_sheet_combines_xlsx_and_csv_files(spark, tmp_path):
    csv_bytes = "lang;inclusiva;non_inclusiva\r\nen;café;\r\n".encode("cp1252")
    input_dir = write_files(
        tmp_path / "in", {"b.csv": csv_bytes, "a.xlsx": make_workbook()}
    )
    assert sorted(map(tuple, read_pair_sheet(spark, input_dir).collect())) == [
        (1, "it", "uno & due", "12", None, "yes", None),
        (2, "it", None, None, "meglio così", "yes", None),
        (3, "en", None, "café", None, None, None),
    ]
    assert {
        row.pair_id: row.inclusiva
        for row in pair_review_clean(spark, input_dir).collect()
    } == {
        1: "12",
        2: "meglio così",
    }


@pytest.mark.parametrize(
    ("name", "message"),
    [("a.csv", "a.csv lacks one of the columns"), ("a.txt", "holds neither")],
)
def test_read_pair_sheet_raises_without_valid_sheets(spark, tmp_path, name, message):
    with pytest.raises(InputError, match=message):
        read_pair_sheet(spark, write_files(tmp_path, {name: b"inclusiva,other\na,b"}))
