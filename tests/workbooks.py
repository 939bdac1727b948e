"""Test helpers: a builder for small XLSX workbooks and a reference XLSX reader."""

import io
import re
import zipfile
from xml.etree import ElementTree

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'

# Covers shared, rich-text and blank strings, gaps, rows and cells without a reference attribute,
# a formula and an error cell.
ROWS = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
<c r="AB1" t="s"><v>2</v></c><c t="s"><v>0</v></c></row>
<row><c t="inlineStr"><is><t>0012345</t></is></c><c/><c><v>-10.5</v></c>
<c r="AB2" t="s"><v>3</v></c><c><v>9</v></c></row>
<row r="3"/><row r="4"><c r="A4" t="str"><f>A2</f><v>12</v></c><c r="C4" t="e"><v>#N/A</v></c></row>
<row><c r="AB5" t="inlineStr"><is><r><t xml:space="preserve"> </t></r>
<r><t>&#10;</t></r></is></c></row>
<row r="6"><c r="XFD6"><v>1</v></c></row><row r="9"><c r="A9" s="1"/><c t="s"><v>4</v></c></row>
"""
SHARED_STRINGS = """
<si><t>unit_code</t></si><si><r><t>Lati</t></r><r><rPr><b/></rPr><t>tude</t></r></si>
<si><t>town</t></si><si><t>São &amp;_x000D_ Co_x005F_x0041_</t><rPh><t>hint</t></rPh></si>
<si><t/></si>
"""


def make_workbook(
    rows_xml: str = ROWS,
    strings_xml: str = SHARED_STRINGS,
    strings_part: str | None = None,
) -> bytes:
    """Build a workbook with an empty "cover" sheet followed by a "units" sheet holding the rows."""
    strings_rel = (
        f'<Relationship Id="c" Type="kinds/sharedStrings" Target="{strings_part}"/>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_NS} xmlns:r="r"><sheets><sheet name="cover" r:id="b"/>'
        '<sheet name="units" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="/xl/one.xml"/>'
        f'<Relationship Id="b" Target="two.xml"/>{strings_rel if strings_part else ""}</Relationships>',
        "xl/one.xml": f"<worksheet {_NS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/two.xml": f"<worksheet {_NS}><sheetData/></worksheet>",
        f"xl/{strings_part or 'sharedStrings.xml'}": f"<sst {_NS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, xml in parts.items():
            archive.writestr(part_name, xml)
    return buffer.getvalue()


def read_cells(
    content: bytes | None, sheet_name: str | None, include_numbers: bool = True
) -> dict[tuple[int, int], str]:
    """Return non-empty cell values by (row, column), or an empty dict for an unreadable sheet."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheet_entries = ElementTree.parse(archive.open("xl/workbook.xml")).findall(
            ".//{*}sheet"
        )
        sheet_entry = [
            s for s in sheet_entries if not sheet_name or s.get("name") == sheet_name
        ][0]
        rel_id = next(
            value for name, value in sheet_entry.items() if name.endswith("}id")
        )
        relationships = ElementTree.parse(archive.open("xl/_rels/workbook.xml.rels"))
        target = relationships.find(f"*[@Id='{rel_id}']").get("Target")
        sheet = ElementTree.parse(
            archive.open(target[1:] if target[0] == "/" else f"xl/{target}")
        )
    except (zipfile.BadZipFile, LookupError, ElementTree.ParseError):
        return {}

    def extract_text(item) -> str:
        joined = "".join(
            t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), joined)

    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        ElementTree.XML(archive.read("xl/sharedStrings.xml"))
        if has_shared_strings
        else []
    )
    cells, row_no = {}, 0
    for row in sheet.findall(".//{*}row"):
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")[::-1]
            col_no = (
                sum((ord(c) - 64) * 26**n for n, c in enumerate(letters)) or col_no + 1
            )
            match cell.get("t"), cell.findtext("{*}v"):
                case "s", index:
                    cells[row_no, col_no] = extract_text(shared_strings[int(index)])
                case "inlineStr", _:
                    cells[row_no, col_no] = extract_text(cell.find("{*}is"))
                case cell_type, value if cell_type == "str" or (
                    include_numbers and cell_type != "e"
                ):
                    cells[row_no, col_no] = value
    return {position: value for position, value in cells.items() if value}
