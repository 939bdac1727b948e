"""Extract the XML of a single sheet from an .xlsx workbook (a zip archive of XML parts)."""

import io
import posixpath
import zipfile
import zlib
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

PARTS_TYPE = "error string, sheet string, strings string"
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    expat.ExpatError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_PARTS = pa.struct(dict.fromkeys(["error", "sheet", "strings"], pa.string()))


def sheet_parts(contents: pa.Array, sheets: pa.Array) -> pa.Array:
    """Return each workbook's sheet and shared strings XML, or an error if it is unreadable."""

    def extract_parts(content: bytes | None, sheet: int | str | None) -> tuple:
        try:
            return None, *_extract_sheet_xml(content or b"", sheet or 0)
        except _CORRUPT_FILE_ERRORS as error:
            return f"{type(error).__name__}: {error}", None, None

    return pa.array(
        list(map(extract_parts, contents.to_pylist(), sheets.to_pylist())), _PARTS
    )


def _extract_sheet_xml(content: bytes, sheet: int | str) -> list[str]:
    """Return the sheet XML and shared strings XML after checking that both are well-formed."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        tabs = ElementTree.parse(archive.open("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )
        matches = [
            tab for index, tab in enumerate(tabs) if sheet in (index, tab.get("name"))
        ]
        if not matches:
            raise ValueError(f"the workbook has no sheet {sheet!r}")
        rels = ElementTree.parse(archive.open("xl/_rels/workbook.xml.rels")).getroot()
        targets = {rel.get("Id"): rel.get("Target", "") for rel in rels}
        [rel_id] = [value for name, value in matches[0].items() if name.endswith("}id")]
        sheet_path = _resolve_part_name(targets[rel_id])
        sst_rels = (
            rel for rel in rels if rel.get("Type", "").endswith("/sharedStrings")
        )
        sst_path = _resolve_part_name(
            next(sst_rels, {}).get("Target", "sharedStrings.xml")
        )
        parts = archive.read(sheet_path), (
            archive.read(sst_path) if sst_path in archive.namelist() else b"<sst/>"
        )
    for xml in parts:
        expat.ParserCreate().Parse(xml, True)
    return [xml.decode() for xml in parts]


def _resolve_part_name(target: str) -> str:
    """Resolve a workbook relationship target to its path in the zip archive."""
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
