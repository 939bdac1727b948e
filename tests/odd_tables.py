"""Generate a small test dataset in which almost every row is an edge case.

All names, numbers and deliberately corrupted text in this module are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablegate.register import COLUMNS, TEXT_COLUMNS
from tests.workbooks import ROWS, make_workbook

NAN, INF = math.nan, math.inf
START = datetime(2025, 1, 30, 23)

COMMON_EDGE_CASE_TEXTS = [None, "", " ", "\xa0", "\u200b", "\t\n", "null", "NaN"]
TEXTS = {
    "region_name": [
        "Hill",
        "Hill",
        "Shore",
        "hill",
        " Hill ",
        "Hil",
        "Shoré",
        "Shores",
    ],
    "state_name": ["Alvã", "Alvã", "ALVA", "Béu", "Beu", " Béu", "Twin", "Alva Sul"],
    "state_code": ["AA", "AA", "AA", "NA", "aa", " NA", "ZZ", "CC", "DD", "A"],
    "town": ["São Vertinópolis"] * 5
    + ["SAO VERTINOPOLIS", "Sao Vertinopolsi", "Sao Vertinopoli"],
    "unit_name": [
        "Hospital Geral Brumado",
        "Hospital Geral Brumada",
        "hospital geral brumado ",
        "Hospital Gerla Brumado",
        "Hospital Geral \U0001f691 Brumado",
        'Posto "A", \\ \u2013 B\nC',
        "ab" * 150,
        "ab" * 140 + "ba" * 12,
        "]^-x",
    ],
    "address": ["Rua Um, 1", "Rua  Um,\xa01", "Rua Um, 11", "a\u2014b\r", "\U0001f691"],
    "phone": [
        "(10) 2345-6789",
        "(10)\xa02345-6789\n",
        "(10) 92345-6789 / 3456-7890 e 0800 123 4567/ /2345 6789",
        "2345-6789 / (20) 2345-6789",
        "(١٠) 2345-6789",
        "Sem telefone",
    ],
    "unit_code": [
        *(f"{n:07d}" for n in range(12)),
        "000 0001",
        "000\xa00002",
        "0000003\n",
        "0000003\x85",
        "١234567",
        "123",
        "Not informed",
        " Not informed",
        "Not informed1-4",
        "Not informed2",
    ],
    "services": ["a, b", "a,b,", "a,\xa0,b", "á,a", "á, a", ",", "a b"],
    "service_abbrs": ["A,B", "B,A", "AAA", "A,,B,C", " A , A "],
    "serum_type": [
        "SAV",
        "sav",
        "SAXYZ/SAB",
        "SAB\n",
        "SAB/",
        " Soro Único",
        "soro unico",
        "-",
    ],
    "layer": ["units_a", "'units_a'", "units_a\n", "units_a\r", "units.a", "%"],
    "source_path": ["gis/units_a", "gis/unitsxa", "manual entry", "x/gis/" + "y" * 300],
}
POINTS = [
    *[
        (None, None),
        (NAN, NAN),
        (None, -50.5),
        (-10.5, NAN),
        (INF, -50.0),
        (-10.0, -INF),
    ],
    *[
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, -0.0),
        (0.0000004, 0.0),
        (-10.0, -50.0),
        (-50.5, -10.5),
    ],
    *[
        (-33.75, -73.99),
        (5.27, -32.39),
        (6.0, -34.0),
        (-1050.0, -50.5),
        (1e300, 1e-300),
    ],
    *[(10.0, 179.9997), (10.0, -179.9997), (10.0, 180.0), (10.0, -180.0)],
    *[(89.9997, 0.0), (89.9997, 170.0), (90.0, 5.0), (90.0, 77.0), (-90.0, 0.0)],
    *[(-10.1234565, -50.0000005), (-10.123457, -50.000001), (-10.1234564, -50.000001)],
]
NUMBER_TEXTS = [
    "1_0,5",
    "1__0",
    "1.0d",
    " -1e1\xa0",
    "-NAN",
    "+Infinity",
    "",
    "x",
    ".5",
    "5.",
    ".",
]

RULES = {
    "column_specs": [
        ("unit_code", "string", True, None),
        ("town", "string", True, ["Place", None, "City"]),
        ("address", "string", False, ["Place", "Street"]),
        ("lat", "float", True, ["latitude", "Latitude"]),
        ("lon", "float", False, ["Lng"]),
        ("beds", "int", False, []),
        ("layer", "category", False, []),
    ],
    "field_rules": [
        ("unit_code", r"^\d{7}$", 7, 7, "\t \n", True, ["Not informed", None], "MAJOR"),
        ("layer", "units_[a-z]+$", None, None, "\"' ", False, [], "INFO"),
        ("unit_name", None, 5, 120, " -]^", False, None, "MINOR"),
        ("phone", r"[\d\s()-]+$|Sem", None, None, "", True, [], "BLOCKER"),
        ("address", None, None, None, None, True, [], "MAJOR"),
        ("town", "a)(b", None, None, None, False, [], "MINOR"),
        ("lat", "x", None, None, None, False, [], "MAJOR"),
        ("postal_code", "([", 9, 9, None, False, [], "MAJOR"),
    ],
    "vocabularies": [
        ("region_name", ["Hill", None, "Shore", "Shorn"], True, False, "BLOCKER"),
        ("state_name", ["Alvã", "Béu", " "], False, True, "MINOR"),
        ("serum_type", ["SAV", "", "-"], True, True, "INFO"),
        ("layer", None, True, False, "MAJOR"),
        ("lat", ["1"], True, False, "MAJOR"),
    ],
    "state_names": [
        ("AA", ["Alvã", "Twin"]),
        ("NA", [None, "Béu", "Beu"]),
        ("CC", None),
        ("DD", ["TWIN"]),
    ],
    "region_states": [
        ("Shore", 2, ["NA", None]),
        ("Hill", 1, ["AA", "NA"]),
        ("Void", 3, None),
    ],
    "serum_aliases": [("soro único", "SAU")],
}

CSV_TEXTS = [
    ("a.csv", None, None),
    ("a.csv", None, ""),
    ("a.csv", None, "\ufeff\r\n\n"),
    ("a.txt", None, "unit_code\n1\n"),
    ("a.csv.bak", None, "unit_code\n1\n"),
    ("a.CSV", None, "unit_code,town,lat"),
    (
        "b.csv",
        None,
        '\ufeff"unit_code",City,Place,latitude\r\n007,a,"b,""c""\r\n\nd",1.5\r\n\r\n',
    ),
    (
        "c.csv",
        ";",
        '\n\nunit_code;town;lat;lat\n1 2;;1,5;x\n12;"";x\n12;a;1;2;3\n;\n \n""\n12',
    ),
    ("d.csv", "\t", "Lng\tunit_code\tTOWN\n\t\ufeffx\ta\rb\n1\t2\t3\t\n"),
    ("e.csv", "|", 'unit_code|town|Latitude\n1|"' + '""x\n' * 5000 + '"|nan\n'),
    ("f.csv", "\\", "unit_code\\town\\lat\nE\\Q\\ 1 \n"),
    ("g.csv", "]", "]unit_code]town\n1]2]\U0001f691\n"),
    ("h.csv", "%", 'unit_code%town\n"""%"%$1\n'),
]

WORKBOOKS = [
    ("good.XLSX", "units", make_workbook()),
    ("header.xlsx", "units", make_workbook('<row><c t="s"><v>2</v></c></row>')),
    ("empty.xlsx", "", make_workbook()),
    ("unknown.xlsx", "Units", make_workbook()),
    ("other.xlsx.bak", "units", make_workbook()),
    ("cut.xlsx", "units", make_workbook()[:200]),
    ("torn.xlsx", "units", make_workbook(ROWS + "<row>")),
    ("headless.xlsx", "units", make_workbook('<row r="2"><c><v>1</v></c></row>')),
    ("none.xlsx", None, None),
]

BROKEN_REPORTS = [
    '{"results":[]},"x":{}',
    '{"results":[]},{"results":[]}',
    '{"results":[],"a":NaN}',
    None,
    "",
    "{}",
    "null",
    '{"results": null}',
    '{"results": {}}',
    '[{"results": []}]',
    '{"results": []',
    '{"results": []}}',
    '{"results": []} and more',
    "{'results': []}",
    '{"results": [{"category": "vocab", "errors": [{}]}], "metadata": {"data_file": "cut',
]


def write(output_dir: Path, like: str, empty: bool = False) -> str:
    """Write the tables as Parquet, using the schemas from the data directory ``like``."""
    data = _data(random.Random(7))
    for name, rows in (data | RULES).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        rows = [] if empty and name in data else rows
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _data(rng: random.Random) -> dict[str, list]:
    ids = [-(2**62), -5, 0, 2**62, *rng.sample(range(1, 10_000), 296)]
    current = [{"row_id": row_id, **_random_facility(rng)} for row_id in ids]
    for row, (lat, lon) in zip(current[10:], POINTS):
        row.update(lat=lat, lon=lon)
    current += [{**row, "row_id": 20_000 + i} for i, row in enumerate(current[:45])]
    current += [{"row_id": 30_000}, {"row_id": 30_001}]
    prior = [_mutate_row(rng, row) for row in current if rng.random() < 0.9]
    prior += [{"row_id": 40_000 + i, **_random_facility(rng)} for i in range(10)]
    rng.shuffle(current)
    uploads, lines = _random_deliveries(rng)
    return {
        "facilities": current,
        "facilities_prior": prior,
        "uploads": uploads,
        "upload_rows": lines,
        "csv_files": [(file_id, *file) for file_id, file in enumerate(CSV_TEXTS)],
        "workbooks": [(file_id, *file) for file_id, file in enumerate(WORKBOOKS)],
        "run_reports": _random_reports(rng),
    }


def _random_facility(rng: random.Random) -> dict:
    row = {
        c: rng.choice(TEXTS[c] if rng.random() < 0.85 else COMMON_EDGE_CASE_TEXTS)
        for c in TEXT_COLUMNS
    }
    clustered_point = (-10.5 + rng.uniform(0, 0.012), -50.5 + rng.uniform(0, 0.012))
    row["lat"], row["lon"] = (
        clustered_point if rng.random() < 0.85 else rng.choice(POINTS)
    )
    return row


def _mutate_row(rng: random.Random, row: dict) -> dict:
    replacement = _random_facility(rng)
    return row | {name: replacement[name] for name in COLUMNS if rng.random() < 0.04}


def _random_deliveries(rng: random.Random) -> tuple[list, list]:
    def stringify_coordinates(row: dict) -> dict:
        for name in ("lat", "lon"):
            text = (
                None
                if row[name] is None
                else repr(row[name]).replace(".", rng.choice(".,"))
            )
            row[name] = text if rng.random() < 0.9 else rng.choice(NUMBER_TEXTS)
        return row

    valid_row = {
        "unit_code": "7654321",
        "state_code": "AA",
        "lat": "-10,5",
        "lon": "-50.5",
    }
    contents = {
        n: [
            stringify_coordinates(_random_facility(rng))
            for _ in range(rng.choice([1, 3, 40]))
        ]
        for n in range(12)
    }
    contents |= {
        12: contents[1][::-1],
        13: contents[1] + contents[1][:1],
        14: [{"town": "ab", "unit_name": "c"}, {}],
        15: [{"town": "a", "unit_name": "bc"}, {}],
        16: [{"town": "ab", "unit_name": "c"}, {"phone": ""}],
        17: [valid_row, valid_row | {"unit_code": "0000001"}],
        18: [valid_row],
        19: contents[1],
    }
    lines = []
    for upload_id, rows in contents.items():
        for line_no, row in enumerate(rows, 1):
            received_at = START + timedelta(hours=rng.choice([0, 1, 30, 60, 900]))
            age_seconds = rng.choice(
                [None, -1, 0, 168 * 3600, 168 * 3600 + 0.000001, 10**7]
            )
            edited_at = (
                None
                if age_seconds is None
                else received_at - timedelta(seconds=age_seconds)
            )
            key = {"upload_id": upload_id, "line_no": line_no}
            lines.append(
                {**row, **key, "received_at": received_at, "edited_at": edited_at}
            )
    lines += rng.choices(lines, k=40)

    original_ids = {
        12: 1,
        13: 1,
        19: 1,
        15: 14,
        16: 14,
        2: 2,
        3: 99,
        20: 1,
        21: 99,
        4: 0,
    }
    uploads = []
    for upload_id in range(1, 40):
        row_count = len(contents.get(upload_id, ()))
        declared_count = (
            row_count
            if upload_id == 17
            else rng.choice([None, 0, -1, row_count, row_count - 1, row_count + 11])
        )
        sender = rng.choice([None, "unknown", "a", "a", "a", "A"])
        received_at = START + timedelta(days=rng.randrange(3))
        header = _random_header(rng)
        uploads.append(
            (
                upload_id,
                sender,
                "f.csv",
                received_at,
                declared_count,
                original_ids.get(upload_id),
                header,
            )
        )
    return uploads, lines


def _random_header(rng: random.Random) -> list | None:
    default = [
        {"field_name": "unit_code", "field_type": "object"},
        {"field_name": "lat"},
    ]
    names = [
        None,
        "",
        "unit_code",
        "town",
        "Place",
        "City",
        "Street",
        "lat",
        "Lat",
        "Latitude",
    ]
    names += ["latitude", "Lng", "lng", "beds", "layer", "a.b", "é", "\U0001f691", "～"]
    types = [None, "object", "string", "float64", "float32", "int64", "category"]
    fields = [
        {"field_name": rng.choice(names), "field_type": rng.choice(types)}
        for _ in range(9)
    ]
    return rng.choice(
        [None, [], default, default, default[::-1], *[fields] * 4, [None, *fields]]
    )


def _random_reports(rng: random.Random) -> list:
    def drop_or_null_fields(fields: dict) -> dict:
        return {
            k: rng.choice([v] * 9 + [None])
            for k, v in fields.items()
            if rng.random() < 0.9
        }

    def make_findings() -> list:
        return [
            (
                drop_or_null_fields(
                    {
                        "severity": rng.choice(
                            ["BLOCKER", "MAJOR", "MINOR", "INFO", "major"]
                        ),
                        "message": rng.choice(
                            ['a "b" <c> & | d\n%s', "não → \U0001f691", ""]
                        ),
                        "row_indices": rng.choice([[], [1, None, 2], list(range(25))]),
                        "column": "lat",
                        "expected": rng.choice([1, "x", [1]]),
                        "details": {"results": [{"a": 1.5}], "text": "```"},
                    }
                )
                if rng.random() < 0.95
                else None
            )
            for _ in range(rng.choice([0, 0, 1, 5]))
        ]

    def make_result() -> dict | None:
        category = rng.choice(
            ["vocab", "geospatial", "uniqueness", "reproducibility", "ã/b=c", ""]
        )
        findings_by_channel = {
            name: make_findings() for name in ("errors", "warnings", "info")
        }
        return (
            drop_or_null_fields({"category": category, **findings_by_channel})
            if rng.random() < 0.95
            else None
        )

    def make_report_json() -> str:
        results = [make_result() for _ in range(rng.randrange(6))]
        document = {
            "results": results,
            **drop_or_null_fields({"metadata": {"data_file": "a<b", "row_count": 3}}),
        }
        return json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    texts = [make_report_json() for _ in range(60)] + BROKEN_REPORTS
    rows = [(rng.choice(["a", "a", "A", ""]), text) for text in texts] + [("lost", "{")]
    return [
        (report_id, dataset, START + timedelta(days=rng.randrange(12)), text)
        for report_id, (dataset, text) in enumerate(rows)
    ]
