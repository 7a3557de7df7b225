"""Generate a small dataset of edge-case rows. All data is synthetic, much of it corrupt on purpose.

Values are sampled from small pools so that key collisions, cyclic links and rule edge cases
occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from quire.schemas import TABLES
from tests.support import make_dump_line, field, write_parquet

IDS = [f"{number:08d}{'X' if number % 7 == 0 else number % 10}" for number in range(70)]
COLLECTIONS = ["böm", "böink", "ii", "iii", "iv", "iv", "schreibmeister", "a/b: c%"]
DATES = [date(2023, month, 5) for month in (1, 2, 4, 5)]
TEXTS = [
    *(
        "Chronik",
        "Bu\u0308cher",
        "\u0308 first",
        "𝔄" * 160,
        "Teil : ",
        " : ",
        " outer spaces ",
    ),
    *(
        'say "no"',
        "a,b",
        "back\\slash\\",
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        "; x ;",
        "5 $a 6",
    ),
]
SHELFMARKS = [
    *(
        "Bö M 3",
        "Bo\u0308 M 12",
        "Boe M 4",
        "Bö Ink 7",
        "Bö Ink 7 (Angeb. 1)",
        "Bö M 3 angeb. 2",
    ),
    *(
        "II 5",
        "II 30,2",
        "II\t5",
        "II7",
        "III 100",
        "III 9",
        "III 30,13",
        "III\u0301 2",
    ),
    *(
        "IV",
        "IV 9",
        "IV 09",
        "IV 9a",
        "IV 9 b",
        "IV 9, 2",
        "IV 10",
        "IV 114, 13a",
        "iv 9",
        "12",
    ),
    *("IV " + "9" * 45, "IV 9 ( ANGEB. 3)", " IV 9", "(angeb."),
]
EXTENT_PIECES = [
    *(
        "12 S.",
        "[4] Bl.",
        "101 Sp.",
        "3 Bogen",
        "7 S",
        "XII",
        "iix",
        "und",
        "2 Bde.",
        "1-20 Bl.",
    ),
    *(
        "S. 10-25",
        "S 30 - 8",
        "120 [i.e. 122] S.",
        "IV, das heißt",
        "[5]-[9]3",
        "1234567890 S.",
    ),
]
NUMBERS = ["0", " 0", "0.0", "110", "45", "1.5", "-2", "1,5", "max 60", "3\n", "1e2"]
UNPARSEABLE_YEARS = ["ca. 1700", "[]", "1700\n", "9" * 10]
VALUES_BY_TYPE = {
    "int": [0, 1700, 1785, 1786],
    "double": [0.0, -1.0, 2.5, 30.0],
    "boolean": [True, False],
}
VALUE_POOLS = {
    "akz": [
        "L-1",
        "L-2",
        "L-12",
        "L-21",
        "l-1",
        "L -2",
        "L-",
        "L",
        "Ä-1",
        "A\u0308-1",
        " ",
    ],
    "bbg": ["Aal"] * 6 + ["Abvz"] * 4 + ["Hal", "Hfl", "Pa", "Aaqc", "Qd", "Oa", "Oal"],
    "jahr": ["1700", "1785", "1786", "1830", "17XX", "[178x]", *UNPARSEABLE_YEARS],
    "standort": ["DBSM/M", "DBSM/M", "DBSM/M", "DBSM/DA", "dbsm"],
    "ausleihcode": ["i", "i", "g", "e", "E", "ge"],
    "bibliothek": ["009030115", "009033645", "009033645", "0090336450"],
    "einrichtung": ["1", "2"],
    "exemplar": ["01", "02", "100"],
    "wert": ["1200", "1200 EUR", "350,50", "ca. 800", "0", "5\n"],
    "x": ["00"] * 6 + ["01", "08", "09", " 01"],
    "whitelist": ["x", " ", "nein", None, None],
    "restaurierung": ["x", "X", None],
    "column_name": [
        "binding_type",
        "opening_angle",
        "supervised",
        "test_phase",
        "remark",
    ],
    "note": ["Desk 1: loose", "Desk 2:", "no colon", "a:b:c", ":\nanonymous"],
    "code": ["yy", "yyb", "ya", "YY"],
    "remark": ["Angeb. 1", "angeb", "ANGEB", *TEXTS],
    "subject": ["041799844", "041799844 ", "1", "2"],
    "idn": [*IDS, "unknown", "12345678\n"],
    **dict.fromkeys(["signatur", "signatur_a", "signatur_g"], SHELFMARKS),
    **dict.fromkeys(["opening_angle", "restoration_hours"], NUMBERS),
}
LINK_COLUMNS = ("f4243", "f4256", "f4241", "f4105_9")

# Maps each tag to its probability and the value pool for each subfield.
TITLE_FIELDS = {
    "002@": (0.95, {"0": "bbg"}),
    "011@": (0.8, {"a": "jahr"}),
    "017A": (0.6, {"a": "code"}),
    "021A": (0.9, {"a": "text", "d": "text", "Y": "text"}),
    "021B": (0.3, {"l": "text", "a": "text"}),
    "034D": (0.8, {"a": "umfang"}),
    "036H": (0.3, {"9": "idn", "8": "text", "g": "text"}),
    "039B": (0.3, {"9": "idn"}),
    "039D": (0.2, {"9": "idn"}),
    "039I": (0.3, {"9": "idn"}),
    "044P": (0.6, {"9": "subject"}),
    "070A": (0.4, {"c": "remark"}),
}
SHELF_SUBFIELDS = {
    "f": "standort",
    "a": "signatur_a",
    "g": "signatur_g",
    "d": "ausleihcode",
}
COPY_FIELDS = {
    "209A": (0.95, {**SHELF_SUBFIELDS, "c": "text", "x": "x"}),
    "209C": (0.8, {"a": "akz"}),
    "220C": (0.3, {"w": "wert"}),
    "237A": (0.4, {"a": "text", "k": "text"}),
    "247C": (0.3, {"9": "bibliothek", "T": "text"}),
    "208@": (0.2, {"a": "text"}),
}


class MessyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.records = {idn: self.fields(idn) for idn in IDS}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, pool_name: str) -> str | None:
        if self.chance(0.06):
            return ""
        if pool_name == "umfang":
            pieces = self.random.choices(EXTENT_PIECES, k=self.random.randint(1, 3))
            return self.random.choice([" ", ", "]).join(pieces)
        return self.random.choice(VALUE_POOLS.get(pool_name, TEXTS))

    def cell(self, column: str, dtype: str):
        if column == "collection":
            return self.random.choice(COLLECTIONS)
        if self.chance(0.85 if column in LINK_COLUMNS else 0.12):
            return None
        if column in LINK_COLUMNS:
            return self.random.choice(["", "|", " , "]).join(
                [self.value("idn"), self.value("idn")]
            )
        return (
            self.random.choice(VALUES_BY_TYPE[dtype])
            if dtype in VALUES_BY_TYPE
            else self.value(column)
        )

    def row(self, table_name: str, **overrides) -> dict:
        columns = [
            (item.name, item.dataType.simpleString()) for item in TABLES[table_name]
        ]
        return {
            c: overrides[c] if c in overrides else self.cell(c, dtype)
            for c, dtype in columns
        }

    def numbered(self, rows: list[dict], column: str) -> list[dict]:
        """Set ``column`` to an increasing sequence with gaps and return the rows shuffled."""
        number = 0
        for row in rows:
            number += self.random.choice([1] * 30 + [3, 2**33])
            row[column] = number
        return self.random.sample(rows, len(rows))

    def some_fields(self, field_specs: dict, suffix: str = "") -> list[dict]:
        fields = []
        for tag, (probability, codes) in field_specs.items():
            for _ in range(self.chance(probability) * (1 + self.chance(0.15))):
                repeats = {
                    code: self.random.choice([0, 1, 1, 1, 1, 1, 1, 2]) for code in codes
                }
                subfields = [
                    c + self.value(codes[c]) for c in codes for _ in range(repeats[c])
                ]
                fields.append(field(tag + suffix, *subfields or ["z"]))
        return fields

    def fields(self, idn: str) -> list[dict]:
        fields = [field("003@", f"0{idn}"), *self.some_fields(TITLE_FIELDS)]
        for _ in range(self.random.randint(0, 3)):
            if self.chance(0.85):
                code = self.random.choice("aaaab")
                fields.append(field("101@", code + self.value("einrichtung")))
            for suffix in self.random.sample(
                ["/01", "/02", "/100", ""], self.random.randint(1, 3)
            ):
                fields += self.some_fields(COPY_FIELDS, suffix)
            if self.chance(0.04):
                fields.append(field("003@", "0" + self.value("idn")))
        return fields

    def with_nulls(self, item):
        """Return a copy of a nested value with random elements, at any depth, set to null."""
        if self.chance(0.01):
            return None
        if isinstance(item, list):
            return [self.with_nulls(child) for child in item]
        if isinstance(item, dict):
            return {key: self.with_nulls(child) for key, child in item.items()}
        return item

    def catalog_records(self) -> list[dict]:
        rows = [{"idn": IDS[5], "fields": []}]
        for idn in IDS[6:]:
            transform = self.with_nulls if self.chance(0.5) else dict
            rows.append(
                {"idn": idn, "fields": [transform(item) for item in self.records[idn]]}
            )
        return rows

    def dump_lines(self) -> list[dict]:
        lines = [
            make_dump_line(self.records[idn]) for idn in self.random.choices(IDS, k=90)
        ]
        lines += [
            make_dump_line(self.fields(idn)) for idn in self.random.choices(IDS, k=20)
        ]
        valid = lines[0]
        lines += [
            b"",
            valid[:-1],
            valid + b"\n",
            b"x" + valid,
            valid + b"021A \x1fa\xff\x1e",
        ]
        lines += [
            valid + b"021A \x1e",
            valid + b"209A/1 \x1fax\x1e",
            b"021A \x1fa003@ \x1f01\x1e",
        ]
        lines += [
            b"003@ \x1f0\x1f01\x1e",
            b"003@ \x1fa\x1e003@ \x1f0o\xcc\x88\x1e017A \x1fayy\x1e",
        ]
        self.random.shuffle(lines)
        return self.numbered([{"line": line} for line in lines], "line_no")

    def title_rows(self) -> list[dict]:
        rows = [
            self.row("title_rows", idn=self.random.choice(IDS[:30])) for _ in range(60)
        ]
        for collection in sorted(set(COLLECTIONS)):
            rows += [
                self.row("title_rows", idn=idn, collection=collection)
                for idn in IDS[3:30]
            ]
        return self.numbered(self.random.sample(rows, len(rows)), "row_no")

    def copy_lines(self) -> list[dict]:
        lines_by_collection: dict[str, list[str]] = {
            name: ["209A/01 $a IV 1"] for name in COLLECTIONS
        }
        for idn in self.random.choices([*IDS[:33], ""], k=200):
            lines, sep = lines_by_collection[
                self.random.choice(COLLECTIONS)
            ], self.random.choice(["", " "])
            for item in self.fields(idn):
                header = "/".join(filter(None, [item["tag"], item["occurrence"]]))
                subfields = [
                    f"${sub['code']}{sep}{sub['value']}" for sub in item["subfields"]
                ]
                lines.append(f"{header} {sep.join(subfields)}")
                if self.chance(0.05):
                    malformed = [
                        "",
                        "003@ stray",
                        "101@  $a 9",
                        "247C/01 $",
                        "237A/02 $$a\tx\r$ y$k",
                    ]
                    lines.append(self.random.choice(malformed))
        order = [name for name, lines in lines_by_collection.items() for _ in lines]
        self.random.shuffle(order)
        line_iters = {name: iter(lines) for name, lines in lines_by_collection.items()}
        rows = [{"collection": name, "line": next(line_iters[name])} for name in order]
        return self.numbered(rows, "line_no")

    def blocklist_lines(self) -> list[dict]:
        templates = ["{}", " {}\t\r", "{} # why", "# {}", "{} no mark", ""]
        lines = [
            self.random.choice(templates).format(self.value("idn")) for _ in range(16)
        ]
        return self.numbered([{"line": line} for line in lines], "line_no")

    def extract_rows(self) -> list[dict]:
        rows = []
        for _ in range(500):
            idn = self.random.choice(IDS[:24])
            exemplar = self.random.choice(VALUE_POOLS["exemplar"])
            row = self.row(
                "extract_rows", idn=idn, exemplar=exemplar, snapshot_date=None
            )
            skipped_date = {"böink": DATES[-1], "iii": DATES[1], "ii": DATES[0]}.get(
                row["collection"]
            )
            for day in DATES:
                if self.chance(0.25):
                    column = self.random.choice(
                        ["signatur_a", "standort", "ausleihcode", "wert"]
                    )
                    row[column] = self.cell(column, "string")
                repeats = (
                    0 if day == skipped_date else self.random.choice([0, 1, 1, 1, 1, 2])
                )
                rows += [{**row, "snapshot_date": day}] * repeats
        return self.random.sample(rows, len(rows))

    def books(self, table_name: str, count: int) -> list[dict]:
        ids = [*IDS[:24], None, "", "12345678\n"]
        return [self.row(table_name, idn=self.random.choice(ids)) for _ in range(count)]

    def project_list(self) -> list[dict]:
        rows = [
            *self.books("project_list", 400),
            self.row("project_list", collection="no extract"),
        ]
        return self.numbered(rows, "row_no")

    def cell_notes(self) -> list[dict]:
        notes = [
            self.row(
                "cell_notes",
                note_id=note_id,
                row_no=self.random.randint(0, 25),
                column_name=self.random.choice(VALUE_POOLS["column_name"]),
                noted_at=datetime(2023, 3, 26, self.random.randint(1, 3), 30),
            )
            for note_id in range(200)
        ]
        return self.random.choices(notes, k=300)

    def restoration_list(self) -> list[dict]:
        return self.books("restoration_list", 30)

    def valuation_sheet(self) -> list[dict]:
        return self.numbered(self.books("valuation_sheet", 200), "row_no")

    def reproduction_sources(self) -> list[dict]:
        notes = [
            self.row("reproduction_sources", idn=self.random.choice(IDS))
            for _ in range(60)
        ]
        return self.numbered(notes, "note_no")


def write_messy_tables(data_dir: str, seed: int) -> None:
    generator = MessyTableGenerator(seed)
    for name, schema in TABLES.items():
        write_parquet(f"{data_dir}/{name}.parquet", schema, getattr(generator, name)())
