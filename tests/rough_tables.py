"""Build a fuzzed copy of a data directory. All corruption is synthetic and injected for testing.

The copy preserves the guarantees of the input tables, but otherwise contains anomalies far more
often than real data does.
"""

import json
import random
from pathlib import Path

from modulelake.sources.tables import ROW_TABLES, SCHEMAS
from tests.support import make_archive, read_rows, write_tables

INT_COLUMNS = {
    "book_number",
    "chapter",
    "verse",
    "is_present",
    "group_id",
    "verse_number",
}
EDGE_CASE_INTS = [
    "-3",
    "0",
    "2147483647",
    "-2147483648",
    "\t70\n",
    "+0064",
    "127.5",
    "-0.5",
    "4096",
]
INVALID_INTS = ["", "7.", ".5", "1e2", "2147483647.5", " 7", "Yes", " of ", "7\x00"]
EDGE_CASE_TEXTS = ["", " ", "null", "\U0001f4d6", "￮", "a b", "it's", "\\n", "ÉA "]


def _fuzz_rows(tables: dict[str, list[dict]], rng: random.Random) -> None:
    modules = sorted({row["module"] for row in tables["module_columns"]})
    corrupt_modules = set(rng.sample(modules, len(modules) // 5))
    for name in ROW_TABLES:
        for row in list(tables[name]):
            if "table_name" in row and rng.random() < 0.05:
                row["table_name"] = row["table_name"].upper()
            if rng.random() < 0.02:
                column = rng.choice(sorted(row.keys() - {"module", "table_name"}))
                edge_case_values = (
                    EDGE_CASE_INTS if column in INT_COLUMNS else EDGE_CASE_TEXTS
                )
                invalid_values = (
                    INVALID_INTS if row["module"] in corrupt_modules else []
                )
                row[column] = rng.choice(
                    [None, None, None, *edge_case_values, *invalid_values]
                )
            if row["module"] in corrupt_modules and rng.random() < 0.05:
                tables[name].append(dict(row))
    tables["module_columns"] = [
        row for row in tables["module_columns"] if rng.random() > 0.01
    ]
    for row in rng.sample(tables["module_columns"], 40):
        if row["column_name"].islower():
            case_variant = {
                "column_name": row["column_name"].title(),
                "ordinal": row["ordinal"] + 50,
            }
            tables["module_columns"].append(row | case_variant)


def _add_duplicate_modules(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Duplicate a sample of modules under new names with the same abbreviation."""
    existing_names = {
        row["module"] for row in tables["module_columns"] + tables["modules_status"]
    }
    for original in rng.sample(tables["modules_status"], 12):
        duplicate_name = f"{original['abr']}.{original['mtype']}.{original['mtype']}"
        if duplicate_name not in existing_names:
            existing_names.add(duplicate_name)
            for name in [*ROW_TABLES, "module_columns", "modules_status"]:
                module_rows = [
                    row for row in tables[name] if row["module"] == original["module"]
                ]
                tables[name] += [
                    row | {"module": duplicate_name} for row in module_rows
                ]
    for file in rng.sample(tables["module_files"], 8):
        tables["module_files"].append(file | {"path": f"{file['path']}.bible.SQLite3"})


def _fuzz_registry(tables: dict[str, list[dict]], rng: random.Random) -> None:
    for snapshot in tables["registry_snapshots"]:
        document = json.loads(snapshot["doc"])
        for entry in document["hosts"] + document["downloads"]:
            if rng.random() < 0.2:
                entry[rng.choice(sorted(entry.keys() - {"abr", "lds"}))] = None
            if "fil" in entry and rng.random() < 0.15:
                entry["fil"] = rng.choice(["SAME", "SAME.bible", "", "../up"])
        if rng.random() < 0.1:
            del document[rng.choice(["hosts", "downloads"])]
        snapshot["doc"] = json.dumps(document, indent=rng.choice([None, 1]))
    fetches = tables["registry_fetches"]
    for fetch in rng.sample(fetches, 10):
        fetches.append(fetch | {"fetch_id": -1 - fetch["fetch_id"]})
    for response in rng.sample(tables["mirror_files"], 4):
        response["content"] = rng.choice(
            [make_archive(), make_archive(("only/", b"")), None]
        )


def fuzz_tables(data_dir: str, output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    _fuzz_rows(tables, rng)
    _add_duplicate_modules(tables, rng)
    _fuzz_registry(tables, rng)
    quantities = [
        None,
        float("nan"),
        float("inf"),
        2147483647.5,
        -2147483648.4,
        2.5,
        1e300,
    ]
    for line_item in rng.sample(tables["lineitem"], 60):
        line_item |= {
            "l_quantity": rng.choice(quantities),
            rng.choice(sorted(line_item)): None,
        }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)
