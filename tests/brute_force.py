"""Plain Python reference implementations of the jobs that read archives and SQLite files.

These jobs cannot be expressed in SQL, so files are processed one at a time. Each job method
returns the expected rows for the job of the same name.
"""

import hashlib
import io
import re
import sqlite3
import zipfile
from collections import Counter, defaultdict
from contextlib import closing
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from pathlib import Path

import numpy as np

from modulelake import layouts
from modulelake.plain_sql import statement
from tests.support import read_rows, run_sql

VERSE_KEY = ("book_number", "chapter", "verse")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def escaped(url):
    return url and url.replace(" ", "%20").replace("◇", "%E2%97%87")


@cache
def unzip(content):
    """Return (position, name, bytes) for each file in an archive, or None if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                (info.filename, archive.read(info)) for info in archive.infolist()
            ]
    except Exception:
        return None
    return [
        (n, name, data) for n, (name, data) in enumerate(members, 1) if name[-1:] != "/"
    ]


def as_text(value):
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return (
        value.hex()
        if isinstance(value, bytes)
        else value if value is None else str(value)
    )


def as_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", text, re.ASCII):
        return None
    number = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return number if -(2**31) <= number < 2**31 else None


def repeats(rows, key_columns):
    counts = Counter(tuple(row[name] for name in key_columns) for row in rows)
    return any(count > 1 and None not in values for values, count in counts.items())


class Module:
    """A SQLite module file, written to disk and loaded with sqlite3."""

    def __init__(self, name: str, content: bytes, scratch_dir: Path):
        self.name, self.abr = name, name.split(".")[0]
        suffix = name.split(".")[-1] if "." in name else "bible"
        self.mtype = suffix if suffix in layouts.MODULE_TYPES else None
        self.schema, self.rows = self._open(scratch_dir / sha256(content), content)
        self.attached = self.schema is not None and self.mtype is not None

    @staticmethod
    @cache
    def _open(path, content):
        path.write_bytes(content)
        schema, rows = {}, {}
        with closing(
            sqlite3.connect(f"{path.as_uri()}?immutable=1", uri=True)
        ) as connection:
            try:
                for object_type, table in connection.execute(
                    "SELECT type, name FROM sqlite_master"
                ):
                    if object_type == "table" and not table.startswith("sqlite_"):
                        columns_query = (
                            "SELECT name, upper(type) FROM pragma_table_info(?)"
                        )
                        schema[table] = connection.execute(
                            columns_query, [table]
                        ).fetchall()
            except sqlite3.Error:
                return None, {}
            for table, columns in schema.items():
                names = [name.lower() for name, _ in columns]
                try:
                    cursor = connection.execute(f"SELECT * FROM [{table}]")
                    rows[table.lower()] = (
                        names,
                        [dict(zip(names, row)) for row in cursor],
                    )
                except sqlite3.Error:
                    rows[table.lower()] = (names, None)
        return schema, rows

    def table(self, layout):
        """Return rows cast to the layout, with module and abr added, or None if validation fails."""
        if layout.table not in self.rows:
            return None if layout.required else []
        columns, raw_rows = self.rows[layout.table]
        if raw_rows is None or any(
            f.required and f.name not in columns for f in layout.fields
        ):
            return None
        rows = [{"module": self.name, "abr": self.abr} for _ in raw_rows]
        for row, raw_row in zip(rows, raw_rows):
            for field in layout.fields:
                cell = raw_row.get(field.name)
                row[field.name] = (
                    as_text(cell) if field.is_text else as_int(as_text(cell))
                )
                if isinstance(cell, bytes) or (
                    cell is not None and row[field.name] is None
                ):
                    return None
        return (
            None
            if layout.key and layout.strict_key and repeats(rows, layout.key)
            else rows
        )

    @cached_property
    def faulty_tables(self):
        type_layouts = [
            layout for layout in layouts.ALL_LAYOUTS if layout.mtype == self.mtype
        ]
        return [layout.table for layout in type_layouts if self.table(layout) is None]

    def is_valid(self, mtype="bible"):
        return self.attached and self.mtype == mtype and not self.faulty_tables


class BruteForce:
    def __init__(self, data_dir: str, scratch_dir: Path):
        self.data_dir = data_dir
        self.scratch = scratch_dir
        self.answers = {row["url"]: row for row in read_rows(data_dir, "mirror_files")}
        self.manifest = self.sql("download_manifest")
        files = {
            row["path"]: row["content"] for row in read_rows(data_dir, "module_files")
        }
        self.folder = self.modules(files)

    def sql(self, name):
        return run_sql(self.data_dir, statement(name)).to_pylist()

    def modules(self, files):
        return [
            Module(path.removesuffix(".SQLite3"), content, self.scratch)
            for path, content in files.items()
            if re.fullmatch(r"[^./][^/]*\.SQLite3", path)
        ]

    def state(self, url):
        if url not in self.answers:
            return "not_found"
        if self.answers[url]["status"] != 200:
            return "refused"
        return "bad_archive" if self.files(url) is None else "good"

    def files(self, url):
        return unzip(self.answers[url]["content"])

    def good_urls(self, entry):
        return [
            url
            for url in map(escaped, entry["urls"] or [])
            if self.state(url) == "good"
        ]

    def folders(self, entries):
        """Extract archives in abr order into {version: {file name: [(abr, bytes), ...]}}."""
        folders = defaultdict(lambda: defaultdict(list))
        for entry in sorted(entries, key=lambda entry: entry["abr"]):
            for url in self.good_urls(entry)[:1]:
                for _, name, data in self.files(url):
                    stem = (entry["fil"] or "") if name.startswith(".") else ""
                    folders[entry["version"]][stem + name].append((entry["abr"], data))
        return folders

    @cached_property
    def imported(self):
        folders = self.folders(self.manifest + self.sql("stream_registry_manifest"))
        return {
            version: self.modules(
                {name: writes[-1][1] for name, writes in folder.items()}
            )
            for version, folder in folders.items()
        }

    @staticmethod
    def conflicts(modules, layout):
        rows = [row for module in modules for row in module.table(layout)]
        return bool(layout.key) and repeats(rows, ["abr", *layout.key])

    def import_all_versions(self):
        for version, modules in self.imported.items():
            valid = [module for module in modules if module.is_valid()]
            if not any(
                self.conflicts(valid, layout) for layout in layouts.IMPORTED_LAYOUTS[:4]
            ):
                for module in valid:
                    yield from (
                        {"version": version} | row
                        for row in module.table(layouts.VERSES)
                    )

    @staticmethod
    def stacked(version, modules, layout, columns):
        for module in modules:
            for row in module.table(layout):
                cells = {
                    name: row.get(name) for name in ["module", "abr", *columns.split()]
                }
                yield dict(version=version, table_name=layout.table) | cells

    def import_one_version(self):
        columns = """name value book_number book_color short_name title long_name is_present
            sorting_order chapter verse text introduction order_if_several indication applicable_to
            language meaning"""
        stored_versions = [
            row["version"] for row in read_rows(self.data_dir, "registry_snapshots")
        ]
        version = max(stored_versions, default=None)
        valid = [
            module for module in self.imported.get(version, []) if module.is_valid()
        ]
        for layout in layouts.IMPORTED_LAYOUTS:
            if self.conflicts(valid, layout):
                break
            yield from self.stacked(version, valid, layout, columns)
        intro_modules = [
            m for m in valid if not self.conflicts([m], layouts.INTRODUCTIONS)
        ]
        if not self.conflicts(intro_modules, layouts.INTRODUCTIONS):
            yield from self.stacked(
                version, intro_modules, layouts.INTRODUCTIONS, columns
            )

    def import_all_dictionaries(self):
        columns = """name value id fragment topic definition short_definition lexeme transliteration
            pronunciation indication applicable_to meaning group_id strong_number variation
            standard_form book_number chapter_number verse_number type input output"""
        denylist = {row["module"] for row in read_rows(self.data_dir, "denylist")}
        for version, modules in self.imported.items():
            eligible = [
                m
                for m in modules
                if m.is_valid("dictionary") and m.name not in denylist
            ]
            for layout in layouts.DICTIONARY_LAYOUTS:
                if not self.conflicts(eligible, layout):
                    yield from self.stacked(version, eligible, layout, columns)

    def import_lineage(self):
        entries = self.manifest + self.sql("stream_registry_manifest")
        folders = self.folders(entries)
        rejected = {
            row["version"]: row["refused_table"] for row in self.import_version_report()
        }
        for entry in entries:
            version, url = entry["version"], next(iter(self.good_urls(entry)), None)
            files = {
                name: writes[-1][1]
                for name, writes in self.folders([entry])[version].items()
            }
            for module in self.modules(files) or [None]:
                if entry["urls"] is None:
                    outcome = "no_mirrors"
                elif module is None:
                    outcome = "no_module" if url else "download_failed"
                elif folders[version][f"{module.name}.SQLite3"][-1][0] != entry["abr"]:
                    outcome = "overwritten"
                elif not module.attached or module.mtype != "bible":
                    outcome = "other_type" if module.attached else "not_attached"
                elif module.faulty_tables:
                    outcome = "invalid"
                else:
                    aborted = rejected[version] in (
                        "info",
                        "books",
                        "books_all",
                        "verses",
                    )
                    outcome = "not_published" if aborted else "published"
                yield dict(
                    version=version,
                    entry_abr=entry["abr"],
                    module=module and module.name,
                    url=url,
                    outcome=outcome,
                    faulty_tables=(
                        module.faulty_tables if outcome == "invalid" else None
                    ),
                    verses=(
                        len(module.table(layouts.VERSES))
                        if outcome == "published"
                        else 0
                    ),
                )

    def import_version_report(self):
        verse_counts = Counter(row["version"] for row in self.import_all_versions())
        entries = self.manifest + self.sql("stream_registry_manifest")
        stored_versions = [
            row["version"] for row in read_rows(self.data_dir, "registry_snapshots")
        ]
        loaded_rows = [
            row for row in self.sql("load_registry") if row["outcome"] == "loaded"
        ]
        for version in stored_versions + [
            row["requested_version"] for row in loaded_rows
        ]:
            version_entries = [
                entry for entry in entries if entry["version"] == version
            ]
            modules = self.imported.get(version, [])
            valid = [module for module in modules if module.is_valid()]
            rejected = (
                layout.table
                for layout in layouts.IMPORTED_LAYOUTS
                if self.conflicts(valid, layout)
            )
            yield dict(
                version=version,
                entries=len(version_entries),
                downloaded=sum(
                    bool(self.good_urls(entry)) for entry in version_entries
                ),
                modules=len(modules),
                attached=sum(module.attached for module in modules),
                valid=len(valid),
                published_verses=verse_counts[version],
                refused_table=next(rejected, None),
            )

    def import_restart(self):
        verse_counts = Counter(
            (row["version"], row["module"]) for row in self.import_all_versions()
        )
        for version, modules in self.imported.items():
            for module in modules:
                yield dict(
                    version=version,
                    module=module.name,
                    mtype=module.mtype,
                    attached=module.attached,
                    valid=module.is_valid(),
                    published_verses=verse_counts[version, module.name],
                )

    def download_modules(self):
        entries = {(entry["version"], entry["abr"]): entry for entry in self.manifest}
        for row in read_rows(self.data_dir, "downloads_status"):
            entry = entries.get((row["version"], row["abr"]))
            if row["downloaded"] or not entry:
                yield row | dict(attempts=0, url=None)
            elif valid_urls := self.good_urls(entry):
                attempts = list(map(escaped, entry["urls"])).index(valid_urls[0]) + 1
                yield row | dict(
                    downloaded=True, errors=None, attempts=attempts, url=valid_urls[0]
                )
            else:
                yield row | dict(
                    errors="failed", attempts=len(entry["urls"] or []), url=None
                )

    def version_folder_files(self):
        for version, folder in self.folders(self.manifest).items():
            for name, writes in folder.items():
                abr, data = writes[-1]
                metadata = dict(
                    abr=abr, size=len(data), sha256=sha256(data), writes=len(writes)
                )
                yield dict(version=version, file_name=name) | metadata

    def download_current_version(self):
        versions = [
            row["version"] for row in read_rows(self.data_dir, "registry_snapshots")
        ]
        results = {}
        for entry in sorted(self.manifest, key=lambda entry: entry["abr"]):
            if entry["version"] != max(versions) or entry["fil"] is None:
                continue
            for url in (escaped(url) for url in entry["urls"] or [] if url is not None):
                initial_result = dict(
                    abr=None, url=None, attempts=0, outcome="failed", files=0
                )
                result = results.setdefault(entry["fil"], initial_result)
                if result["outcome"] == "failed":
                    result["attempts"] += 1
                    if self.state(url) == "bad_archive":
                        result |= dict(abr=entry["abr"], url=url, outcome="bad_archive")
                    elif self.state(url) == "good":
                        num_files = len(self.files(url))
                        result |= dict(
                            abr=entry["abr"],
                            url=url,
                            outcome="unpacked",
                            files=num_files,
                        )
        return [
            dict(fil=fil, version=max(versions)) | result
            for fil, result in results.items()
        ]

    def unpack_archives(self):
        for url in self.answers:
            if self.state(url) == "bad_archive":
                yield dict(
                    url=url,
                    position=0,
                    readable=False,
                    member=None,
                    size=None,
                    sha256=None,
                )
            elif self.state(url) == "good":
                for position, name, data in self.files(url):
                    member = dict(member=name, size=len(data), sha256=sha256(data))
                    yield dict(url=url, position=position, readable=True) | member

    def stream_archive_unpack(self):
        urls_by_content = defaultdict(list)
        for row in self.unpack_archives():
            if row["readable"]:
                urls_by_content[row["sha256"], row["size"]].append(row["url"])
        for (digest, size), urls in urls_by_content.items():
            counts = dict(
                copies=len(urls), archives=len(set(urls)), first_url=min(urls)
            )
            yield dict(sha256=digest, size=size) | counts

    def mirror_host_health(self):
        urls_by_alias = defaultdict(set)
        aliases_by_entry = defaultdict(set)
        for row in self.sql("document_addresses"):
            if row["fetch_id"] is None and row["url"] is not None:
                urls_by_alias[row["alias"]].add(escaped(row["url"]))
                if self.state(escaped(row["url"])) == "good":
                    aliases_by_entry[row["version"], row["abr"]].add(row["alias"])
        for alias, urls in urls_by_alias.items():
            states = Counter(map(self.state, urls))
            yield (
                dict(alias=alias, addresses=len(urls))
                | {
                    name: states[name]
                    for name in ("good", "bad_archive", "refused", "not_found")
                }
                | dict(sole_source=list(aliases_by_entry.values()).count({alias}))
            )

    def mirror_copy_conflicts(self):
        for entry in self.manifest:
            urls = list(dict.fromkeys(self.good_urls(entry)))
            archive_contents = [
                frozenset(file[1:] for file in self.files(url)) for url in urls
            ]
            if len(set(archive_contents)) > 1:
                yield dict(
                    version=entry["version"],
                    abr=entry["abr"],
                    copies=len(urls),
                    editions=len(set(archive_contents)),
                    first_url=urls[0],
                    first_copies=archive_contents.count(archive_contents[0]),
                )

    def attach_modules(self):
        statuses = {
            row["module"]: row for row in read_rows(self.data_dir, "modules_status")
        }
        for module in self.folder:
            defaults = dict(
                attached=False, attach_error=None, valid=False, validation_error=None
            )
            identifiers = dict(module=module.name, abr=module.abr, mtype=module.mtype)
            statuses.setdefault(module.name, identifiers | defaults)
        readable = {module.name for module in self.folder if module.schema is not None}
        for name, row in statuses.items():
            attached = name in readable and row["mtype"] is not None
            outcome = dict(
                attached=attached, attach_error=None if attached else "failed"
            )
            yield row if row["attached"] else row | outcome

    def reattach_all_modules(self):
        for module in self.folder:
            columns = [
                (table, name, ordinal, declared_type)
                for table, columns in (module.schema or {}).items()
                for ordinal, (name, declared_type) in enumerate(columns, 1)
            ]
            attached = module.schema is not None
            for column in columns or [[None] * 4]:
                yield (
                    dict(module=module.name)
                    | dict(
                        zip(
                            ["table_name", "column_name", "ordinal", "declared_type"],
                            column,
                        )
                    )
                    | dict(
                        attached=attached, attach_error=None if attached else "failed"
                    )
                )

    def scan_module_cells(self):
        storage_classes = {
            type(None): "null",
            int: "integer",
            float: "real",
            str: "text",
            bytes: "blob",
        }
        for module in self.folder:
            for table, (_, rows) in module.rows.items():
                for row_no, row in enumerate(rows or [], 1):
                    for name, cell in row.items():
                        location = dict(
                            table_name=table, row_no=row_no, column_name=name
                        )
                        content = dict(
                            storage=storage_classes[type(cell)], value=as_text(cell)
                        )
                        yield dict(module=module.name) | location | content

    def storage_class_drift(self):
        counts = defaultdict(Counter)
        for cell in self.scan_module_cells():
            counts[cell["module"], cell["table_name"], cell["column_name"]][
                cell["storage"]
            ] += 1
        for row in self.reattach_all_modules():
            if declared_type := row["declared_type"]:
                key = (
                    row["module"],
                    row["table_name"].lower(),
                    row["column_name"].lower(),
                )
                observed, is_integer = counts[key], "INT" in declared_type
                is_numeric = is_integer or not re.search(
                    "CHAR|CLOB|TEXT|BLOB", declared_type
                )
                if (is_numeric and observed["text"] + observed["blob"]) or (
                    is_integer and observed["real"]
                ):
                    yield (
                        dict(zip(["module", "table_name", "column_name"], key))
                        | dict(declared_type=declared_type)
                        | {
                            f"{n}_cells": observed[n]
                            for n in ("integer", "real", "text", "blob")
                        }
                    )

    def verses_from_files(self):
        valid = [module for module in self.folder if module.is_valid()]
        return [row for module in valid for row in module.table(layouts.VERSES)]

    def dictionary_from_files(self):
        denylist = {row["module"] for row in read_rows(self.data_dir, "denylist")}
        for module in self.folder:
            if module.is_valid("dictionary") and module.name not in denylist:
                yield from module.table(layouts.ENTRIES)

    def consolidate_folder_tables(self):
        return self.fifteen_tables(self.folder)

    def consolidate_current_version(self):
        downloads = [row for row in self.download_current_version() if row["url"]]
        folders = self.folders(
            [row | dict(urls=[row["url"]]) for row in downloads]
        ).values()
        files = {
            name: writes[-1][1] for folder in folders for name, writes in folder.items()
        }
        return self.fifteen_tables(self.modules(files))

    def fifteen_tables(self, modules):
        denylist = {row["module"] for row in read_rows(self.data_dir, "denylist")}
        for type_layouts in (layouts.BIBLE_LAYOUTS, layouts.DICTIONARY_LAYOUTS):
            eligible = [
                module
                for module in modules
                if module.is_valid(type_layouts[0].mtype)
                and module.name not in denylist
                and not any(self.conflicts([module], layout) for layout in type_layouts)
            ]
            for layout in type_layouts:
                yield dict(
                    mtype=layout.mtype,
                    table_name=layout.table,
                    modules=sum(layout.table in module.rows for module in eligible),
                    row_count=sum(len(module.table(layout)) for module in eligible),
                    published=not self.conflicts(eligible, layout),
                )

    def merge_redelivered_verses(self):
        redelivered = {m.name for m in self.folder if m.attached and m.mtype == "bible"}
        for row in self.sql("bible_verses"):
            if row["module"] not in redelivered:
                yield row | dict(origin="kept")
        yield from (row | dict(origin="file") for row in self.verses_from_files())

    def verse_revision_diff(self):
        validation_rows = self.sql("module_verdicts")
        common_modules = {
            row["module"]
            for row in validation_rows
            if row["valid"] and row["mtype"] == "bible"
        }
        common_modules &= {module.name for module in self.folder if module.is_valid()}
        key_columns = ("module", *VERSE_KEY)
        old, new = (
            {
                tuple(row[name] for name in key_columns): row["text"]
                for row in rows
                if row["module"] in common_modules
            }
            for rows in (self.sql("bible_verses"), self.verses_from_files())
        )
        for key in old.keys() | new.keys():
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            if None not in key and (change != "changed" or old[key] != new[key]):
                diff = dict(change=change, old_text=old.get(key), new_text=new.get(key))
                yield dict(zip(key_columns, key)) | diff

    def stream_module_verdicts(self):
        for module in self.folder:
            is_attached_bible = module.attached and module.mtype == "bible"
            yield dict(
                module=module.name,
                abr=module.abr,
                mtype=module.mtype,
                attached=module.attached,
                valid=module.is_valid(),
                faulty_tables=module.faulty_tables if is_attached_bible else None,
                verses=len(module.table(layouts.VERSES)) if module.is_valid() else 0,
            )
