"""Write the sample tables in the raw file formats that partners deliver."""

import csv
import gzip
import json
import os
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched
from pathlib import Path

from pyspark.sql import DataFrame

from healthfeeds import schemas
from healthfeeds.plans.stored import fhir_document
from tests.support import read_landed_rows


def write_csv(
    path: Path, rows: Iterable[Sequence], encoding: str = "latin-1", **dialect
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, errors="replace", newline="") as file:
        csv.writer(file, **dialect).writerows(rows)
    return path


def write_zip(path: Path, **members: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for stem, text in members.items():
            archive.writestr(f"{stem}.txt", text)
    return path


def claim_extracts(data_dir: str, folder: Path) -> str:
    sheet = _group_rows(data_dir, "control_sheets", "sheet")["claims_layout",]
    layout = [row["column_name"] for row in sheet]
    for (name,), rows in _group_rows(data_dir, "claim_lines", "file_name").items():
        write_csv(folder / name, _to_csv_rows(rows, layout), delimiter="|")
    return str(folder)


def write_price_files(data_dir: str, folder: Path) -> str:
    """Write JSON price files, with one subdirectory per network."""
    items = _group_rows(data_dir, "rate_items", "network", "file_name")
    references = _group_rows(data_dir, "provider_refs", "network", "file_name")
    for file_key in items:
        document = {
            "version": "1",
            "provider_references": references[file_key],
            "in_network": items[file_key],
        }
        content = json.dumps(document, indent=1, ensure_ascii=False).encode()
        path = folder.joinpath(*file_key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(folder)


def write_enrollment_files(data_dir: str, folder: Path) -> str:
    folder.mkdir()
    for (name,), rows in _group_rows(data_dir, "edi_lines", "file_name").items():
        (folder / name).write_bytes(
            "".join(f"{row['line']}\n" for row in rows).encode()
        )
    return str(folder)


def write_accumulator_files(data_dir: str, folder: Path) -> str:
    for (name,), rows in _group_rows(data_dir, "accumulators", "file_name").items():
        write_csv(
            folder / name, _to_csv_rows(rows, schemas.ACCUMULATOR_COLUMNS), "utf-8"
        )
    return str(folder)


def write_rosters(data_dir: str, folder: Path) -> str:
    for (name,), rows in _group_rows(data_dir, "roster_rows", "file_name").items():
        lines = (
            "\t".join(fields) + "\n"
            for fields in _to_csv_rows(rows, schemas.ROSTER_COLUMNS)
        )
        write_zip(folder / name, **{name.partition(".")[0]: "".join(lines)})
    return str(folder)


def broker_inbox(data_dir: str, folder: Path) -> str:
    """Write broker CSV files, with one subdirectory per feed."""
    return _write_inbox(
        _group_rows(data_dir, "broker_rows", "feed", "file_name"), folder
    )


def clinical_inbox(data_dir: str, folder: Path) -> str:
    """Write clinical CSV files under ``<tenant>/<feed>`` subdirectories."""
    return _write_inbox(
        _group_rows(data_dir, "clinical_rows", "tenant", "feed", "file_name"), folder
    )


def write_sheet_files(data_dir: str, folder: Path) -> str:
    for (name,), rows in _group_rows(data_dir, "control_sheets", "sheet").items():
        _write_csv_with_header(folder / f"{name}.csv", rows, "utf-8")
    return str(folder)


def bundles(resources: DataFrame, folder: Path) -> str:
    """Export the resources as paginated FHIR search result bundles."""
    documents = resources.select(
        "tenant", fhir_document(resources.resource_id.cast("string"), "name")
    )
    entries = (
        {
            "fullUrl": f"https://store.example/{tenant}/Type/id",
            "resource": json.loads(document),
        }
        for tenant, document in documents.collect()
    )
    folder.mkdir(exist_ok=True)
    pages = (json.dumps({"entry": page}) for page in batched(entries, 50))
    (folder / "pages.json").write_text("\n".join(pages))
    return str(folder)


def _write_inbox(files: dict[tuple, list[dict]], folder: Path) -> str:
    for path_parts, rows in files.items():
        mtime = max(row["modified_at"] for row in rows).timestamp()
        os.utime(
            _write_csv_with_header(folder.joinpath(*path_parts), rows, "latin-1"),
            (mtime, mtime),
        )
    return str(folder)


def _write_csv_with_header(path: Path, rows: list[dict], encoding: str) -> Path:
    """Write only the data columns populated in at least one row, so headers vary between files."""
    metadata_columns = {*schemas.LINEAGE_COLUMNS, "tenant", "sheet"}
    header = [
        name
        for name in rows[0]
        if name not in metadata_columns and any(row[name] for row in rows)
    ]
    return write_csv(path, [header, *_to_csv_rows(rows, header)], encoding)


def _to_csv_rows(rows: Iterable[dict], columns: Sequence[str]) -> list[list[str]]:
    return [[row.get(name) or "" for name in columns] for row in rows]


def _group_rows(data_dir: str, table: str, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(
        read_landed_rows(data_dir, table), key=lambda row: next(iter(row.values()))
    ):
        groups[tuple(row[name] for name in columns)].append(row)
    return groups
