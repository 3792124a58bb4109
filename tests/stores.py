"""Helpers for building small resource stores and exports from synthetic FHIR documents."""

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from healthfeeds.plans.resources import FEED, from_documents
from healthfeeds.schemas import RESOURCE_KEY, text_columns
from healthfeeds.scratch import local_table
from healthfeeds.workspace import Workspace
from tests.support import RUN, values

_ROWS_SCHEMA = f"row_id bigint, searchable boolean, {text_columns([*RESOURCE_KEY, 'role', 'document'])}"


def resource(name: str, /, **fields: object) -> dict:
    """Build a FHIR document for the resource named ``Type/id``."""
    return dict(zip(("resourceType", "id"), name.split("/"), strict=True)) | fields


def to(name: str) -> dict:
    """Build a FHIR reference to the named resource."""
    return {"reference": name}


def commit(
    workspace: Workspace,
    load_id: str,
    changes: dict[str, dict | None],
    tenant: str = "t",
) -> None:
    """Commit one load that upserts each ``Type/id``, or deletes it if its fields are None."""
    store = workspace.store
    first_id = store.reserve_ids(load_id, len(changes))
    rows = (
        dict(zip(RESOURCE_KEY, (tenant, *name.split("/")), strict=True))
        | {
            "row_id": first_id + i,
            "searchable": True,
            "role": "child" if "child" in name else None,
        }
        | {"document": None if fields is None else json.dumps(resource(name, **fields))}
        for i, (name, fields) in enumerate(changes.items())
    )
    existing_df = store.latest(before=load_id).select(
        *RESOURCE_KEY, "resource_id", "version", "method"
    )
    joined_df = local_table(workspace.spark, rows, _ROWS_SCHEMA).join(
        existing_df, list(RESOURCE_KEY), "left"
    )
    resource_id = coalesce("resource_id", "row_id")
    store.commit(
        from_documents(joined_df.coalesce(1), FEED, resource_id, RUN.date), load_id
    )


def write_lines(path: Path, lines: Iterable[dict | str]) -> None:
    """Write a JSON Lines file. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )


def parse_documents(resources_df: DataFrame) -> dict[str, dict]:
    """Return the parsed documents, keyed by ``Type/id``."""
    rows = values(resources_df, "resource_type || '/' || id", "document")
    assert len(dict(rows)) == len(rows)
    return {name: json.loads(document) for name, document in rows}
