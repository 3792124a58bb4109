"""Types and helpers for defining clinical feeds.

Each accepted row is first mapped to a *record* containing the fields of its main resource and
its child resources. The record is then split into one resource per type. Parent and child ids
are derived from the same row, so the resources can reference each other without a join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from healthfeeds.functions.elements import IdScheme, landing_id, reference, system_value
from healthfeeds.functions.text import ColumnOrName
from healthfeeds.schemas import CLINICAL_COLUMNS

Fields = dict[str, ColumnOrName]

# Default for a blank note, complication or conclusion where a feed requires a value.
NOT_STATED = "NA"


@dataclass(frozen=True)
class Source:
    """Source tagging and id configuration for the resources in a load."""

    tag: str = "clinic"
    patient_id_system: str = "source-patient-id"
    ids: IdScheme = landing_id

    def identifier(self) -> Column:
        """Build the identifier that records a resource's data source."""
        return system_value("data_source", lit(self.tag))

    def new_id(self, resource_type: str) -> Column:
        """Generate the id for the row's resource of the given type."""
        return self.ids(resource_type, "row_id")


@dataclass(frozen=True)
class ResourceLink:
    """A resource type looked up by numeric identifier, and the column holding that lookup key."""

    resource_type: str
    cell: str

    def reference(self) -> Column:
        """Build a Reference to the resource matched to a row."""
        return reference(self.resource_type, "linked_id")


PATIENT_LINK = ResourceLink("Patient", "patient_id")
PRACTITIONER_LINK = ResourceLink("Practitioner", "npi")


@dataclass(frozen=True)
class Feed:
    """The definition of a clinical feed.

    Attributes:
        name: The value of ``feed`` on its rows, and the name of its inbox.
        resource_type: The type of its main resource.
        record: Builds the fields of a record from a row whose blank values are null.
        split: Converts the record's fields to those of the main resource, in place, and returns
            the fields of each child by type. Not needed when record and resource are the same.
        children_per_row: The number of child resources that every accepted row produces.
        links_to: The resource that a row must match in its tenant to be accepted.
        provides: The resource that its accepted rows make available for other feeds to reference.
        rejections: Returns the row-level rejection conditions, keyed by reason.
        prepare: Adds columns from the store to the accepted rows before their records are built.
    """

    name: str
    resource_type: str
    record: Callable[[Source], Fields]
    split: Callable[[Fields], dict[str, Fields]] = lambda _: {}
    children_per_row: int = 0
    links_to: ResourceLink | None = None
    provides: ResourceLink | None = None
    rejections: Callable[[], dict[str, Column]] = dict
    prepare: Callable[[DataFrame, DataFrame, Source], DataFrame] | None = None

    @property
    def cells(self) -> tuple[str, ...]:
        """The column names of the feed's files."""
        return CLINICAL_COLUMNS[self.name]


def take(fields: Fields, **old_names: str) -> Fields:
    """Pop fields from a record and return them for a child, renamed as ``new_name="old_name"``."""
    return {new_name: fields.pop(old_name) for new_name, old_name in old_names.items()}


def rename(fields: Fields, **old_names: str) -> None:
    """Rename fields in place, specified as ``new_name="old_name"``."""
    fields.update(take(fields, **old_names))
