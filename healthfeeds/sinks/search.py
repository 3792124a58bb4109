"""Bulk-loading JSON documents into a search service."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from healthfeeds.functions.documents import to_json_document
from healthfeeds.functions.elements import record
from healthfeeds.sinks.delivery import Reply, deliver, outcome

DOCUMENTS_PER_REQUEST = 20


class SearchTransport(Protocol):
    """Client interface for a search service. Instances are pickled and used on executors."""

    def bulk(self, body: str) -> Sequence[Reply]:
        """Send alternating action and source JSON lines, and return a reply per document."""


def bulk_load(
    documents_df: DataFrame,
    document_id: Column,
    transport: SearchTransport,
    outcomes_folder: str,
    *,
    request_size: int = DOCUMENTS_PER_REQUEST,
    connections: int | None = None,
) -> DataFrame:
    """Index each row's JSON ``document`` into its ``index_name``, keyed by ``document_id``.

    Returns the rows with ``outcome`` ('indexed', 'failed' or 'pending') and ``reason``. A failed
    document does not block the others, and the payloads of indexed documents are not retained.
    See `deliver` for persistence and retry behavior.
    """
    action = to_json_document(
        record(index=record(_index="index_name", _id=document_id))
    )
    message = record(action=action, source="document")
    replies_df = deliver(
        documents_df.withColumn("message", message).drop("document"),
        lambda messages: transport.bulk(
            "".join(map("{action}\n{source}\n".format_map, messages))
        ),
        outcomes_folder,
        request_size=request_size,
        connections=connections,
    )
    return replies_df.select(
        *documents_df.drop("document").columns,
        outcome("indexed"),
        "reason",
        col("message.source").alias("document"),
    )
