"""Incrementally update members and remaining deductibles from enrollment lines and balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from healthfeeds import filesystem
from healthfeeds.operators.selection import keep_last
from healthfeeds.plans import deductibles, enrollment
from healthfeeds.schemas import TABLES
from healthfeeds.scratch import materialize
from healthfeeds.sinks.indexes import Rollup
from healthfeeds.sinks.tables import Table
from healthfeeds.streaming.runner import run_stream

_MEMBERS_SCHEMA = """
    start_line_id bigint, end_line_id bigint, file_name string, subscriber_id string,
    network string"""
_BALANCES_SCHEMA = "subscriber_id string, file_name string, row_id bigint, deductible_value decimal(18,2)"
_PERSONS_SCHEMA = (
    f"member string, dependent string, date_range string, {_BALANCES_SCHEMA}"
)


def maintain_members(
    lines: DataFrame, networks: DataFrame, folder: str, *, every: str | None = None
) -> DataFrame:
    """Append each transaction's member once its ``SE`` segment arrives, and return the table.

    A file's lines must arrive in order across micro-batches. The only state kept per file is the
    first line of its open transaction and that transaction's latest member and network lines.
    """
    spark = lines.sparkSession
    members = Table(spark, filesystem.join(folder, "members"), schema=_MEMBERS_SCHEMA)
    open_lines = Table(
        spark, filesystem.join(folder, "open_lines"), schema=TABLES["edi_lines"]
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        pending = batch.unionByName(open_lines.read(before=load_id))
        transactions = materialize(enrollment.transactions(pending), "transactions")
        members.append(enrollment.get_loaded_members(transactions, networks), load_id)

        open_transactions = keep_last(
            transactions, ["file_name"], ["start_line_id"]
        ).filter("end_line_id IS NULL")
        line_ids = explode(array("start_line_id", "member_line_id", "network_line_id"))
        retained_lines = pending.join(
            open_transactions.select(line_ids.alias("line_id")), "line_id", "left_semi"
        )
        open_lines.replace(retained_lines, load_id)

    run_stream(enrollment.filter_member_lines(lines), folder, process_batch, every)
    return members.read()


def maintain_balances(
    rows: DataFrame, folder: str, *, every: str | None = None
) -> DataFrame:
    """Maintain each subscriber's remaining deductible, and return the table.

    A late row can replace a person's first row, so the subscriber's balance may then come from
    another person's row. The selected row for each person is therefore also stored, indexed by
    subscriber hash, and each micro-batch reads and recomputes only its own subscribers.
    """
    spark = rows.sparkSession
    state_dir = filesystem.join(folder, "deciding_rows")
    person_balances = Rollup(
        spark,
        state_dir,
        _PERSONS_SCHEMA,
        ["subscriber_id"],
        deductibles.latest_per_person,
    )
    balances = Table(
        spark, filesystem.join(folder, "balances"), ["subscriber_id"], _BALANCES_SCHEMA
    )

    def upsert_balances(batch: DataFrame, load_id: str) -> None:
        person_balances.add(deductibles.get_person_balances(batch), load_id)
        balances.upsert(
            deductibles.get_subscriber_balances(person_balances.after(load_id)), load_id
        )

    run_stream(rows, folder, upsert_balances, every)
    return balances.read()
