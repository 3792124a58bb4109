"""Compute each subscriber's remaining deductible from benefit accumulators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from healthfeeds.functions.text import (
    ColumnOrName,
    as_id,
    as_money,
    first_matching_reason,
    non_blank,
)
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join, update_from
from healthfeeds.operators.selection import keep_first, keep_last, nulls_last

# A member's own subscriber id is the id of their family followed by this person code.
MEMBER_PERSON_CODE = "01"

PERSON_KEY = ("member", "dependent")
_FILE_PERSON_KEY = ("file_name", *PERSON_KEY)


def subscriber_key(member: ColumnOrName, dependent: ColumnOrName) -> Column:
    """Return the dependent's subscriber id, falling back to the member's."""
    return coalesce(dependent, as_id(concat(member, lit(MEMBER_PERSON_CODE))))


def remaining_deductible(maximum: Column, amount_met: Column) -> Column:
    """Return the maximum minus the amount met (0 if null), floored at 0."""
    return greatest(maximum - zeroifnull(amount_met), lit(0)).cast("decimal(18,2)")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose person key is missing or invalid, with a rejection ``reason``."""
    return _with_person_key(df).filter(isnotnull("reason")).drop("member", "dependent")


def get_person_balances(df: DataFrame) -> DataFrame:
    """Return the first valid row per person and file, with its subscriber id and balance."""
    valid_df = _with_person_key(df).filter(isnull("reason"))
    projected_df = valid_df.select(
        *_FILE_PERSON_KEY,
        "row_id",
        non_blank("date_range").alias("date_range"),
        "maximum_amount",
        "current_amount",
    )
    balance = remaining_deductible(
        as_money("maximum_amount"), as_money("current_amount")
    )
    return keep_first(projected_df, _FILE_PERSON_KEY, _row_order()).select(
        *_FILE_PERSON_KEY,
        subscriber_key("member", "dependent").alias("subscriber_id"),
        "row_id",
        "date_range",
        balance.alias("deductible_value"),
    )


def latest_per_person(persons: DataFrame) -> DataFrame:
    """Deduplicate `get_person_balances` batches to each person's first row in their last file."""
    return keep_last(
        keep_first(persons, _FILE_PERSON_KEY, _row_order()), PERSON_KEY, ["file_name"]
    )


def get_subscriber_balances(persons: DataFrame) -> DataFrame:
    """Deduplicate `get_person_balances` output to each subscriber's last row in their last file."""
    latest_df = keep_last(
        persons.drop("member", "dependent"),
        ["subscriber_id"],
        ["file_name", *_row_order()],
    )
    return latest_df.select("subscriber_id", "file_name", "row_id", "deductible_value")


def balances(df: DataFrame) -> DataFrame:
    """Compute one balance per subscriber from accumulator rows; see `get_subscriber_balances`."""
    return get_subscriber_balances(get_person_balances(df))


def apply_balances(members_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Set the ``deductible_value`` of members who have a balance, and flag them as ``updated``.

    Unmatched members keep their existing value, defaulting to 0 if it is null.
    """
    updates_df = balances_df.select("subscriber_id", "deductible_value")
    return update_from(members_df, updates_df, ["subscriber_id"]).withColumn(
        "deductible_value", zeroifnull("deductible_value").cast("decimal(18,2)")
    )


def unmatched(
    balances_df: DataFrame, outcomes_df: DataFrame, member_file: str | None
) -> DataFrame:
    """Return the balances that match no member loaded from ``member_file``, with their ``cause``.

    ``outcomes_df`` holds the enrollment transactions of all files. The cause is 'not_loaded' if
    the subscriber appears in any of them, and 'never_enrolled' otherwise.
    """
    is_member = (col("file_name") == member_file) & (col("outcome") == "loaded")
    membership_df = outcomes_df.groupBy("subscriber_id").agg(
        bool_or(is_member).alias("is_member")
    )
    cause = when(isnull("is_member"), "never_enrolled").otherwise("not_loaded")
    return (
        lookup_join(balances_df, membership_df, ["subscriber_id"])
        .filter(~col("is_member").eqNullSafe(True))
        .select("subscriber_id", "row_id", "deductible_value", cause.alias("cause"))
    )


def _row_order() -> list[ColumnOrName]:
    """Return the sort keys: date range as a string (blanks last), then row position."""
    return [*nulls_last("date_range"), "row_id"]


def _with_person_key(df: DataFrame) -> DataFrame:
    """Add ``member`` and ``dependent`` ids, and a ``reason`` if either is invalid or both are missing."""
    id_columns = {"member": as_id("member_id"), "dependent": as_id("dep_member_id")}
    rejection_rules = {
        "bad_member_id": (col("member_id") != "") & isnull("member"),
        "bad_dependent_id": (col("dep_member_id") != "") & isnull("dependent"),
        "no_member": isnull("member") & isnull("dependent"),
    }
    return with_computed(df, id_columns).withColumn(
        "reason", first_matching_reason(rejection_rules)
    )
