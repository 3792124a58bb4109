"""Test the jobs that load enrollment and accumulator files into the member tables."""

import pytest
from healthfeeds.plans import enrollment
from healthfeeds.queries.members import member_network_changes
from healthfeeds.queries.members_sql import (
    MEMBER_DEDUCTIBLES,
    MEMBER_ENROLLMENT,
    TRANSACTIONS,
)
from healthfeeds.queries.store_sql import MEMBER_REGISTRY_APPEND
from healthfeeds.queries.streams import stream_enrollment_transactions
from healthfeeds.sources.tables import read_table
from tests.support import assert_matches_sql, values


@pytest.mark.parametrize("block_bits", [0, 2, 5])
def test_transactions_do_not_depend_on_block_size(spark, odd_dir, block_bits):
    columns = (
        """start_line_id end_line_id file_name segment_count member_count subscriber_id
        network_code""".split()
    )
    transactions_df = enrollment.transactions(
        read_table(spark, odd_dir, "edi_lines"), block_bits
    )
    sql = f"SELECT {', '.join(columns)} FROM ({TRANSACTIONS})"
    assert_matches_sql(transactions_df.select(*columns), sql, odd_dir)
