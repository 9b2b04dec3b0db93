"""An incremental build reads the current record store without a shuffle."""

from tallyhouse.silver.budget import RECORD_KEY
from tallyhouse.silver.kept import CurrentRecordStore
from tallyhouse.silver.versions import get_current_records
from tallyhouse.sources import bronze
from tallyhouse.sources.bronze import Bronze
from tallyhouse.sources.schemas import TRANSACTIONS
from tests.support import collect_rows
from tests.test_grouping import count_shuffles
from tests.test_merging import versions


def test_current_records_are_read_without_a_shuffle_after_two_updates(
    spark, warehouse, capsys
):
    store = CurrentRecordStore(Bronze.open(spark, warehouse.root.path))
    for batch_df in (
        versions(spark, edited=2, late=2),
        versions(spark, edited=3, late=1),
    ):
        bronze.append(warehouse, {TRANSACTIONS: batch_df})
        store.update(TRANSACTIONS)
    stored_df = store.stored(TRANSACTIONS)
    assert collect_rows(get_current_records(stored_df, RECORD_KEY), "id", "amount") == [
        ("edited", 3000),
        ("late", 2000),
    ]
    assert count_shuffles(stored_df, "id", capsys) == 0
