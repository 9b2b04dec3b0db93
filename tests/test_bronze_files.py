"""Bronze files use the same compression codec as the other warehouse tables."""

from pyarrow import parquet

from tallyhouse.sources import bronze
from tallyhouse.sources.schemas import TRANSACTIONS
from tests.support import data_files
from tests.test_merging import versions


def test_bronze_files_use_zstd_compression(spark, warehouse):
    bronze.append(warehouse, {TRANSACTIONS: versions(spark, first=1)})
    footers = [parquet.read_metadata(file) for file in data_files(warehouse.root)]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
