"""Building the category months table shuffles its bronze log only once."""

from tallyhouse.silver import budget
from tallyhouse.sources import schemas
from tallyhouse.sources.bronze import Bronze
from tests.support import NO_BROADCASTS, session_settings
from tests.test_grouping import names, count_shuffles


def test_category_months_are_shuffled_once(spark, folders, capsys):
    bronze_df = Bronze.open(spark, folders["awkward"]).read(schemas.CATEGORY_MONTHS)
    with session_settings(spark, NO_BROADCASTS):
        silver_df = budget.category_months(bronze_df, names(spark, "category_group"))
        assert count_shuffles(silver_df, "activity", capsys) == 1
