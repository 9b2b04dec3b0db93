"""Categories are deduplicated and enriched with their group name in a single shuffle."""

from tallyhouse.silver import budget
from tallyhouse.sources import schemas
from tallyhouse.sources.bronze import Bronze
from tests.support import NO_BROADCASTS, session_settings
from tests.test_grouping import names, count_shuffles


def test_categories_are_shuffled_once(spark, folders, capsys):
    bronze_df = Bronze.open(spark, folders["awkward"]).read(schemas.CATEGORIES)
    with session_settings(spark, NO_BROADCASTS):
        silver_df = budget.categories(bronze_df, names(spark, "category_group"))
        assert count_shuffles(silver_df, "goal_type", capsys) == 1
