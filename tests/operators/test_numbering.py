from pyspark.sql import functions as F

from tallyhouse.operators.numbering import add_row_numbers
from tests.helpers import get_max_partition_share, collect_tuples


def test_row_numbers_follow_sort_order_when_group_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, NULL, id % 20) AS key",
        "if(id % 3 > 0, 0, hash(id)) AS value",
        "'' AS n",
    )
    numbered_df = add_row_numbers(df, F.col("key"), [F.col("value")], "n")
    for key, group_size in ((None, 3600), (0, 200), (10, 200)):
        group_rows = collect_tuples(
            numbered_df.filter(F.col("key").eqNullSafe(key)).orderBy("value", "n")
        )
        assert [n for _, _, n in group_rows] == list(range(group_size))
    assert get_max_partition_share(numbered_df) < 0.5
