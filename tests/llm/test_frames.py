from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

from funnelhouse.llm import frames
from tests.llm.support import colliding_columns_preserved, with_colliding_columns
from tests.support.compare import get_shuffle_row_counts


def test_joins_hot_keys_without_a_shuffle(spark, configure, eager_salting):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    texts = ["common"] * 50 + ["rare", "rare", "unknown", None]
    input_df = spark.createDataFrame(
        [(text, 1) for text in texts], "text string, `a.b` int"
    )
    results_df = spark.createDataFrame(
        [("common", 6, 50), ("rare", 4, 2)], "key string, letters int, copies long"
    )
    colliding_df = with_colliding_columns(input_df, "letters", "copies")
    joined_df = frames.join_skewed_results(
        colliding_df, col("text"), frames.materialize(results_df)
    )

    rows = joined_df.collect()
    assert Counter((row.text, row.letters) for row in rows) == {
        ("common", 6): 50,
        ("rare", 4): 2,
        ("unknown", None): 1,
        (None, None): 1,
    }
    assert colliding_columns_preserved(rows) and {row.copies for row in rows} == {
        "mine"
    }
    assert get_shuffle_row_counts(joined_df, "_key_", carrying="text") == [4]
