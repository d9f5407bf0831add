"""Tests that learning insult terms does not shuffle document text. All text is synthetic."""

import re

from tests.plans import recorded_plans
from tillhouse.llm import insults
from tillhouse.sources.scratch import stage


def test_does_not_shuffle_text_when_labels_exceed_broadcast_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    labels_df = stage(
        spark.range(20_000).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    )
    unique_word_expr = "translate(string(doc_id), '0123456789', 'abcdefghij')"
    text_expr = f"concat_ws(' ', 'you', IF(toxic, 'grumbler', 'friend'), {unique_word_expr}) AS text"
    docs = stage(labels_df.selectExpr("doc_id", "'en' AS lang", text_expr))
    with recorded_plans(spark) as plans:
        assert insults.learn_insults(docs, labels_df) == ["grumbler"]
    assert not re.findall(r"\) Exchange\nInput.*\btext#", "".join(plans))
