"""What the recorded model calls were good for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import vocab
from jobsift.operators.grouping import salt_hot_keys


def paid_calls(extract_replies: DataFrame, vector_replies: DataFrame, score_replies: DataFrame, letter_replies: DataFrame) -> DataFrame:
    """Every call of every stage: ``stage``, ``request`` (what was asked), ``at``, ``answered`` and ``output_bytes``."""

    def calls(replies: DataFrame, stage: str, key: str, body: str | None) -> DataFrame:
        answered = F.lit(True) if body is None else F.coalesce(F.col("stop_reason") == vocab.END_TURN, F.lit(False))
        size = F.lit(None) if body is None else F.octet_length(body)
        return replies.select(
            F.lit(stage).alias("stage"), F.concat(F.lit(f"{stage}:"), F.col(key).cast("string")).alias("request"),
            F.struct("recorded_ts", "reply_id").alias("at"), answered.alias("answered"), size.cast("long").alias("output_bytes"))

    return (
        calls(extract_replies, "extract", "description_sha256", "body")
        .unionAll(calls(vector_replies, "embed", "description_sha256", None))
        .unionAll(calls(score_replies, "score", "source_file", "body"))
        .unionAll(calls(letter_replies, "letter", "request_id", "content_blocks"))
    )


def model_use(calls: DataFrame) -> DataFrame:
    """Per stage and day: all calls, those without an answer, those that had been answered before, and the bytes returned.

    Only requests made more than once are joined back, and a request made very often is split.
    """
    answers = calls.groupBy("request").agg(F.min(F.when(F.col("answered"), F.col("at"))).alias("answer"), F.count(F.lit(1)).alias("n"))
    left, right = salt_hot_keys(calls, answers.where("n > 1 and answer is not null").drop("n"), "request")
    judged = left.join(right, ["request", "_salt"], "left")
    return judged.groupBy("stage", F.to_date("at.recorded_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("answered")).alias("unanswered"),
        F.count_if(F.col("at") > F.col("answer")).alias("repeated"), F.sum("output_bytes").alias("output_bytes"))
