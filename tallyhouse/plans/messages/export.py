"""Export conversations as human-readable UTF-8 text files, one message per line.

Each line has five tab-separated fields: conversation id, sequence number, message id, sender and
text. The text is the last field, so it needs no quoting and may contain tabs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, regexp_replace, split

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.plans.messages.backup import filter_by_conversation, sender
from tallyhouse.sources.filesystem import Folder


def export_text(
    messages: DataFrame, path: str, handle_id: int | None = None, append: bool = False
) -> None:
    """Write one or all conversations in order. ``path`` must not exist unless ``append`` is set.

    Append mode skips already exported messages and continues each conversation's sequence numbers.
    """
    spark = messages.sparkSession
    new_df = (
        filter_by_conversation(messages, handle_id)
        .drop("date_ns")
        .withColumn("exported", lit(0))
    )
    if append and Folder(spark, path).exists(""):
        existing_df = read_export(spark, path)
        seq_offsets = existing_df.groupBy("handle_id").agg(
            F.max("seq").alias("exported")
        )
        unexported_df = new_df.drop("exported").join(
            existing_df, "message_id", "left_anti"
        )
        new_df = lookup_join(unexported_df, seq_offsets, ["handle_id"]).fillna(
            {"exported": 0}
        )

    line = concat_ws(
        "\t",
        "handle_id",
        col("exported") + col("seq"),
        "message_id",
        coalesce(sender(), lit("")),
        coalesce(regexp_replace("body", r"[\r\n]", " "), lit("")),
    )
    numbered = with_row_number(new_df, ["handle_id"], ["message_id"], "seq")
    lines = numbered.sortWithinPartitions("handle_id", "seq").select(line)
    lines.write.mode("append" if append else "errorifexists").text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text export into a DataFrame of messages."""
    fields = spark.read.text(path).select(split("value", "\t", 5).alias("field"))
    return fields.selectExpr(
        "bigint(field[0]) AS handle_id",
        "bigint(field[1]) AS seq",
        "bigint(field[2]) AS message_id",
        "nullif(field[3], '') AS sender",
        "field[4] AS line",
    )
