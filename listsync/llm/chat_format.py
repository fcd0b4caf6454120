"""Training texts of multi-party conversations, one from each participant's perspective.

For every participant the dialogue is written out with that speaker as the
assistant and all others as named users, so one conversation teaches every role
in it.  The text spans to learn from are those the assistant says.  Everything
is expressed in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus
from listsync.operators.ids import assign_consecutive_ids

MESSAGES = 64  # messages in one training text; longer conversations go on in further texts
NARRATORS = ("system",)  # speakers who keep their role in every perspective and get none of their own
UNNAMED = "unknown"  # speaker of messages that name none

START, END = "<|im_start|>", "<|im_end|>"


def without_marks(text: Column) -> Column:
    """``text`` with one more backslash in everything that reads like a start or end mark, so it can be undone."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<\\$1|im_$2|>")


def rotate_perspectives(turns: DataFrame, messages: int = MESSAGES, narrators: Sequence[str] = NARRATORS) -> DataFrame:
    """A row per conversation, participant and part: conv_id, assistant, part, n_messages, text and learn.

    ``turns`` has conv_id, turn, role (the speaker) and text.  ``text`` holds up
    to ``messages`` consecutive messages, each between start and end marks with
    its role and, for users, the speaker's name.  Later parts begin with the
    narrators' opening messages once more, beyond that number.  ``learn`` lists the spans
    (``start`` and ``stop``, in characters from 0) of what the assistant says,
    end mark included.  A part may have none.

    Repeated rows count once.  Messages follow their turn, those without a turn
    last; equal turns go by speaker and text.  Marks inside a message or name get
    a backslash (``<\\|im_end|>``), and line breaks in a name become spaces, so no
    text can pass for another message.  A null text is an empty message,
    a null role the speaker "unknown".  A conversation of narrators only gives
    no rows.  Long conversations are numbered over several tasks, and no group
    holds more than one part.
    """
    spoken = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
                          F.coalesce("text", F.lit("")).alias("said")).distinct()
    ordered = spoken.withColumns({"_late": F.col("turn").isNull(), "_tie": F.xxhash64("said")})
    numbered = assign_consecutive_ids(ordered, ["conv_id", "_late", "turn", "speaker", "_tie"], 0, "_at")
    talk = F.when(~F.col("speaker").isin(*narrators), F.col("_at"))
    firsts = numbered.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.min(talk).alias("_talk"))
    assistants = (numbered.where(~F.col("speaker").isin(*narrators))
                          .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("assistant")).distinct())
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))

    own = F.col("speaker") == F.col("assistant")
    head = (F.when(own, F.lit("assistant")).when(F.col("speaker").isin(*narrators), F.col("speaker"))
             .otherwise(F.concat(F.lit("user name="), without_marks(F.regexp_replace("speaker", r"\R+", " ")))))
    before = F.concat(F.lit(START), head, F.lit("\n"))
    message = F.struct("_at", own.alias("own"), F.char_length(before).alias("skip"),
                       F.concat(before, without_marks(F.col("said")), F.lit(END + "\n")).alias("text"))
    part = lambda at: F.floor((F.col(at) - F.col("_first")) / messages).cast("int")
    until = F.when(F.col("_at") < F.col("_talk"), part("_last")).otherwise(part("_at"))
    parts = (numbered.join(firsts, same).drop("_conv")
                     .withColumn("part", F.explode(F.sequence(part("_at"), until)))
                     .join(assistants, same)
                     .groupBy("conv_id", "assistant", "part").agg(F.sort_array(F.collect_list(message)).alias("said")))
    starts = F.transform("said", lambda m, i: F.aggregate(F.slice("said", 1, i), F.lit(0),
                                                          lambda n, x: n + F.char_length(x["text"])))
    spans = F.transform(F.filter(F.arrays_zip(F.col("said").alias("m"), starts.alias("at")), lambda x: x["m"]["own"]),
                        lambda x: F.struct((x["at"] + x["m"]["skip"]).alias("start"),
                                           (x["at"] + F.char_length(x["m"]["text"]) - 1).alias("stop")))
    return parts.select("conv_id", "assistant", "part", F.size("said").alias("n_messages"),
                        F.array_join(F.transform("said", lambda m: m["text"]), "").alias("text"), spans.alias("learn"))


def conversation_perspectives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all conversations from every participant's perspective."""
    return rotate_perspectives(read_corpus(spark, tables_dir, "conversations"))
