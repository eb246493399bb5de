"""Dialogues of several speakers as training samples, one per speaker.

For each participant the dialogue is rendered with their turns as the
assistant's and everyone else's as named users, and only their turns are marked
for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rotate(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", part_turns: int | None = None
) -> DataFrame:
    """One row per dialogue and participant, with the rendered text and its mask.

    A message is ``<|role name=speaker|>text<|end|>`` and a line break.
    ``mask`` has the character ranges (start, stop) of the participant's texts
    with their end marks. ``<|`` within a text or name becomes ``< |``, so no text
    can pose as a message.

    Turns are ordered by number, then speaker and text; those without a number
    come first; repeated turns stay. The speaker ``system`` gives instructions
    and isn't a participant; turns without a speaker are from an unnamed user.
    Null texts are empty. A turn without a dialogue id is a dialogue of its own
    (equal ones share it). Dialogues of only such turns give no sample.

    With ``part_turns``, longer dialogues are cut into parts of that many turns (``part``
    0, 1, ...), for logs whose dialogues don't fit a task. Each part opens with the
    instructions given in earlier ones, and every participant of the dialogue gets
    all of its parts, also those in which they say nothing.
    """
    said = turns.select(
        F.col(id).alias("dialogue"), F.when(F.col(id).isNull(), F.xxhash64(turn, speaker, text)).alias("alone"),
        F.struct(F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("message"),
    )
    if part_turns is None:
        said = said.withColumn("part", F.lit(0))
    else:
        number = F.row_number().over(Window.partitionBy("dialogue", "alone").orderBy("message"))
        said = said.withColumn("part", F.floor((number - 1) / part_turns).cast("int"))
        # What the parts of a long dialogue share goes to each of them as one more row, so the turns are shuffled only once.
        speaks = F.col("message.speaker")
        shared = said.groupBy("dialogue", "alone").agg(
            F.collect_set("part").alias("parts"), F.collect_set(speaks).alias("names"),
            F.sort_array(F.collect_list(F.when(speaks == "system", F.struct("part", "message")))).alias("given"),
        ).where(F.size("parts") > 1).select("dialogue", "alone", F.explode("parts").alias("part"), "names", "given")
        earlier = F.transform(F.filter("given", lambda g: g["part"] < F.col("part")), lambda g: g["message"])
        shared = shared.select("dialogue", "alone", "part", "names", earlier.alias("earlier"))
        said = said.unionByName(shared, allowMissingColumns=True)
    given = {"names": "array<string>", "earlier": "array<struct<turn:long,speaker:string,text:string>>"}
    shares = [F.first(name, True) if part_turns else F.lit(None).cast(kind) for name, kind in given.items()]
    dialogues = said.groupBy("dialogue", "alone", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"), *map(Column.alias, shares, given))
    names = F.coalesce("names", F.array_distinct(F.transform("messages", lambda m: m["speaker"])))
    samples = dialogues.withColumn("speaker", F.explode(F.filter(names, lambda n: n.isNotNull() & (n != "system"))))
    samples = samples.withColumn("messages", F.when(F.col("earlier").isNull(), F.col("messages")).otherwise(F.concat("earlier", "messages")))

    plain = lambda x: F.replace(x, F.lit("<|"), F.lit("< |"))
    own = lambda m: F.coalesce(m["speaker"] == F.col("speaker"), F.lit(False))
    head = lambda m: (
        F.when(own(m), "<|assistant|>").when(m["speaker"] == "system", "<|system|>").when(m["speaker"].isNull(), "<|user|>")
        .otherwise(F.concat(F.lit("<|user name="), plain(m["speaker"]), F.lit("|>")))
    )
    samples = samples.withColumn("shown", F.transform("messages", lambda m: F.struct(
        own(m).alias("own"), head(m).alias("head"), F.concat(plain(m["text"]), F.lit("<|end|>")).alias("body"),
    )))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask"))

    def step(s, m):
        start = s["at"] + F.length(m["head"])
        stop = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(m["own"], F.concat(s["mask"], span)).otherwise(s["mask"]).alias("mask"))

    return samples.select(
        F.col("dialogue").alias(id), "part", "speaker", F.size("messages").alias("n_turns"),
        F.array_join(F.transform("shown", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("shown", state, step, lambda s: s["mask"]).alias("mask"),
    )
