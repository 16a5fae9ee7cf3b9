"""Who says what in chat transcripts, and the turns in one canonical form.

A hidden Markov model has the speaker's role as its state. It sees speaker markers, where there are any, and what the lines
look like. How roles follow one another and how each writes is counted in the marked turns of the data. The most likely roles are found by
Viterbi. Long conversations are cut into blocks: each is first summed up by the best score between every state before it and at
its end, so that a block can be decoded on its own once the states at its borders are known.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicreq.sources.workspace import new_work_dir

ROLES = ("system", "user", "assistant")
#: Speaker names in transcripts and the roles that they mean.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "q": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "answer": "assistant", "a": "assistant",
}
MARKER = rf"(?i:({'|'.join(SPEAKERS)}))\s*:"
#: Turns of a conversation that are decoded together.
BLOCK_TURNS = 128
#: Rows that one task handles on average.
TASK_ROWS = 20_000
#: Row of the transition table for the beginning of a conversation.
START = len(ROLES)


def role_number(name: Column) -> Column:
    """Number of the role that a speaker's name means; null for other names."""
    roles = F.create_map(*[F.lit(x) for name, role in SPEAKERS.items() for x in (name, ROLES.index(role))])
    return roles[F.lower(F.trim(name))]


def utterances(df: DataFrame, conversation: str, turn: str, role: str, text: str, hidden: Column) -> DataFrame:
    """One row for each run of lines by one speaker: a message is also cut where a line begins with a speaker's name.

    Columns: ``conversation``, ``turn``, ``part`` (place in the message), ``said`` (without the marker), ``marked`` (number of the role
    that a marker or else the message's own role names, or null), ``given_role`` (the role as it stands in ``df``), ``hidden``,
    ``look`` (a class of length, lines and questions). A message's own role is not used where ``hidden`` is true.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("given_role"),
                     F.coalesce(hidden, F.lit(False)).alias("hidden"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    parts = rows.select("*", F.posexplode(F.split("text", rf"\n(?=\s*{MARKER})")).alias("part", "line"))
    said = F.trim(F.regexp_replace("line", rf"^\s*{MARKER}", ""))
    named = role_number(F.regexp_extract("line", rf"^\s*{MARKER}", 1))
    size = F.least(F.lit(15), F.floor(F.log2(F.length("said") + F.lit(1.0)))).cast("int")
    look = size * 4 + F.contains("said", F.lit("\n")).cast("int") * 2 + F.endswith("said", F.lit("?")).cast("int")
    return parts.select(
        "conversation", "turn", "part", said.alias("said"),
        F.coalesce(named, F.when((F.col("part") == 0) & ~F.col("hidden"), role_number(F.col("given_role")))).alias("marked"),
        "given_role", "hidden",
    ).withColumn("look", look)


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` in order, with ``place`` (grows along a conversation) and ``block`` (at most ``BLOCK_TURNS`` places), as a written table.

    The order comes from a distributed sort, so a conversation may be longer than what one task holds, whatever its turn numbers are.
    """
    turn = F.col("turn").asc_nulls_last()
    # Range borders are taken from sampled rows, so they get only the beginning of each text.
    ranged = rows.repartitionByRange("conversation", turn, "part", F.left("said", F.lit(64)))
    ordered = ranged.sortWithinPartitions("conversation", turn, "part", "said", "given_role", "marked")
    folder = new_work_dir(rows.sparkSession, "turns")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder).withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))


def learn(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the next role for each role and the start, and of each look for each role, from marked rows."""
    before = F.lag("marked").over(Window.partitionBy("conversation", "block").orderBy("place"))
    counts = rows.select("marked", "look", before.alias("before")).where("marked is not null").groupBy("before", "marked", "look").count()
    first = rows.groupBy("conversation").agg(F.min_by("marked", "place").alias("marked")).where("marked is not null")
    follows, looks = np.full((START + 1, len(ROLES)), 0.5), np.full((len(ROLES), 64), 0.5)
    for row in counts.collect():
        looks[row["marked"], row["look"]] += row["count"]
        if row["before"] is not None:
            follows[row["before"], row["marked"]] += row["count"]
    for row in first.groupBy("marked").count().collect():
        follows[START, row["marked"]] += row["count"]
    return np.log(follows / follows.sum(1, keepdims=True)), np.log(looks / looks.sum(1, keepdims=True))


def recover_turns(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trust: float = 0.99,
    hidden: Column | None = None,
) -> DataFrame:
    """The turns of all conversations with the role that each most likely has, and as canonical text.

    Columns: ``conversation``, ``turn``, ``part`` (a message that holds several speakers' lines gives several turns), ``role``,
    ``marked_role`` (what a marker or the message's own role says, null without one), ``given_role`` (the own role as it stands in
    ``df``), ``hidden``, ``text`` and ``rendered``. ``trust`` is the probability that a marker is right. Where the condition
    ``hidden`` is true, the message's own role is neither learned from nor believed; compare it to see how well roles are recovered.
    Messages are in the order of ``turn``, null last; those that are equal in all columns count once, others with the
    same turn are ordered by part and text. A null text is an empty turn. Other columns are ignored.
    """
    rows = in_blocks(utterances(df, conversation, turn, role, text, F.lit(False) if hidden is None else hidden))
    follows, looks = learn(rows)
    tasks = max(1, rows.count() // TASK_ROWS)

    def emissions(block: pd.DataFrame) -> np.ndarray:
        scores = looks[:, block["look"]].T.copy()
        marked = block["marked"].to_numpy(float, na_value=np.nan)
        seen = np.flatnonzero(~np.isnan(marked))
        scores[seen] += math.log((1 - trust) / (len(ROLES) - 1))
        scores[seen, marked[seen].astype(int)] += math.log(trust) - math.log((1 - trust) / (len(ROLES) - 1))
        return scores

    def blocks(part: pd.DataFrame):
        return part.sort_values("place").groupby(["conversation", "block"], sort=False, dropna=False)

    def sum_up(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (name, block), own in blocks(part):
            table = None
            for scores in emissions(own):
                table = (follows if table is None else (table[:, :, None] + follows[None, :START]).max(axis=1)) + scores
            found.append((name, block, table.ravel()))
        return pd.DataFrame(found, columns=["conversation", "block", "best"])

    def border_states(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for name, own in part.sort_values("block").groupby("conversation", sort=False, dropna=False):
            score, entries = None, []
            for best in own["best"]:
                table = np.reshape(best, (START + 1, len(ROLES)))
                paths = table[START:] if score is None else score[:, None] + table[:START]
                entries.append(paths.argmax(axis=0) if score is not None else np.full(len(ROLES), START))
                score = paths.max(axis=0)
            last = int(score.argmax())
            for block, entry in zip(own["block"][::-1], entries[::-1], strict=True):
                found.append((name, block, int(entry[last]), last))
                last = int(entry[last])
        return pd.DataFrame(found, columns=["conversation", "block", "entry", "last"])

    def decode(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in blocks(part):
            came_from, score = [], None
            for scores in emissions(own):
                paths = follows[[own["entry"].iat[0]]] if score is None else score[:, None] + follows[:START]
                came_from.append(paths.argmax(axis=0))
                score = paths.max(axis=0) + scores
            states = [own["last"].iat[0]]
            for before in came_from[:0:-1]:
                states.append(before[states[-1]])
            found.append(own.assign(state=states[::-1]))
        return pd.concat(found)[["conversation", "turn", "part", "state", "marked", "given_role", "hidden", "said"]]

    kind = rows.schema["conversation"].dataType.simpleString()
    placed = rows.withColumn("task", F.pmod(F.xxhash64("conversation", "block"), F.lit(tasks)))
    best = placed.select("task", "conversation", "block", "place", "marked", "look").groupBy("task").applyInPandas(sum_up, f"conversation {kind}, block long, best array<double>")
    borders = best.groupBy(F.pmod(F.xxhash64("conversation"), F.lit(tasks))).applyInPandas(
        border_states, f"conversation {kind}, block long, entry int, last int")
    both = placed.alias("a").join(
        borders.alias("b"), F.col("a.conversation").eqNullSafe(F.col("b.conversation")) & (F.col("a.block") == F.col("b.block")))
    decoded = both.select("a.*", "entry", "last").groupBy("task").applyInPandas(
        decode, f"conversation {kind}, turn long, part int, state int, marked int, given_role string, hidden boolean, said string")
    names = F.array(*map(F.lit, ROLES))
    return decoded.select(
        F.col("conversation").alias(conversation), F.col("turn").alias(turn), "part", F.get(names, F.col("state")).alias("role"),
        F.get(names, F.col("marked")).alias("marked_role"), "given_role", "hidden", F.col("said").alias("text"),
    ).withColumn("rendered", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")))
