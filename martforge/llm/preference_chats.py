"""Format pairs of preferred and rejected conversations for preference training.

Both conversations of a pair begin alike. Their longest common beginning, whole
turns long, is the prompt and is rendered once. What follows is rendered for
each side, with marks that tell which characters a model should learn from.

The result has one row per rendered turn, so a conversation may be of any
length. Joined in the order of ``turn``, the rows of a part are its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLES = ("assistant",)


def preference_turns(turns: DataFrame, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """Render pairs of conversations (``pair_id``, ``preferred``, ``turn``, ``role``, ``text``).

    Returns ``pair_id``, ``part`` ("prompt", "chosen" or "rejected"), ``turn``,
    ``role``, ``rendered``, and ``learn_from`` and ``learn_to``: the characters
    of ``rendered`` that count in training, null where none do. Prompts never
    count.

    Null roles and texts count as empty. Rows without a pair, side or turn are left
    out. If a side has a turn several times, the row with the smallest role and
    text counts. Pairs that never differ express no preference and are left out,
    and so are pairs that lack a side. Other columns are not read.
    """
    rows = (turns.filter("pair_id is not null and preferred is not null and turn is not null")
            .groupBy("pair_id", "turn", "preferred")
            .agg(F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))).alias("said")))
    side = lambda preferred: F.max(F.when(F.col("preferred") == preferred, F.col("said")))
    both = rows.groupBy("pair_id", "turn").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    split = (both.groupBy("pair_id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("split"),
                                         F.count("chosen").alias("n_chosen"), F.count("rejected").alias("n_rejected"))
             .filter("split is not null and n_chosen > 0 and n_rejected > 0").select("pair_id", "split"))
    prompt = F.col("turn") < F.col("split")
    part = lambda name, said: F.struct(F.lit(name).alias("part"), said.alias("said"))
    parts = (both.join(split, "pair_id")
             .select("pair_id", "turn", F.explode(F.when(prompt, F.array(part("prompt", F.col("chosen")))).otherwise(
                 F.array(part("chosen", F.col("chosen")), part("rejected", F.col("rejected"))))).alias("row"))
             .select("pair_id", "row.part", "turn", "row.said.role", "row.said.text").filter("role is not null"))
    head = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"))
    learned = (F.col("part") != "prompt") & F.col("role").isin(*learned_roles)
    return parts.select("pair_id", "part", "turn", "role", F.concat(head, F.col("text"), F.lit("<|end|>\n")).alias("rendered"),
                        F.when(learned, F.length(head)).alias("learn_from"),
                        F.when(learned, F.length(head) + F.length("text") + len("<|end|>")).alias("learn_to"))
