"""Preference pairs of conversations as a shared prompt and two completions with loss spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_preferences(turns: DataFrame, pair_col: str = "conv_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", learned_role: str = "assistant",
                       opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Render each pair's longest common run of first turns once, and what follows it for each side.

    ``turns`` has a row for each turn of each side, which is "chosen" or "rejected".
    Returns a row for each pair: the pair's id, prompt_turns, prompt, chosen and
    rejected (the completions), and chosen_spans and rejected_spans: where the texts
    of ``learned_role`` lie in them, as (start, length) in characters.  Loss belongs
    to these spans only; the prompt bears none.

    Turns are ordered by turn, then role and text, nulls last; exact repeats of a
    turn count once.  A null role or text is empty.  Equal conversations have
    empty completions.  A side that is missing is a null completion, beside a
    prompt without turns.  Rows without a pair's id or with another side are left out.
    """
    turn = F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def side(name: str) -> Column:
        found = F.array_sort(F.collect_set(F.when(F.col(side_col) == name, turn)))
        return F.when(F.size(found) > 0, F.transform(found, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))

    pairs = (turns.where(F.col(pair_col).isNotNull() & F.col(side_col).isin("chosen", "rejected"))
             .groupBy(F.col(pair_col).alias("pair")).agg(side("chosen").alias("a"), side("rejected").alias("b")))
    same = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.array_size(same)), F.lit(0)).cast("int"))

    before, after = opening.split("{role}")
    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def render(part: Column) -> Column:
        def add(done: Column, t: Column) -> Column:
            head = F.concat(done.text, F.lit(before), t.role, F.lit(after))
            span = F.array(F.struct(F.length(head).alias("start"), F.length(t.text).alias("length")))
            return F.struct(F.concat(head, t.text, F.lit(closing)).alias("text"),
                            F.when(t.role == learned_role, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))
        return F.aggregate(part, empty, add)

    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.array_size(name), F.lit(1)))
    return (pairs.select("pair", "prompt_turns",
                         render(F.slice(F.coalesce("a", "b"), F.lit(1), F.col("prompt_turns"))).alias("p"),
                         render(rest("a")).alias("c"), render(rest("b")).alias("r"))
            .select(F.col("pair").alias(pair_col), "prompt_turns", F.col("p.text").alias("prompt"),
                    F.col("c.text").alias("chosen"), F.col("r.text").alias("rejected"),
                    F.col("c.spans").alias("chosen_spans"), F.col("r.spans").alias("rejected_spans")))
