"""Chat training texts from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root

# Turns that one rendered text covers, in a dialogue and among turns that belong
# to none. What is longer becomes several texts, each with the last
# CARRIED_TURNS turns of the one before it as context.
DIALOGUE_TURNS = 4096
PART_TURNS = 256
CARRIED_TURNS = 32
END = "<|end|>\n"


def _plain(value: Column) -> Column:
    """Text that can't be mistaken for the template's own markers."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Number all distinct turns in the order of conversation, turn, role and text, without gaps.

    Sorted blocks are counted and their sizes summed, so neither a large
    conversation nor a repeated turn number gathers in one task. The sorted
    rows are written, because a second sort could cut other blocks.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.distinct().orderBy("conversation", "turn", "role", "text").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    block = F.shiftright("id", 33)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(block.alias("block")).agg(F.count("*").alias("size"))
              .select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    return (rows.withColumn("block", block).join(F.broadcast(blocks), "block")  # a row for each sorted block
            .select("conversation", "turn", "role", "text", (F.col("offset") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).alias("number")))


def _parts(turns: DataFrame, system: str) -> DataFrame:
    """Every part's turns in order; ``fresh`` tells its own from those carried into it."""
    rows = _numbered(turns)
    is_system = F.col("role").eqNullSafe(F.lit(system))
    long = (rows.groupBy(F.col("conversation").alias("long")).agg(
        F.min("number").alias("start"), F.count("*").alias("size"), F.count_if(is_system).alias("systems"))
        .withColumn("span", F.when(F.col("long").isNull(), PART_TURNS).otherwise(DIALOGUE_TURNS))
        .filter(F.col("size") > F.col("span")))
    place, span = F.col("number") - F.col("start"), F.col("span")
    last = F.coalesce(F.floor((F.col("size") - 1) / span), F.lit(0))
    until = (F.when(is_system & (F.col("systems") <= span), last)
             .when(place % span >= span - CARRIED_TURNS, F.least(F.col("home") + 1, last)).otherwise(F.col("home")))
    return (rows.join(long, F.col("conversation").eqNullSafe(F.col("long")), "left")
            .withColumn("home", F.coalesce(F.floor(place / span), F.lit(0)))
            .withColumn("part", F.explode(F.sequence("home", until)))
            .groupBy("conversation", "part")
            .agg(F.array_sort(F.collect_list(F.struct("number", "role", "text", (F.col("part") == F.col("home")).alias("fresh")))).alias("turns")))


def rotate_perspectives(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", system: str = "system") -> DataFrame:
    """Render every dialogue once for each participant, with that participant as the assistant.

    The chosen speaker's turns are headed ``<|assistant|>``, system turns
    ``<|system|>``, all others ``<|user NAME|>``; every turn ends with
    ``<|end|>``. ``mask`` holds the spans (begin, end) to learn from, as code
    point offsets: the chosen speaker's words and their end markers.

    Returns ``conversation``, ``part``, ``speaker``, ``n_turns``, ``text`` and
    ``mask``. A dialogue is rendered whole, as part 0. Only a key with more than
    DIALOGUE_TURNS turns, which many dialogues must share, is cut into parts of
    that size, and turns without a conversation into parts of PART_TURNS turns,
    so no group grows with the rows of one key. Each part begins with the
    system turns of all parts before it and the last CARRIED_TURNS turns of the
    part before; they count in ``n_turns``, but the mask leaves them out. Where
    the system turns alone would fill a part, they stay in their own. A part is rendered for those who speak in it: for
    others it has nothing to learn.

    Turns go by number, then role and text; repeated rows count
    once, a null text is empty, and a turn without a number comes first. A
    turn without a role belongs to a user without a name, who gets no
    rendering, nor does the system: a part where nobody else speaks has none.
    Other input columns aren't used.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: t.fresh), lambda t: t.role))
    parts = (_parts(rows, system).withColumn("speaker", F.explode(speakers))
             .filter((F.col("speaker") != system) & (F.trim("speaker") != "")))

    def rendered(t: Column) -> Column:
        own = t.role.eqNullSafe(F.col("speaker"))
        head = (F.when(own, F.lit("<|assistant|>\n")).when(t.role == system, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user "), _plain(t.role), F.lit("|>\n"))))
        return F.struct((own & t.fresh).alias("learn"), head.alias("head"), F.concat(_plain(t.text), F.lit(END)).alias("body"))

    def measured(done: Column, t: Column) -> Column:
        begin = done.length + F.length(t["head"])
        end = begin + F.length(t.body)
        return F.struct(end.alias("length"), F.when(t.learn, F.concat(done.mask, F.array(F.struct(begin.alias("begin"), end.alias("end")))))
                        .otherwise(done.mask).alias("mask"))

    nothing = F.expr("named_struct('length', 0, 'mask', cast(array() as array<struct<begin: int, end: int>>))")
    return (parts.withColumn("turns", F.transform("turns", rendered))
            .select(F.col("conversation").alias(conversation), "part", "speaker", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t.body)), "").alias("text"),
                    F.aggregate("turns", nothing, measured).getField("mask").alias("mask")))
