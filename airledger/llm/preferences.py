"""Format chosen/rejected conversation pairs for preference training, using only DataFrame functions.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each form its
completion, with a character-level loss mask. The turns of a normal-sized pair are shuffled once. A long pair is
sorted across many tasks and split into parts, so no conversation has to fit into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.sources.scratch import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``after_role``, text, ``end`` and ``after_end``.

    The loss mask covers the text and ``end`` marker of turns whose role is in ``learned_roles``. Defaults to ChatML.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    learned_roles: Sequence[str] = ("assistant",)

    def defused(self, value: Column) -> Column:
        """Escape literal template markers by inserting a space, so that the text can't inject a turn."""
        for marker in (self.start, self.end):
            if len(marker) > 1:
                value = F.replace(
                    value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return value

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(self._header(turn), turn.text, F.lit(self._footer)),
        )
        return F.array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns as ``[start, end)`` spans of code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + F.length(self._header(turn))
            end = start + F.length(turn.text) + len(self.end)
            with_span = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.learned_roles), with_span).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.after_end)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            turns,
            F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
            add_turn,
        ).spans

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), turn.role, F.lit(self.after_role))

    @property
    def _footer(self) -> str:
        return self.end + self.after_end


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``), matched by id.

    The common prefix extends as long as turn number, role and text match. The output has ``conv_id``, ``part``,
    ``prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``, and their loss masks ``chosen_mask`` and
    ``rejected_mask``. Prompt plus completion is exactly the rendered conversation. A pair produces one row (part 0)
    unless its two sides have more than ``turns_per_part`` distinct turns in total, regardless of their numbering; in
    that case each column continues across additional rows, one per part.

    Identical conversations have only a prompt, and an unmatched conversation has only a completion. Duplicate rows
    count once. Distinct rows with the same turn number are ordered by role and text, and null turn numbers sort first.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty inputs produce no rows.
    """
    turns = _prepare_turns(chosen, "chosen").union(_prepare_turns(rejected, "rejected"))
    long_pairs = materialize(
        turns.groupBy("pair")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("pair")
    )
    unsplit = turns.join(long_pairs, "pair", "left_anti").withColumns(
        {"part": F.lit(0), "forked": F.lit(False)}
    )
    parts = _collect_turns(
        unsplit.unionByName(
            _partition_turns(
                turns.join(long_pairs, "pair", "left_semi"), turns_per_part
            )
        )
    )
    parts = parts.withColumns(
        {side: _sanitize_turns(F.col(side), template) for side in _SIDES}
    )
    completions = {
        side: F.slice(side, F.col("common") + 1, F.size(side)) for side in _SIDES
    }
    return parts.select(
        "pair.conv_id",
        "part",
        F.col("common").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, F.col("common"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in _SIDES),
    )


def _prepare_turns(df: DataFrame, source_side: str) -> DataFrame:
    """Select each ``turn`` with a flag per side, wrapping its id in a ``pair`` struct as a null-safe join key."""
    content = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return df.select(
        F.struct("conv_id").alias("pair"),
        F.struct(F.col("turn").cast("long").alias("number"), *content).alias("turn"),
        *(F.lit(side == source_side).alias(side) for side in _SIDES),
    )


def _partition_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each a ``part``, setting ``forked`` if the pair diverged in an earlier part.

    A global sort range-partitions the turns. A turn's rank within its pair is its position in its partition plus the
    number of that pair's turns in earlier partitions.
    """
    distinct = turns.groupBy("pair", "turn").agg(
        *(F.bool_or(side).alias(side) for side in _SIDES)
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered = materialize(distinct.orderBy("pair", "turn").withColumns(position_cols))

    first_diff = F.min(
        F.when(F.col("chosen") != F.col("rejected"), F.col("place"))
    ).alias("one_sided")
    ranges = ordered.groupBy("pair", "range").agg(
        F.count("*").alias("turns"), F.min("place").alias("first"), first_diff
    )
    pair_window = Window.partitionBy("pair")
    ranges = ranges.withColumn(
        "shift",
        F.sum("turns").over(pair_window.orderBy("range"))
        - F.col("turns")
        - F.col("first"),
    )
    divergence_rank = (
        F.min(F.col("one_sided") + F.col("shift")).over(pair_window).alias("fork")
    )

    part = F.floor((F.col("place") + F.col("shift")) / turns_per_part)
    has_diverged = F.coalesce(F.col("fork") < part * turns_per_part, F.lit(False))
    ranked = ordered.join(
        materialize(ranges.select("pair", "range", "shift", divergence_rank)),
        ["pair", "range"],
    )
    return ranked.select(
        *turns.columns, part.alias("part"), has_diverged.alias("forked")
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate by ``pair`` and ``part`` into each side's sorted turns and their ``common`` prefix length."""
    side_turns = (
        F.sort_array(F.collect_set(F.when(F.col(side), F.col("turn")))).alias(side)
        for side in _SIDES
    )
    prefix_length = F.when(F.col("forked"), 0).otherwise(
        _common_prefix_length(F.col("chosen"), F.col("rejected"))
    )
    return (
        turns.groupBy("pair", "part", "forked")
        .agg(*side_turns)
        .withColumn("common", prefix_length)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.array_append(
        F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
    )
    return (F.array_position(matches, False) - 1).cast("int")


def _sanitize_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.transform(
        turns,
        lambda turn: F.struct(
            *(template.defused(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
