"""Convert multi-party conversations into training examples, one per participant.

In a participant's example, that participant is the assistant, everyone else is a named user, and the
loss mask covers only that participant's turns. System turns keep the system role.

Turns are ordered by ``turn``, nulls last, with ties broken by a content hash. Rows are deduplicated on
conversation, turn, speaker and text. Null text is treated as empty, a null speaker is an unnamed user
who gets no example, and turns with a null ``conv_id`` form one conversation.
Turns are never split or truncated. Empty input gives an empty result, and other columns are ignored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.llm.expressions import text_or_empty
from claimsift.llm.frames import split_by_bitmap
from claimsift.operators.running import with_running_aggregates
from claimsift.operators.slices import Slices
from claimsift.sources.scratch import materialize

SYSTEM = "system"
PART_CHARS = 262_144
_CHARS_PER_TURN = 64


class ChatTemplate(NamedTuple):
    """Formats a message as ``start``, role and name, newline, content, ``end`` and a final newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="

    def header(self, message: Column) -> Column:
        name = F.concat(
            F.lit(self.name_prefix),
            self._defused(F.regexp_replace(message["name"], r"\s", "_")),
        )
        return F.concat_ws("", F.lit(self.start), message["role"], name, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(self._defused(message["content"]), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that a speaker cannot inject another speaker's turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return ``(conv_id, part, assistant, messages, text, loss_spans)`` for each conversation and participant.

    ``loss_spans`` are the ``(start, end)`` code point offsets of the assistant's content, including end markers.
    Conversations longer than ``part_chars`` characters are split into parts at turn boundaries instead of being
    collected into one row. Each part yields an example for each of its speakers, and no turns are dropped.
    Later parts are prefixed with all earlier system turns and the last preceding non-system turn. These
    context turns are excluded from the loss mask, so no turn contributes to the loss twice.
    """
    new_turns = F.filter("turns", lambda turn: ~turn["repeated"])
    speakers = F.array_distinct(
        F.filter(new_turns["speaker"], lambda name: name != SYSTEM)
    )
    examples = _split_conversations(turns, speaker_col, part_chars).withColumn(
        "assistant", F.explode(speakers)
    )
    examples = examples.withColumn("messages", F.transform("turns", _to_message))
    flagged = F.zip_with(
        "messages",
        "turns",
        lambda message, turn: message.withField("repeated", turn["repeated"]),
    )

    def render_message(message: Column) -> Column:
        return F.concat(template.header(message), template.body(message), F.lit("\n"))

    return examples.select(
        "conv_id",
        "part",
        "assistant",
        "messages",
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        _loss_spans(flagged, template).alias("loss_spans"),
    )


def _split_conversations(
    turns: DataFrame, speaker_col: str, part_chars: int
) -> DataFrame:
    """Return ``(conv_id, part, turns)``. Part numbers increase in turn order, with gaps after oversized turns."""
    normalised = turns.select(
        "conv_id",
        "turn",
        F.col(speaker_col).alias("speaker"),
        text_or_empty().alias("text"),
    )
    sort_keys = {
        "unnumbered": F.isnull("turn").cast("int"),
        "turn": F.col("turn"),
        "tie": F.xxhash64("speaker", "text"),
    }
    normalised = normalised.withColumns(sort_keys)
    turn_key = F.struct("conv_id", *sort_keys).alias("place")

    # Assign parts from turn sizes alone, so that the text of typical conversations is shuffled only once.
    is_system = F.col("speaker").eqNullSafe(SYSTEM).alias("is_system")
    sizes = normalised.select(
        "conv_id",
        *sort_keys,
        is_system,
        (F.length("text") + _CHARS_PER_TURN).alias("size"),
    )
    sizes = materialize(sizes.distinct(), "turn-sizes")
    slices = Slices.find(sizes, ["conv_id"], list(sort_keys))
    oversized = with_running_aggregates(
        sizes, slices, sums={"chars": "size"}, totals={"total": "size"}
    ).filter(f"total > {part_chars}")
    turn_parts = materialize(
        oversized.select(
            turn_key, "is_system", F.expr(f"(chars - size) DIV {part_chars} AS part")
        )
    )
    parts_with_context = turn_parts.drop("is_system").unionByName(
        _get_context_turns(turn_parts), allowMissingColumns=True
    )
    candidates, unmatched = split_by_bitmap(
        normalised, turn_parts.select("place.conv_id"), F.col("conv_id")
    )
    repeated = F.coalesce("repeated", F.lit(False)).alias("repeated")
    return (
        candidates.select("*", turn_key)
        .join(parts_with_context, "place", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*sort_keys, "speaker", "text", repeated))
            ).alias("turns")
        )
    )


def _get_context_turns(turn_parts: DataFrame) -> DataFrame:
    """Return ``(place, part, repeated)`` for the turns prepended to each part. The window has one row per part."""
    per_part = turn_parts.groupBy(F.col("place.conv_id").alias("conv_id"), "part").agg(
        F.collect_list(F.when(F.col("is_system"), F.col("place"))).alias(
            "instructions"
        ),
        F.max(F.when(~F.col("is_system"), F.col("place"))).alias("last_said"),
    )
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    context = F.array_append(
        F.flatten(F.collect_set("instructions").over(preceding)),
        F.max("last_said").over(preceding),
    )
    return per_part.withColumn("context", context).selectExpr(
        "explode(array_compact(context)) AS place", "part", "true AS repeated"
    )


def _to_message(turn: Column) -> Column:
    role = F.when(turn["speaker"] == SYSTEM, SYSTEM).when(
        turn["speaker"] == F.col("assistant"), "assistant"
    )
    return F.struct(
        F.coalesce(role, F.lit("user")).alias("role"),
        F.when(role.isNull(), turn["speaker"]).alias("name"),
        turn["text"].alias("content"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(template.header(message))
        end = start + F.length(template.body(message))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        in_loss_mask = (message["role"] == "assistant") & ~message["repeated"]
        return make_state(
            end + 1, F.when(in_loss_mask, extended_spans).otherwise(acc["spans"])
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(messages, make_state(F.lit(0), empty_spans), update_state)[
        "spans"
    ]
