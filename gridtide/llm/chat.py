"""One training example per assistant reply of a conversation, with built-in functions only.

An example holds all turns up to its reply, and only that reply is under the loss mask.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from gridtide.operators.joins import spread
from gridtide.operators.unions import union_all

# A conversation with more examples than this is expanded by several tasks.
EXAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: `opening`, the role, `separator`, the text, `closing`.

    Where a role or text holds one of these markers or a `reserved` string, the `escape` character
    is put after its first character, so that no tokenizer takes it for a control token. An escape
    character that was there already is doubled.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, none of them the escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that a text must not hold."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """The text with every control string broken up."""
        pieces = [
            (re.escape(c[0]), re.escape(c[1:])) for c in (*self.controls, self.escape)
        ]
        # Led by a character class, the search passes quickly over ordinary text.
        firsts = "".join(first for first, _ in pieces)
        rests = "|".join(f"(?<={first})(?={rest})" for first, rest in pieces)
        return regexp_replace(text, f"[{firsts}](?:{rests})", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """The text as it was before `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def turn(self, role: Column, text: Column) -> Column:
        """One formatted turn, from a role and a text that are already escaped."""
        return concat(
            lit(self.opening), role, lit(self.separator), text, lit(self.closing)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of their original `role` and `text`."""

        def read_turn(piece: Column) -> Column:
            inside = substring_index(piece, self.closing, 1)
            role, text = (
                substring_index(inside, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        pieces = split(formatted, re.escape(self.opening))
        return transform(F.filter(pieces, lambda _, index: index > 0), read_turn)


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    conversations: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per turn of `trained_role`, from rows of `conv_id`, `turn`, `role` and `text`.

    An example has its `conv_id`, its number `example` from 0, `n_turns`, the formatted `text`, and
    the loss mask from `loss_start` up to `loss_end`, in code points from 0. All that follows the
    mask is the closing marker. `is_last` marks a conversation's longest example.

    Turns after the last reply train nothing and are left out. With `keep_unanswered` they get one
    more example, whose mask is empty, so that every turn is in the output.

    A null role or text is empty. Turns are ordered by `turn`, nulls last, then by role and text,
    and repeated rows stay repeated. Rows with a null `conv_id` form one conversation. Texts are
    never cut, so a conversation must fit into one value. Other columns are ignored, whatever their
    names. An empty table gives no rows.
    """
    return union_all(
        expand_replies_by_length(conversations, template, trained_role, keep_unanswered)
    )


def expand_replies_by_length(
    conversations: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The rows of `expand_replies`: those of the short conversations, and those of the long ones.

    A short conversation's examples stay in the task that made them, so the first part can be
    grouped by `conv_id` without another shuffle.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn = struct(
        isnull("turn").alias("is_unplaced"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )

    def render(row: Column, index: Column) -> Column:
        body = template.escaped(row["text"])
        is_reply = row["role"] == trained_role
        is_tail = lit(keep_unanswered) & (index == col("n_rows") - 1)
        return struct(
            (index + 1).alias("number"),
            (is_reply | is_tail).alias("ends_example"),
            template.turn(template.escaped(row["role"]), body).alias("text"),
            when(is_reply, length(body)).alias("trained_chars"),
        )

    has_tail = lit(keep_unanswered) & (element_at("turns", -1)["role"] != trained_role)
    whole = (
        conversations.groupBy("conv_id")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count("*").alias("n_rows"),
            count_if(role == trained_role).cast("int").alias("n_replies"),
        )
        .select(
            "conv_id",
            (col("n_replies") + has_tail.cast("int")).alias("n_examples"),
            transform("turns", render).alias("turns"),
        )
    )
    is_long = col("n_examples") > EXAMPLES_PER_SLICE
    short = whole.filter(~is_long).withColumn("skipped", lit(0))
    return _build_examples(short, template), _build_examples(
        _slice_conversations(whole.filter(is_long)), template
    )


def _slice_conversations(whole: DataFrame) -> DataFrame:
    """One row per slice of a conversation's examples, with the turns that it needs.

    These grow with the square of a conversation's turns, so the turns are dealt out first, and
    only then is each copied to the slices from its own onwards.
    """
    before = Window.partitionBy("conv_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = count_if("turn.ends_example").over(before.orderBy("turn.number"))
    own_slice = col("earlier") - col("earlier") % EXAMPLES_PER_SLICE
    slices = sequence(own_slice, col("n_examples") - 1, lit(EXAMPLES_PER_SLICE))
    return (
        whole.select("conv_id", "n_examples", explode_outer("turns").alias("turn"))
        .withColumn("earlier", earlier.cast("int"))
        .filter(col("earlier") < col("n_examples"))
        .transform(spread, "conv_id", "turn.number")
        .withColumn("skipped", explode(slices))
        .transform(spread, "conv_id", "skipped")
        .groupBy("conv_id", "skipped", "n_examples")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _build_examples(slices: DataFrame, template: ChatTemplate) -> DataFrame:
    number = col("skipped") + col("index")
    ends = F.filter("turns", lambda turn: turn["ends_example"])["number"]
    own_ends = F.slice(ends, col("skipped") + 1, EXAMPLES_PER_SLICE)
    trained_chars = coalesce(
        element_at("turns", col("n_turns"))["trained_chars"], lit(0)
    )
    loss_end = length("text") - len(template.closing)
    return (
        slices.select("*", posexplode(own_ends).alias("index", "n_turns"))
        .withColumn("text", array_join(F.slice("turns.text", 1, col("n_turns")), ""))
        .select(
            "conv_id",
            number.alias("example"),
            "n_turns",
            "text",
            (loss_end - trained_chars).alias("loss_start"),
            loss_end.alias("loss_end"),
            (number == col("n_examples") - 1).alias("is_last"),
        )
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Per conversation, digests of what can be read back from its examples' texts and masks.

    `n_turns` and `turns_sha256` (of role, line break, text, line break for each turn) describe the
    longest example. `loss_chars` and `loss_sha256` describe all masked text, unescaped and in
    order. `formatted_chars` and `n_examples` measure the output.
    """

    def as_lines(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    masked = substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    parsed = examples.select(
        "conv_id",
        struct("example", template.unescaped(masked).alias("text")).alias("reply"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
        length("text").alias("chars"),
    )
    turns_sha256 = sha2(array_join(transform("turns", as_lines), ""), 256)
    trained = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(turns_sha256).alias("turns_sha256"),
        length(trained).cast("long").alias("loss_chars"),
        sha2(trained, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
