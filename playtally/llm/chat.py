"""Formatting of conversations as training sequences, with a loss mask aligned by byte offsets."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.llm.batches import map_values
from playtally.llm.vocabulary import END_OF_TEXT, Vocabulary
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import sum_preceding, with_running_aggregates
from playtally.sources.scratch import materialize

_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as ``role_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every control string. This prevents marker injection and is fully reversible.
    """

    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    """Control strings from other templates, which must also be escaped before reaching a model."""

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The turn delimiters, each encoded as a single special token."""
        return self.role_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape control strings in ``text``. Most values have none, so a pre-check skips the regex."""
        first_chars = sorted({"\\", *(control[0] for control in self._controls())})
        control_pattern = "|".join(rf"\Q{control}\E" for control in self._controls())
        escaped = regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")
        return when(reduce(or_, map(text.contains, first_chars)), escaped).otherwise(
            text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.role_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start, 1))) for turn in turns
        ]

    def _controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved, END_OF_TEXT


class ChatFormatter:
    """Renders conversations with a chat template and tokenizes them.

    Uses the :class:`Vocabulary` from ``ranks_file``, extended with the template's markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | None = None,
        template: ChatTemplate | None = None,
    ) -> None:
        self.template = template or ChatTemplate()
        self.vocabulary = Vocabulary(spark, ranks_file, self.template.markers)

    def format(
        self,
        turns: DataFrame,
        loss_roles: Sequence[str] = ("assistant",),
        train_on_turn_end: bool = False,
        part_chars: int = 1 << 20,
    ) -> DataFrame:
        """Render and tokenize ``turns(conv_id, turn, role, text)`` into one row per conversation.

        Each conversation is tokenized once. The loss mask is built by binary-searching the token
        offsets for the sorted text spans of ``loss_roles``. Returns ``conv_id``, ``part``,
        ``formatted``, ``token_ids`` and ``loss_mask``. To bound task memory, a conversation longer
        than ``part_chars`` is split into multiple rows with increasing ``part``, which is otherwise
        null. Splits fall on turn boundaries, which are also token boundaries, so concatenating the
        parts gives the encoding of the full conversation.

        Null roles and texts are treated as empty, and a long text is never split. Null turn numbers
        sort last, ties are broken by role and text, and duplicate rows are kept as repeated turns.
        Rows with a null ID form one conversation. Other columns are ignored, and empty input
        produces empty output.
        """
        vocabulary = self.vocabulary
        excluded_suffix_bytes = (
            0 if train_on_turn_end else len(self.template.turn_end.encode())
        )

        def encode(
            formatted: str, sizes: np.ndarray, is_loss_turn: np.ndarray
        ) -> tuple:
            token_ids, offsets = vocabulary.encode_with_offsets(formatted)
            starts, ends = sizes.cumsum().reshape(-1, 2)[is_loss_turn].T
            return (
                formatted,
                token_ids,
                _build_span_mask(offsets, starts, ends - excluded_suffix_bytes),
            )

        return map_values(
            self._render(turns, loss_roles, part_chars),
            ["formatted", "sizes", "learned"],
            encode,
            "formatted string, token_ids array<int>, loss_mask array<boolean>",
            as_numpy=True,
        )

    def read_back(self, sequences: DataFrame) -> DataFrame:
        """Decode the output of :meth:`format` so it can be audited before training.

        ``turns`` is parsed from the formatted text, and ``loss_text`` is decoded from the tokens
        selected by the loss mask. Both are unescaped.
        """
        template = self.template
        vocabulary = self.vocabulary

        def decode(
            formatted: str, token_ids: np.ndarray, loss_mask: np.ndarray
        ) -> tuple:
            loss_token_ids = token_ids[loss_mask]
            loss_text = template.unescape(vocabulary.decode(loss_token_ids))
            lengths = len(formatted), len(token_ids), len(loss_token_ids)
            return template.parse(formatted), loss_text, *lengths

        return map_values(
            sequences,
            ["formatted", "token_ids", "loss_mask"],
            decode,
            """turns array<struct<role string, text string>>, loss_text string,
            formatted_chars long, n_tokens long, loss_tokens long""",
            as_numpy=True,
        )

    def _render(
        self, turns: DataFrame, loss_roles: Sequence[str], part_chars: int
    ) -> DataFrame:
        """Render each conversation as ``formatted``, flagging ``loss_roles`` turns in ``learned``.

        ``sizes`` holds two byte counts per turn: the header, and the text plus the end marker.
        """
        role_start, text_start, turn_end = map(lit, self.template.markers)
        cleaned_cols = [
            coalesce(make_valid_utf8(c), lit("")).alias(c) for c in ("role", "text")
        ]
        turn_size = (
            length("role") + length("text") + len("".join(self.template.markers))
        )
        indexed_turns = _with_part_index(
            turns.select("conv_id", "turn", *cleaned_cols), turn_size, part_chars
        )

        def render_turn(turn: Column) -> Column:
            return array(
                concat(role_start, self.template.escape(turn.role), text_start),
                concat(self.template.escape(turn.text), turn_end),
            )

        sorted_turns = sort_array(
            collect_list(struct(isnull("turn"), "turn", "role", "text"))
        )
        return (
            indexed_turns.groupBy("conv_id", "part")
            .agg(sorted_turns.alias("turns"))
            .withColumn("pieces", flatten(transform("turns", render_turn)))
            .select(
                "conv_id",
                "part",
                array_join("pieces", "").alias("formatted"),
                transform("pieces", lambda piece: octet_length(piece)).alias("sizes"),
                transform("turns", lambda turn: turn.role.isin(*loss_roles)).alias(
                    "learned"
                ),
            )
        )


def _with_part_index(turns: DataFrame, turn_size: Column, part_size: int) -> DataFrame:
    """Add the ``part`` index. Only turns of oversized conversations are shuffled to compute it."""
    conversation_sizes = turns.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized = materialize(conversation_sizes.filter(col("size") > part_size))
    oversized_df, regular_df = (
        skew_safe_join(turns, oversized, "conv_id", how, match_nulls=True)
        for how in ("left_semi", "left_anti")
    )
    block = coalesce(floor(col("turn") / _TURNS_PER_BLOCK), lit(2**63 - 1))
    order_by = ["turn", "role", "text"]
    oversized_df = with_running_aggregates(
        materialize(oversized_df),
        ["conv_id"],
        order_by,
        block,
        part=sum_preceding(turn_size),
    )
    split_df = oversized_df.withColumn("part", floor(col("part") / part_size))
    return split_df.unionByName(regular_df, allowMissingColumns=True)


def _build_span_mask(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens, delimited by ``offsets``, that overlap any of the byte spans."""
    start_counts = np.bincount(
        np.searchsorted(offsets[1:], starts, "right"), minlength=len(offsets)
    )
    end_counts = np.bincount(
        np.searchsorted(offsets[:-1], ends, "left"), minlength=len(offsets)
    )
    return (start_counts - end_counts)[:-1].cumsum() > 0
