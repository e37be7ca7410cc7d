"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

Many services log a snapshot of the whole conversation after every reply. A rolling hash over the
turns gives a hash for every prefix, and a conversation is such a snapshot if its full hash matches
a proper prefix of another. Only hashes are compared; the text is shuffled afterwards, to filter and
group the turns to render.

Edge cases: turns are ordered by `turn` (nulls last), then by role and text hash. Only the relative
order matters, not the turn numbers. Duplicate rows count once, null text is treated as empty, and a
null role becomes `unknown`. Rows with a null `conv_id` are dropped. Identical conversations are
deduplicated, keeping the smallest `conv_id`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.prefix_sums import assign_ordered_blocks, with_exclusive_prefix_sum
from roadbeat.sources.scratch import ScratchTable, materialize

TURNS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `before_role`, role, `after_role`, text, `after_text`. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    Returns `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, `text` and `spans`. The
    spans (`start`, `end`; code points, end exclusive) cover the messages from `trained_roles`,
    including their `after_text`. Each conversation produces one row with `part` 0, plus additional
    rows if it has more than `turns_per_part` turns.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    sort_key = "struct(turn IS NULL AS is_unnumbered, turn, role, unhex(md5(text)) AS digest) AS slot"
    turns = turns.selectExpr("conv_id", sort_key, "text")
    retained_keys = drop_prefix_conversations(
        turns.select("conv_id", "slot"), turns_per_part
    )
    parts = (
        turns.join(retained_keys, ["conv_id", "slot"])
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(position, slot.role, text))) AS turns"
            )
        )
    )
    return _render_turns(parts, template)


def drop_prefix_conversations(
    turn_keys: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Drop duplicate and prefix conversations and return the remaining turns.

    `turn_keys` has `conv_id` and `slot`, a sort key struct that includes `role` and `digest`. The
    result adds `position`, `part` and the conversation's `n_turns` and `n_copies`. The join key
    includes `part` to spread long conversations across tasks and avoid skew.
    """
    hashed = _with_prefix_hashes(turn_keys)
    turns = hashed.selectExpr(
        *turn_keys.columns, "position", f"position DIV {turns_per_part} AS part"
    )
    parts = F.expr(f"explode(sequence(0L, (n_turns - 1) DIV {turns_per_part}))")
    return turns.join(
        _find_maximal_conversations(hashed).withColumn("part", parts),
        ["conv_id", "part"],
    )


def _with_prefix_hashes(turn_keys: DataFrame) -> DataFrame:
    """Add each turn's `position`, hash `term`, and `prefix` (the hash of all preceding turns).

    The hash is the sum of 80-bit terms derived from position, role and text. Unlike a hash chain,
    a prefix sum can be computed over a conversation that is spread across many tasks.
    """
    distinct_table = ScratchTable(turn_keys.distinct())
    blocks = assign_ordered_blocks(distinct_table.rows, "conv_id", ["slot"])
    distinct_table.drop()
    hash_cols = "position, slot.role, slot.digest"
    term = f"CAST(xxhash64({hash_cols}) AS DECIMAL(19)) * 65536 + pmod(hash({hash_cols}), 65536)"
    numbered = with_exclusive_prefix_sum(
        blocks, "conv_id", ["slot"], F.lit(1), "position"
    )
    terms_table = ScratchTable(numbered.withColumn("term", F.expr(term)))
    prefix_hashes = materialize(
        with_exclusive_prefix_sum(
            terms_table.rows, "conv_id", ["slot"], F.col("term"), "prefix"
        )
    )
    terms_table.drop()
    return prefix_hashes


def _find_maximal_conversations(hashed: DataFrame) -> DataFrame:
    proper_prefixes = hashed.selectExpr(
        "position AS n_turns", "prefix AS hash"
    ).distinct()
    return (
        hashed.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.sum("term").alias("hash"))
        .groupBy("n_turns", "hash")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, ["n_turns", "hash"], "left_anti")
    )


def _render_turns(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(list(template.trained_roles)), appended)
        return F.struct(
            end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(render_header(turn), render_body(turn))
        ),
        "",
    )
    spans = F.aggregate("turns", initial_acc, accumulate_spans)["spans"]
    return parts.withColumns({"text": text, "spans": spans}).drop("turns")
