"""Convert chat logs to training text using only built-in Spark functions.

Services often log a conversation again after every turn, so most logged conversations are
prefixes of longer ones. Each turn gets a rolling hash of the conversation so far: the sum of
92-bit hashes of each turn's position, role and text. A conversation whose final hash matches a
non-final hash of another conversation is a prefix, and an anti-join drops it before rendering.
Text is shuffled once, except for skewed conversations that must be split across tasks.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
number, nulls last, so gaps do not matter; ties are broken by role, then by text digest. Duplicate
rows are dropped. A null role defaults to ``unknown`` and null text to the empty string. Rows with
a null ``conv_id`` form one conversation. Text is never truncated, other columns are ignored, and
empty input produces empty output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dense_rank,
    expr,
    isnull,
    lead,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from editlens.frames import aliased_columns
from editlens.operators.joins import salted_join
from editlens.operators.ordering import (
    SUM,
    find_hot_keys,
    with_running_aggregate,
    with_rank,
)
from editlens.runtime import park

# Longer conversations are split into multiple rows so that none has to fit in a single task.
TURNS_PER_PART = 1_024

# All fields are nullable to match stored keys, so joins need no cast and no extra shuffle.
_CONVERSATION = "struct<conv_id: long>"
_TURN_KEY = "struct<unnumbered: boolean, turn: long, role: string, digest: binary>"


class Template(NamedTuple):
    """Delimiters around a turn's role and content. Trained spans include ``end_of_turn``."""

    before_role: str
    after_role: str
    end_of_turn: str
    after_turn: str


CHATML = Template("<|im_start|>", "\n", "<|im_end|>", "\n")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one.

    The columns are ``conv_id``, ``n_turns`` and ``n_copies``. Identical conversations are
    deduplicated to the lowest id (nulls last) and counted in ``n_copies``.
    """
    regular, skewed = _split_by_size(turns)
    prefixes = _prefixes(regular).drop("text")
    if skewed is not None:
        prefixes = prefixes.unionByName(_distributed_prefixes(skewed))
    return _select_maximal(prefixes).select(
        "conversation.conv_id", "n_turns", "n_copies"
    )


def format_chats(
    turns: DataFrame,
    template: Template = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations, one row per ``part`` of up to ``turns_per_part`` turns.

    Returns ``conv_id``, ``part`` (0-based), ``n_turns``, ``n_copies``, ``text`` and
    ``trained_spans``: the 0-based, half-open code point ranges written by ``trained_role``.
    Spans remain correct even if a turn contains the template's delimiters.
    """
    render_args = template, trained_role, turns_per_part
    regular, skewed = _split_by_size(turns)
    prefixes = _prefixes(regular)
    if skewed is None:
        return _render_turns(
            prefixes.join(_select_maximal(prefixes), "conversation"), *render_args
        )

    skewed_prefixes = _distributed_prefixes(skewed)
    maximal = park(
        _select_maximal(prefixes.drop("text").unionByName(skewed_prefixes)), "maximal"
    )
    keys = ["conversation", "turn_key"]
    skewed_maximal = skewed.dropDuplicates(keys).join(
        salted_join(skewed_prefixes, maximal, "conversation"), keys
    )
    rendered = _render_turns(prefixes.join(maximal, "conversation"), *render_args)
    return rendered.unionByName(_render_turns(skewed_maximal, *render_args))


def _split_by_size(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into regular and skewed conversations; the latter is ``None`` if there are none.

    A conversation is skewed if it exceeds one task's share of all turns. Both DataFrames have
    ``conversation``, ``text``, and a ``turn_key`` that identifies and orders the turns.
    """
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    digest = unhex(substring(sha2(text, 256), 1, 32))
    keyed = turns.select(
        struct("conv_id").cast(_CONVERSATION).alias("conversation"),
        struct(isnull("turn"), "turn", role, digest).cast(_TURN_KEY).alias("turn_key"),
        text.alias("text"),
    )
    if not (hot_keys := find_hot_keys(keyed, ["conversation"])):
        return keyed, None
    is_skewed = xxhash64("conversation").isin(hot_keys)
    return keyed.filter(~is_skewed), keyed.filter(is_skewed)


def _turn_hash() -> Column:
    """Hash a turn's ``position``, role and text to 92 bits, as a decimal so sums don't overflow."""
    digest = "sha2(concat_ws(' ', position, hex(turn_key.digest), turn_key.role), 256)"
    return expr(
        f"""cast(conv(substr({digest}, 1, 15), 16, 10) AS decimal(19)) * 4294967296
            + cast(conv(substr({digest}, 16, 8), 16, 10) AS decimal(10))"""
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add ``position``, the rolling ``prefix_hash`` and ``is_last``."""
    window = Window.partitionBy("conversation").orderBy("turn_key")
    position = dense_rank().over(window)
    next_key = lead("turn_key").over(window)
    return (
        turns.withColumns({"position": position.cast("long"), "following": next_key})
        .filter("NOT following <=> turn_key")
        .withColumn("prefix_hash", F.sum(_turn_hash()).over(window))
        .withColumn("is_last", isnull("following"))
        .drop("following")
    )


def _distributed_prefixes(turns: DataFrame) -> DataFrame:
    """Compute ``_prefixes``, without the text, for conversations too large for a window."""
    window_args = {"keys": ["conversation"], "order": ["turn_key"]}
    ranked = with_rank(park(turns.drop("text").distinct(), "turns"), **window_args)
    hashed = ranked.withColumnRenamed("rank", "position").withColumn(
        "own", _turn_hash()
    )
    return with_running_aggregate(hashed, "before", SUM, "own", **window_args).select(
        "conversation",
        "turn_key",
        "position",
        *aliased_columns(prefix_hash="before + own", is_last="position = group_size"),
    )


def _select_maximal(prefixes: DataFrame) -> DataFrame:
    prefix_keys = ["prefix_hash", "position"]
    grouped_last_turns = prefixes.filter("is_last").groupBy(*prefix_keys)
    proper_prefixes = prefixes.filter("NOT is_last").select(*prefix_keys).distinct()
    min_conversation = struct(F.min("conversation.conv_id")).cast(_CONVERSATION)
    return (
        grouped_last_turns.agg(
            *aliased_columns(conversation=min_conversation, n_copies="count(*)")
        )
        .join(proper_prefixes, prefix_keys, "anti")
        .select("conversation", col("position").alias("n_turns"), "n_copies")
    )


def _render_turns(
    turns: DataFrame, template: Template, trained_role: str, turns_per_part: int
) -> DataFrame:
    role = col("turn_key.role")
    header = concat(lit(template.before_role), role, lit(template.after_role))
    rendered_turns = turns.select(
        "conversation",
        "position",
        "n_turns",
        "n_copies",
        *aliased_columns(
            part=f"(position - 1) div {turns_per_part}",
            piece=concat(
                header, "text", lit(template.end_of_turn + template.after_turn)
            ),
            trained=when(
                role == trained_role, length("text") + len(template.end_of_turn)
            ),
        ),
    )
    window = Window.partitionBy("conversation", "part").orderBy("position")
    stop = F.sum(length("piece")).over(window) - len(template.after_turn)
    span = "if(trained IS NULL, NULL, struct(stop - trained AS start, stop))"
    return (
        rendered_turns.withColumn("stop", stop)
        .groupBy("conversation", "part", "n_turns", "n_copies")
        .agg(
            *aliased_columns(
                text="array_join(sort_array(collect_list(struct(position, piece))).piece, '')",
                trained_spans=f"sort_array(collect_list({span}))",
            )
        )
        .selectExpr("conversation.conv_id", "* EXCEPT (conversation)")
    )
