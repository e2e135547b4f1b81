"""Format conversations into training windows with a token budget, using only Spark SQL.

The window format is ``<s>[SYS]rules[/SYS][INST]question[/INST][REPLY]answer</s>``. Any other role is written as
``[ROLE]name[/ROLE]text</s>``. Markers inside a text are escaped by inserting a backslash after their first character,
even if they are already escaped; the text is otherwise unchanged.

Texts are shuffled once, by blocks of turns. Only conversations that span several blocks are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.expressions import let, struct

# Lookahead for everything after the first character of a marker, escaped or not.
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?s>|/?(?:SYS|INST|REPLY|ROLE)\]))"
_REPLY, _END = "[REPLY]", "</s>"
_MARKERS_PER_TURN = 2

# Prefix sums are computed in blocks of this many turn numbers, so no task has to process a whole conversation.
_TURNS_PER_BLOCK = 1024

# A turn's contribution to each prefix sum.
_SIZE_EXPRS = {"turns": "1", "tokens": "tokens", "chars": "length(piece)"}
_SYSTEM_TURN_SQL = struct(
    piece="if(role = 'system', piece, '')", tokens="if(role = 'system', tokens, 0)"
)
_BLOCK_WINDOW_SPEC = "PARTITION BY block ORDER BY order, piece, tokens"


def _escape_markers(text: str) -> str:
    return rf"regexp_replace({text}, r'[<\[]{_MARKER_LOOKAHEAD}', r'$0\\')"


def _unescape_markers(text: str) -> str:
    return rf"regexp_replace({text}, r'([<\[])\\{_MARKER_LOOKAHEAD}', '$1')"


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    token_count: Column | None = None,
    learn_end: bool = True,
) -> DataFrame:
    """Split each conversation at turn boundaries into windows of at most ``budget`` tokens.

    Every turn is new in exactly one window. A leading system turn is prepended to every window. Before its new turns,
    a window repeats as many complete earlier turns as fit in ``history`` tokens and in the budget. The loss mask covers
    only new assistant turns. An oversized turn is not truncated, but gets its own window flagged ``over_budget``.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are ordered by
    ``turn``, nulls last, then by role and text; duplicate rows are kept as separate turns. Other columns are ignored.

    Args:
        turns: Rows of ``conv_id``, ``turn``, ``role`` and ``text``.
        budget: Maximum tokens per window. Each turn's markers count as two tokens, and the start marker as one.
        history: Maximum tokens of repeated context, capped at half the capacity left after the system turn.
        token_count: The number of tokens in a row's text. By default, its words and punctuation marks are counted.
        learn_end: Whether the loss mask also covers the end marker of a reply.

    Returns:
        ``conv_id``, ``total_turns`` (of the conversation), ``first_turn`` (the number of turns before the new ones),
        ``n_repeated`` (the number of context turns in the window), ``n_tokens``, ``over_budget``, ``text``, and
        ``loss_spans`` (code points, end exclusive).
    """
    if budget < 1 or history < 0:
        raise ValueError("budget must be positive, and history not negative")
    token_count = (
        F.expr(r"regexp_count(text, r'[\p{L}\p{N}]+|\S')")
        if token_count is None
        else token_count
    )
    single_block, multi_block = _split_by_length(_render_turns(turns, token_count))
    cells = _group_turns_into_cells(
        _with_single_block_offsets(single_block), "block", budget, history
    ).unionByName(
        _group_turns_into_cells(
            _with_block_offsets(multi_block), "block.conv_id", budget, history
        )
    )
    # Only the last turn of a cell can overflow the window capacity (`room`). If it does, it gets its own span.
    windows = let(
        f"transform(filter(spans, span -> size(span) > 0), span -> {_window_sql(budget, learn_end)})",
        own=f"filter(turns, turn -> {_cell_index_sql('turn.start')} = cell)",
        opening="greatest(get(own, 0).start, 0)",
        closing="try_element_at(own, -1)",
        spans="""if(closing.stop - opening > room AND closing.start > opening,
                    array(slice(own, 1, size(own) - 1), array(closing)), array(own))""",
    )
    return cells.selectExpr("conv_id", "total_turns", f"inline({windows})")


def _render_turns(turns: DataFrame, token_count: Column) -> DataFrame:
    text = _escape_markers("coalesce(text, '')")
    rendered_turn = f"""CASE role
        WHEN 'system' THEN concat('[SYS]', {text}, '[/SYS]')
        WHEN 'user' THEN concat('[INST]', {text}, '[/INST]')
        WHEN 'assistant' THEN concat('{_REPLY}', {text}, '{_END}')
        ELSE concat('[ROLE]', {_escape_markers("coalesce(role, '')")}, '[/ROLE]', {text}, '{_END}') END"""
    return turns.select(
        F.expr(f"struct(conv_id, turn DIV {_TURNS_PER_BLOCK} AS number) AS block"),
        F.expr("struct(turn IS NULL AS lacks_turn, turn, role) AS order"),
        "role",
        F.expr(rendered_turn).alias("piece"),
        (F.greatest(token_count.cast("long"), F.lit(0)) + _MARKERS_PER_TURN).alias(
            "tokens"
        ),
    )


def _split_by_length(rendered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the turns into single-block and multi-block conversations. Both outputs reuse the same shuffle."""
    blocks = rendered.select("block").distinct()
    block_counts = blocks.selectExpr(
        "block", "count(*) OVER (PARTITION BY block.conv_id) AS blocks"
    )
    multi_block_keys = (
        block_counts.filter("blocks > 1").select("block").hint("shuffle_hash")
    )
    return rendered.join(multi_block_keys, "block", "left_anti"), rendered.join(
        multi_block_keys, "block", "left_semi"
    )


def _exclusive_prefix_sum(expr: str, window_spec: str) -> str:
    return f"sum({expr}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - {expr}"


def _with_single_block_offsets(rendered: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_with_block_offsets`, for single-block conversations."""
    return rendered.selectExpr(
        "*",
        f"first({_SYSTEM_TURN_SQL}) OVER ({_BLOCK_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS system",
        f"count(*) OVER ({_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total_turns",
        *(f"0L AS {name}_before_block" for name in _SIZE_EXPRS),
    )


def _with_block_offsets(rendered: DataFrame) -> DataFrame:
    """Add each block's turn, token and character offsets, and its conversation's system turn and turn count."""
    totals = rendered.groupBy("block").agg(
        F.expr(f"min(struct(order, {_SYSTEM_TURN_SQL} AS system)).system AS system"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _SIZE_EXPRS.items()),
    )
    window_spec = "PARTITION BY block.conv_id ORDER BY block.number NULLS LAST"
    block_offsets = totals.selectExpr(
        "block",
        f"first(system) OVER ({window_spec}) AS system",
        "sum(turns) OVER (PARTITION BY block.conv_id) AS total_turns",
        *(
            f"{_exclusive_prefix_sum(name, window_spec)} AS {name}_before_block"
            for name in _SIZE_EXPRS
        ),
    )
    return rendered.join(block_offsets.hint("merge"), "block")


def _cell_index_sql(start: str) -> str:
    """Build SQL that maps a token offset to a cell. Cell 0 covers ``room`` tokens, and each later cell one stride."""
    return f"greatest(({start} - recall) DIV (room - recall), 0)"


def _group_turns_into_cells(
    rendered: DataFrame, group_key: str, budget: int, history: int
) -> DataFrame:
    """Assign turns to cells by token offset, and collect each cell's turns along with its candidate context turns."""
    prefix_sums = (
        f"{name}_before_block + {_exclusive_prefix_sum(expr, _BLOCK_WINDOW_SPEC)} AS {name}_before"
        for name, expr in _SIZE_EXPRS.items()
    )
    turn = struct(
        position="turns_before",
        start="tokens_before - system.tokens",
        stop="tokens_before - system.tokens + tokens",
        first_char="chars_before",
        is_target="role = 'assistant'",
        piece="piece",
    )
    with_offsets = rendered.selectExpr("*", *prefix_sums).selectExpr(
        f"{group_key} AS conversation",
        *("block.conv_id", "total_turns", "system"),
        f"greatest({budget} - 1 - system.tokens, 1) AS room",
        f"{turn} AS turn",
    )
    return (
        with_offsets.withColumn("recall", F.expr(f"least({history}, room DIV 2)"))
        .withColumn(
            "cell",
            F.expr(
                f"explode(sequence({_cell_index_sql('turn.start')}, {_cell_index_sql('turn.start + recall')}))"
            ),
        )
        .groupBy("conversation", "conv_id", "total_turns", "cell", "room", "recall")
        .agg(
            F.first("system").alias("system"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
        )
        .drop("conversation")
    )


def _window_sql(budget: int, learn_end: bool) -> str:
    """Build SQL for the window whose new turns are ``span``."""
    offset = "head_chars + turn.first_char - shown[0].first_char"
    excluded_chars = 0 if learn_end else len(_END)
    loss_span = struct(
        start=f"{offset} + {len(_REPLY)}",
        end=f"{offset} + length(turn.piece) - {excluded_chars}",
    )
    return let(
        struct(
            first_turn="span[0].position",
            n_repeated="size(shown) - size(span) + int(retained <> '')",
            n_tokens="n_tokens",
            over_budget=f"n_tokens > {budget}",
            text="concat('<s>', retained, array_join(shown.piece, ''))",
            loss_spans=f"transform(filter(span, turn -> turn.is_target), turn -> {loss_span})",
        ),
        reach="greatest(span[0].start - recall, element_at(span, -1).stop - room, 0)",
        shown="concat(filter(turns, turn -> turn.start >= reach AND turn.start < span[0].start), span)",
        retained="if(span[0].position > 0, system.piece, '')",
        head_chars="length('<s>') + length(retained)",
        n_tokens="1 + system.tokens + element_at(span, -1).stop - greatest(shown[0].start, 0)",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: add their new ``turns`` as role and text, and the ``targets`` under the loss mask."""
    role = rf"""CASE substring_index(piece, ']', 1)
        WHEN '[SYS' THEN 'system' WHEN '[INST' THEN 'user' WHEN '[REPLY' THEN 'assistant'
        ELSE {_unescape_markers("substring(substring_index(piece, '[/ROLE]', 1), length('[ROLE]') + 1)")} END"""
    text = _unescape_markers(
        r"regexp_replace(piece, r'(?s)^\[(?:SYS|INST|REPLY|ROLE\].*?\[/ROLE)\]', '')"
    )
    turns = let(
        f"transform(new_pieces, piece -> {struct(role=role, text=text)})",
        pieces=r"split(substring(text, length('<s>') + 1), r'\[/SYS\]|\[/INST\]|</s>')",
        new_pieces="slice(pieces, n_repeated + 1, size(pieces) - n_repeated - 1)",
    )
    target = _unescape_markers(
        "substring(text, span.start + 1, span.`end` - span.start)"
    )
    return windows.withColumns(
        {
            "turns": F.expr(turns),
            "targets": F.expr(f"transform(loss_spans, span -> {target})"),
        }
    )
