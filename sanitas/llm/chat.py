"""Chat formatting with Spark expressions only.

A conversation becomes one string. Turns in a row by the same role share one header:

    <|start|>user<|text|>first text<|next|>second text<|end|>

Control strings inside roles and texts, of this template and of other common ones, get a backslash after
their first character, so none is left in them, and reading back takes one off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL_REST = r"(\||/?s>|/?SYS>>|/?INST\])"


def escape(text: str) -> str:
    """SQL that takes the control strings out of `text`; `unescape` gives the same text back."""
    return rf"regexp_replace({text}, r'([<\[])(\\*){CONTROL_REST}', r'$1\\$2$3')"


def unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'([<\[])\\(\\*){CONTROL_REST}', r'$1$2$3')"


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """`conv_id, segments, formatted`: one row per conversation of `turns` (`conv_id, turn, role, text`).

    `segments` lists the pieces of `formatted` as `(piece, loss)`; `loss` marks the texts to train on, those
    of `trained_role`, without their markup. Turns are ordered by number (null first), then role and text. Null
    roles and texts count as empty; turns without a conversation id form one conversation. A conversation
    is one string of the result, so it has to fit into a task. Other columns are not read.
    """
    plain = turns.selectExpr("conv_id", "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS t")
    sorted_turns = plain.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    runs = sorted_turns.selectExpr(
        "conv_id", "turns", "filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role <> turns[i - 1].role) AS heads",
    ).selectExpr(
        "conv_id",
        """transform(heads, (head, i) -> struct(turns[head].role AS role, transform(
             slice(turns, head + 1, coalesce(get(heads, i + 1), size(turns)) - head), t -> t.text) AS texts)) AS runs""",
    )
    piece = "struct({} AS piece, {} AS loss)"
    trained = f"run.role = '{trained_role}'"
    return runs.selectExpr("conv_id", f"""flatten(transform(runs, run -> concat(
        array({piece.format(f"concat('{START}', {escape('run.role')}, '{TEXT}')", "false")}),
        flatten(transform(run.texts, (text, i) -> concat(
          if(i = 0, array(), array({piece.format(f"'{NEXT}'", "false")})),
          array({piece.format(escape("text"), trained)})))),
        array({piece.format(f"'{END}'", "false")})))) AS segments""").selectExpr(
        "conv_id", "segments", "array_join(segments.piece, '') AS formatted"
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """`conv_id, turns, loss_text, formatted_chars`: the turns `(role, text)` and the text to train on, read
    back from the output of `format_chats`."""
    inner = f"substring(formatted, {len(START) + 1}, length(formatted) - {len(START) + len(END)})"
    return formatted.selectExpr(
        "conv_id",
        rf"""flatten(transform(split({inner}, r'<\|end\|><\|start\|>', -1), run -> transform(
          split(substring_index(run, '{TEXT}', -1), r'<\|next\|>', -1),
          text -> struct({unescape(f"substring_index(run, '{TEXT}', 1)")} AS role, {unescape("text")} AS text)))) AS turns""",
        f"array_join(transform(filter(segments, s -> s.loss), s -> {unescape('s.piece')}), '') AS loss_text",
        "CAST(length(formatted) AS long) AS formatted_chars",
    )


def chat_digest(turns: DataFrame) -> DataFrame:
    """Counts and digests of what each formatted conversation gives when read back, to compare corpora."""
    return read_chats(format_chats(turns)).selectExpr(
        "conv_id", "CAST(size(turns) AS long) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "CAST(length(loss_text) AS long) AS loss_chars", "sha2(loss_text, 256) AS loss_sha256", "formatted_chars",
    )
