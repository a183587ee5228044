"""Format conversations for training, proven by reading them back.

Each turn is wrapped in the control strings of its role.  Texts may hold such strings
themselves, so the formatted conversation is parsed again and compared with its source.
From the first turn that does not come back unchanged, texts are escaped: a backslash goes
behind the first character of every control string, and one more into those that already
have some.  The parser takes one backslash back.  Turns before that one were recovered and
are left as they are, so the second pass always ends; it is checked all the same.

The result is a list of segments, each marked as trained on or not.  Only the words of the
assistant are; joined, the segments are the whole formatted conversation.

Defined results: turns are ordered by turn (NULL first), then role and text, and repeated
rows stay; a NULL role or text counts as empty; roles other than the three of ``CONTROL``
keep their names; rows with a NULL ``conv_id`` form one conversation; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings around a turn, by role.
CONTROL = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
#: Control strings around the name of any other role; its text ends as the assistant's does.
NAMED = ("[ROLE]", "[/ROLE]")

TRAINED_ROLE = "assistant"

_MARK = r"\[/?(?:INST|ROLE)\]|</?s>|<</?SYS>>"
#: What follows the first character of a control string, and any backslashes behind that.
_REST = r"(/?(?:INST|ROLE)\]|/?s>|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` restores it."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, "$1$2$3")


def _by_role(role: Column, known, other: Column) -> Column:
    """``known(role name)`` for the roles of ``CONTROL``, else ``other``."""
    chosen = None
    for name in CONTROL:
        chosen = (F if chosen is None else chosen).when(role == name, known(name))
    return chosen.otherwise(other)


def _segments(turn: Column) -> Column:
    """The formatted turn in pieces; a trained text is a piece of its own."""
    piece = lambda text, trained=False: F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def known(name: str) -> Column:
        start, end = map(F.lit, CONTROL[name])
        if name == TRAINED_ROLE:
            return F.array(piece(start), piece(turn.text, True), piece(end))
        return F.array(piece(F.concat(start, turn.text, end)))

    named = F.concat(F.lit(NAMED[0]), turn.role, F.lit(NAMED[1]), turn.text, F.lit(CONTROL[TRAINED_ROLE][1]))
    return _by_role(turn.role, known, F.array(piece(named)))


def joined(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def with_turns(chats: DataFrame, formatted: str, turns: str) -> DataFrame:
    """Add column ``turns``: the roles and texts read from the column ``formatted``.

    The text is cut at its control strings.  One that opens a turn is followed by the turn's
    text, or by its role and then its text.
    """
    marks, parts = f"_{turns}_marks", f"_{turns}_parts"
    part = lambda i: unescape(F.get(F.col(parts), i))

    def turn(i: Column) -> Column:
        mark = F.get(F.col(marks), i)
        role, text = part(i + 1), part(i + 2)
        for name, (start, _) in CONTROL.items():
            role, text = F.when(mark == start, name).otherwise(role), F.when(mark == start, part(i + 1)).otherwise(text)
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    opening = [start for start, _ in CONTROL.values()] + [NAMED[0]]
    places = F.filter(
        F.transform(F.col(marks), lambda mark, i: F.when(mark.isin(opening), i)), lambda i: i.isNotNull()
    )
    return (
        chats.withColumn(marks, F.regexp_extract_all(formatted, F.lit(_MARK), F.lit(0)))
        .withColumn(parts, F.split(formatted, _MARK, -1))
        .withColumn(turns, F.transform(places, turn))
        .drop(marks, parts)
    )


def _first_lost(turns: str, recovered: str) -> Column:
    """Position, from 1, of the first turn that was not recovered; 0 if all were."""
    same = F.zip_with(turns, recovered, lambda a, b: a.eqNullSafe(b))
    return F.array_position(same, F.lit(False))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, segments`` of each conversation in a table of ``conv_id, turn, role, text``."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = (
        conversations.select("conv_id", row.alias("row"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv_id", F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.text.alias("text"))).alias("turns"))
    )
    chats = chats.withColumn("segments", F.flatten(F.transform("turns", _segments)))
    chats = with_turns(chats.withColumn("formatted", joined(F.col("segments"))), "formatted", "recovered")
    chats = chats.withColumn("lost", _first_lost("turns", "recovered"))

    def escaped(turn: Column, i: Column) -> Column:
        safe = F.struct(escape(turn.role).alias("role"), escape(turn.text).alias("text"))
        return F.when(i + 1 >= F.col("lost"), safe).otherwise(turn)

    mended = F.flatten(F.transform(F.transform("turns", escaped), _segments))
    chats = chats.withColumn("segments", F.when(F.col("lost") == 0, F.col("segments")).otherwise(mended))
    chats = chats.withColumn("formatted", F.when(F.col("lost") == 0, F.lit("")).otherwise(joined(F.col("segments"))))
    chats = with_turns(chats, "formatted", "recovered")
    proven = (F.col("lost") == 0) | (_first_lost("turns", "recovered") == 0)
    return chats.select(
        "conv_id",
        F.when(proven, F.col("segments")).otherwise(F.raise_error(F.lit("a formatted conversation cannot be read back"))).alias("segments"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: turns and trained text, counted and hashed from the output alone."""
    chats = with_turns(formatted.withColumn("formatted", joined(F.col("segments"))), "formatted", "turns")
    trained = F.filter("segments", lambda s: s.trained)
    chats = chats.withColumn("trained", F.array_join(F.transform(trained, lambda s: unescape(s.text)), ""))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
