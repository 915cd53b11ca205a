r"""Conversations as training text that parses back to exactly the same turns.

The grammar, one turn after another::

    ### assistant
    the text, over any number of lines
    </turn>

A line of text that would read as a control line (``### `` or ``</turn>`` at
its start, after any number of backslashes) gets one more backslash, and the
parser takes one away. A control line without one can't belong to a text, so the
parser gives such a turn no text. Each conversation is rendered as it is and
parsed; only if the turns differ from the source are its texts escaped and
rendered again.

Null roles and texts count as empty. Turns are ordered by number, then role and
text, so repeated or tied turns have one order; a null number comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import let

OPEN, CLOSE = "### ", "\n</turn>\n"
LEARNED = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?dm)^(\\*)(### |</turn>)", r"$1\\$2")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?dm)^\\(\\*)(### |</turn>)", r"$1$2")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _segments(turns: Column, escaped: bool) -> Column:
    """The rendered text in pieces, each marked as learned from or not."""
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    body = lambda t: _escape(t["text"]) if escaped else t["text"]
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(OPEN), _one_line(t["role"]), F.lit("\n")), F.lit(False)), piece(body(t), t["role"] == LEARNED), piece(F.lit(CLOSE), F.lit(False)))))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation; NULL for a text with control lines of its own."""
    chunks = F.split(formatted, CLOSE)
    said = lambda body: F.when(~body.rlike(r"(?dm)^(### |</turn>)"), _unescape(body))
    turn = lambda chunk: let(F.substring_index(chunk, "\n", 1), lambda head: F.struct(
        _role(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"), let(F.substr(chunk, F.length(head) + 2), said).alias("text")))
    return let(chunks, lambda c: F.transform(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), turn))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text, and the ``segments`` it joins with their loss mark."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def rendered(source: Column) -> Column:
        return let(_segments(source, escaped=False), lambda s: F.when(parse_turns(joined(s)) == source, s).otherwise(_segments(source, escaped=True)))

    return plain.select("conv_id", let(F.col("turns"), rendered).alias("segments")).select("conv_id", joined(F.col("segments")).alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the rendered text gets back: turns, learned text and sizes, as digests."""
    said = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: _unescape(s["text"])), "")
    return formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), let(parse_turns(F.col("formatted")), lambda t: F.struct(
        F.size(t).cast("long").alias("n_turns"), F.sha2(said(t), 256).alias("turns_sha256"))).alias("t"), let(learned, lambda x: F.struct(
            F.length(x).cast("long").alias("loss_chars"), F.sha2(x, 256).alias("loss_sha256"))).alias("x"),
    ).select("conv_id", "t.n_turns", "t.turns_sha256", "x.loss_chars", "x.loss_sha256", "formatted_chars")
