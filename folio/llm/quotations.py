"""Conversations from messages that quote each other.

A message may hold the text it answers, each line led by ``>`` signs, one for each level. The
quoted passages are hashed in normal form and joined to the messages they come from, first by all
levels together, else by the latest level alone, and else by single paragraphs, as many replies quote
only a part. So every message finds the one it answers,
messages are gathered under the first of their conversation, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.session import work_dir

# A line's level is its number of leading quote signs; the line before a quote may name its author.
MARKS = r"^(\s?>)*"
ATTRIBUTION = r"^\s*(On|Am|Le|El) .{0,200}(wrote|schrieb|a écrit|escribió)\s*:\s*$"


def _lines(text: str) -> Column:
    """Each line as (level, body), without the lines that name a quote's author."""
    body = F.transform(
        F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", "")).alias("level"),
            F.regexp_replace(line, MARKS + r"\s?", "").alias("body"),
        ),
    )
    return F.filter(body, lambda line: ~line["body"].rlike(ATTRIBUTION))


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _level(lines: str, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"]), "\n")


def _digest(passages: Column) -> Column:
    """NULL for passages without a word, which identify nothing."""
    return F.when(F.length(F.array_join(passages, "")) > 0, F.sha2(F.array_join(passages, "\n"), 256))


def _paragraphs(level: Column) -> Column:
    """The paragraphs of one level in normal form. Lines of other levels between them end a paragraph."""
    text = F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["body"]).otherwise("")), "\n")
    return F.filter(F.transform(F.split(text, r"\n\s*\n"), _normal), lambda x: F.length(x) > 0)


def parse_quotes(messages: DataFrame, message_id: str, sent: str, text: str) -> DataFrame:
    """(message_id, sent, body, own, whole, quoted, quoted_first, passages): the text without quotes,
    digests of it alone, of it with all its quotes, of all its quotes, and of the first level, and
    every paragraph as (level, digest, words)."""
    depths = F.sequence(F.lit(0), F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)))
    levels = F.transform(depths, lambda n: _normal(_level("lines", n)))
    passages = F.flatten(F.transform(depths, lambda n: F.transform(
        _paragraphs(n), lambda x: F.struct(n.alias("level"), F.sha2(x, 256).alias("digest"), F.size(F.split(x, " ")).alias("words")))))
    return (
        messages.select(F.col(message_id).alias("message_id"), F.col(sent).alias("sent"), _lines(text).alias("lines"))
        .withColumn("levels", levels)
        .select(
            "message_id", "sent", F.regexp_replace(_level("lines", F.lit(0)), r"^\s+|\s+$", "").alias("body"), _digest(F.slice("levels", 1, 1)).alias("own"), _digest(F.col("levels")).alias("whole"),
            F.when(F.size("levels") > 1, _digest(F.slice("levels", F.lit(2), F.size("levels")))).alias("quoted"), _digest(F.slice("levels", 2, 1)).alias("quoted_first"),
            passages.alias("passages"),
        )
    )


def _by_passages(parsed: DataFrame, asked: DataFrame) -> DataFrame:
    """(quoted, sent, source_id): the earlier message that most words of a quote come from, for each
    distinct quote and time in ``asked``. The latest level counts of which at least half the words are
    found, so that a greeting or another stock phrase alone links nothing."""
    origins = (
        parsed.dropna(subset=["message_id"]).select("message_id", "sent", F.explode("passages").alias("p")).filter("p.level = 0")
        .groupBy("p.digest").agg(F.min(F.struct("sent", "message_id")).alias("origin"))
    )
    quotes = (
        asked.groupBy("quoted", "sent").agg(F.min("passages").alias("passages"))
        .select("quoted", "sent", F.explode(F.filter("passages", lambda p: p["level"] > 0)).alias("p")).select("quoted", "sent", "p.*")
    )
    return (
        quotes.join(origins, "digest", "left")
        .withColumn("origin", F.when(F.col("origin.sent") < F.col("sent"), F.col("origin")))
        .groupBy("quoted", "sent", "level", "origin").agg(F.sum("words").alias("words"))
        .groupBy("quoted", "sent", "level")
        .agg(F.sum("words").alias("all"), F.sum(F.when(F.col("origin").isNotNull(), F.col("words"))).alias("found"),
             F.max(F.when(F.col("origin").isNotNull(), F.struct("words", "origin.sent", "origin.message_id"))).alias("most"))
        .filter(2 * F.col("found") >= F.col("all"))
        .groupBy("quoted", "sent").agg(F.min(F.struct("level", "most")).alias("best"))
        .select("quoted", "sent", F.col("best.most.message_id").alias("source_id"))
    )


def link_quotations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """One row per message: message_id, parent_id (the message it answers, or NULL), root_id (the
    first of its conversation), depth (answers between the two), sent and body (the text without
    quotes). Sorted by root_id, depth and sent, the rows are the conversations in order of reply.

    Where several messages have the quoted text, the first one sent is answered, and only a message
    sent before can be. Of a quote that is no whole message, each paragraph is looked for, and the
    message that most of its words come from is answered. A NULL or empty text quotes nothing and can't be quoted; a message without
    an id, or one whose original is missing, begins a conversation of its own. Rows that share an id are one message
    and have the place of the first of them sent."""
    work_dir(messages.sparkSession)
    parsed = parse_quotes(messages, message_id, sent, text).checkpoint()

    def first_with(digest: str, name: str) -> DataFrame:
        return parsed.dropna(subset=["message_id", digest]).groupBy(F.col(digest).alias(name)).agg(F.min(F.struct("sent", "message_id")).alias(f"{name}_of"))

    def earlier(found: str) -> Column:
        return F.when(F.col(f"{found}.sent") < F.col("sent"), F.col(f"{found}.message_id"))

    # Messages without a quote take no part in the joins, where they would all share one key.
    quoting = F.coalesce("quoted", "quoted_first").isNotNull()
    given = ("message_id", "sent", "body", "quoted", "passages")
    whole = (
        parsed.filter(quoting).join(first_with("whole", "quoted"), "quoted", "left").join(first_with("own", "quoted_first"), "quoted_first", "left")
        .select(*given, F.coalesce(earlier("quoted_of"), earlier("quoted_first_of")).alias("parent_id"))
    )
    partly = _by_passages(parsed, whole.filter("parent_id is null and quoted is not null")).checkpoint()
    links = (
        whole.join(partly, ["quoted", "sent"], "left").select("message_id", "sent", "body", F.coalesce("parent_id", "source_id").alias("parent_id"))
        .unionByName(parsed.filter(~quoting).select("message_id", "sent", "body", F.lit(None).cast(parsed.schema["message_id"].dataType).alias("parent_id")))
    )
    # Every round a message looks as far again towards the first as in the round before; those that
    # have reached it rest, so only long conversations take part in later rounds. The first sent row of an id
    # answers a message whose first row is older still, so no chain of answers comes back to where it began.
    answers = F.col("first.parent_id").isNotNull()
    up = (
        links.dropna(subset=["message_id"]).groupBy("message_id").agg(F.min(F.struct("sent", "parent_id")).alias("first"))
        .select("message_id", F.col("first.parent_id").alias("answered"), F.col("first.parent_id").alias("above"), answers.cast("int").alias("depth"), (~answers).alias("done"))
        .checkpoint()
    )
    while not up.filter("not done").isEmpty():
        known = up.select(F.col("message_id").alias("above"), F.col("above").alias("further"), F.col("depth").alias("more"))
        moved = up.filter("not done").join(known, "above", "left").select(
            "message_id", "answered", F.coalesce("further", "above").alias("above"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNull().alias("done"))
        up = up.filter("done").unionByName(moved).checkpoint()
    return links.join(up, "message_id", "left").select(
        "message_id", F.when(F.col("message_id").isNull(), F.col("parent_id")).otherwise(F.col("answered")).alias("parent_id"), F.coalesce("above", "message_id").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "body")
