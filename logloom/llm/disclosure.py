"""Removing personal data, and the words that would still give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
These values are the protected entities.  A word beside one can disclose it just
as well: if most documents with the word hold the entity, the word says which
entity was removed.  The corpus shows how strongly.  With n(w) documents that
have word w, n(w, e) of them with entity e, what stays uncertain about e once w
is known is -log2(n(w, e) / n(w)) bits.  Words that leave no more than a
threshold are removed from the documents that hold the entity.  If several
documents hold it, all their words are judged.  If one does, its words near the
entity are: any rare word would point at a single document.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import packed, saved

# Kinds in the order that breaks ties, with patterns that search each text in linear time:
# where a match could begin inside a run of its own characters, it may only begin at the run's start
# or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)
RESULT = ("spans", "clean_text")

LETTERS = r"[\p{L}\p{N}]"
NEAR_CHARS = 80  # how far from an entity that one document holds its neighbouring words are looked for
PIECE_CHARS = 256
MOST_BITS = 1.0  # a word that leaves less uncertainty than this discloses the entity


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _once(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)``, with the value worked out once: inside a function of an array, an expression is evaluated for every element."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def _running(lengths: Column) -> Column:
    """The sum of all earlier numbers for each number of an array."""
    return F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("sums")),
        lambda done, n: F.struct((done.sum + n).alias("sum"), F.concat(done.sums, F.array(done.sum)).alias("sums")),
        lambda done: done.sums,
    )


def _starts(lengths: Column) -> Column:
    """:func:`_running` in blocks, so that the time for very long arrays stays near their length."""
    block = 256
    numbers = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    sums = lambda blocks: _running(F.transform(blocks, lambda x: F.aggregate(x, F.lit(0), lambda total, n: total + n)))
    return _once(
        F.transform(numbers, lambda b: F.slice(lengths, b * block + 1, F.lit(block))),
        lambda blocks: F.flatten(F.zip_with(blocks, sums(blocks), lambda x, base: F.transform(_running(x), lambda n: n + base))),
    )


def matches(text: Column, pattern: Column) -> Column:
    """``start``, ``end`` (in characters) and ``value`` of every match of a pattern that never matches nothing."""

    def spans(found: Column) -> Column:
        # The pieces between the matches give their positions.
        gaps = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: gap + F.length(value))
        return _once(
            steps,
            lambda ends: F.zip_with(
                F.arrays_zip(_starts(ends).alias("before"), ends.alias("step")),
                found,
                lambda at, value: F.struct(
                    (at["before"] + at["step"] - F.length(value)).alias("start"),
                    (at["before"] + at["step"]).alias("end"),
                    value.alias("value"),
                ),
            ),
        )

    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(nothing))


def _labelled(spans: Column, kind: str) -> Column:
    """Spans that sort by start, then by kind."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s.start.alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            s.end.alias("end"),
            F.lit(kind).alias("kind"),
            s.value.alias("value"),
        ),
    )


def entities(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card and phone numbers of a text, in order."""

    def of(kind: str) -> Column:
        return _labelled(F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _is_valid(kind, s.value)), kind)

    return F.sort_array(F.concat(*map(of, PATTERNS)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LETTERS + "+"), F.lit(0)))


def _pieces(text: Column) -> Column:
    """The text in pieces of PIECE_CHARS characters, so that a place in a long text is found at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def _part(pieces: Column, start: Column, length: Column) -> Column:
    """The characters of a text from ``start`` on, up to PIECE_CHARS of them."""
    first = F.floor(start / PIECE_CHARS).cast("int")
    there = F.concat(*(F.coalesce(F.get(pieces, first + i), F.lit("")) for i in (0, 1)))
    return F.substring(there, start - first * PIECE_CHARS + 1, length)


def _near(pieces: Column, start: Column, end: Column) -> Column:
    """Whole words within NEAR_CHARS characters of a span."""
    left = _part(pieces, F.greatest(F.lit(0), start - NEAR_CHARS - 1), F.least(start, F.lit(NEAR_CHARS + 1)))
    right = _part(pieces, end, F.lit(NEAR_CHARS + 1))
    left = F.when(start > NEAR_CHARS, F.regexp_replace(left, f"^{LETTERS}+", "")).otherwise(left)
    right = F.when(F.length(right) > NEAR_CHARS, F.regexp_replace(right, f"{LETTERS}+$", "")).otherwise(right)
    return _words(F.concat_ws(" ", left, right))


def _holders(rows: DataFrame, text: Column) -> DataFrame:
    """Documents with entities: ``digest`` of the text, ``held`` entities, and words.

    ``words`` stand outside the entities, ``inner`` ones only within them.
    ``near`` pairs entities with those of the ``words`` that are near them.
    """
    near = F.transform(
        "entities",
        lambda e: F.transform(
            _near(F.col("pieces"), e.start, e.end), lambda w: F.struct(F.lower(e.value).alias("entity"), w.alias("word"))
        ),
    )
    blanked = _replaced(text, F.col("entities"), lambda s: F.repeat(F.lit(" "), s.end - s.start))
    # A generator of one row works out the text without its entities once.
    outside = rows.where(F.size("entities") > 0).select("*", F.explode(F.array(blanked)).alias("outside"))
    return (
        outside.withColumn("words", _words(F.col("outside")))
        .select("*", F.explode(F.array(_pieces(F.col("outside")))).alias("pieces"))
        .select(
            F.md5(text.cast("binary")).alias("digest"),
            F.array_distinct(F.transform("entities", lambda e: F.lower(e.value))).alias("held"),
            "words",
            F.array_except(_words(text), F.col("words")).alias("inner"),
            F.flatten(near).alias("near"),
        )
    )


def disclosing_words(holders: DataFrame, texts: DataFrame) -> DataFrame:
    """``digest``, ``word``: words of a document that leave at most MOST_BITS of uncertainty about an entity it holds.

    ``holders`` are those of ``texts`` that hold entities.  Counts are of documents, over all of them.
    """
    held = holders.select("digest", F.explode("held").alias("entity"))
    mark = F.xxhash64("digest").cast("decimal(20,0)")
    # Entities that the same documents hold are disclosed by the same words, so they are judged together.
    documents = F.concat_ws(" ", F.count("*"), F.sum(mark), F.bit_xor(F.xxhash64(F.lit(1), "digest")))
    sets = held.groupBy("entity").agg(documents.alias("set"), F.count("*").alias("n")).where("n > 1").select("entity", "set")
    listed = lambda words, outside: F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(outside).alias("outside")))
    words = holders.groupBy("digest").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("words", "inner")))
    anywhere = (
        held.join(sets, "entity")
        .select("digest", F.col("set").alias("entity"))
        .distinct()
        .join(words, "digest")
        .select("digest", "entity", "copies", F.inline(F.concat(listed(F.col("words"), True), listed(F.col("inner"), False))))
    )
    near = (
        holders.select("digest", F.inline("near"))
        .distinct()
        .join(sets, "entity", "leftanti")
        .select("digest", "entity", F.lit(1).cast("long").alias("copies"), "word", F.lit(True).alias("outside"))
    )
    pairs = anywhere.unionByName(near)
    together = pairs.groupBy("entity", "word").agg(F.sum("copies").alias("together"))
    alone = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
    left = -F.log2(F.col("together") / F.col("docs"))
    disclosing = together.join(alone, "word").where(left <= MOST_BITS).select("entity", "word")
    return pairs.where("outside").join(disclosing, ["entity", "word"], "leftsemi").select("digest", "word")


def word_patterns(words: DataFrame) -> DataFrame:
    """``digest``, ``terms``: a pattern for all words of each document.

    Words that begin alike share that part, so few of them are tried at each place of a text.
    """
    begin = F.substring("word", 1, 2)
    rest = F.array_join(F.sort_array(F.collect_set(F.substring("word", F.lit(3), F.length("word")))), "|")
    alike = words.groupBy("digest", begin.alias("begin")).agg(F.concat(F.first(begin), F.lit("(?:"), rest, F.lit(")")).alias("part"))
    return alike.groupBy("digest").agg(F.array_join(F.sort_array(F.collect_list("part")), "|").alias("terms"))


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its mark, overlapping ones by the first's.

    Spans are taken in blocks, each with its own part of the text, so that the
    time for very many spans stays near the length of the text.
    """

    def part(from_: Column, block: Column, to: Column) -> Column:
        inside = F.substring(text, from_ + 1, to - from_)
        return F.aggregate(
            block,
            F.struct(from_.alias("at"), inside.alias("inside"), F.lit("").alias("text")),
            lambda done, s: F.struct(
                F.greatest(done.at, s.end).alias("at"),
                done.inside.alias("inside"),
                F.when(
                    s.start >= done.at,
                    F.concat(done.text, F.substring(done.inside, done.at - from_ + 1, s.start - done.at), mark(s)),
                )
                .otherwise(done.text)
                .alias("text"),
            ),
            lambda done: done.text,
        )

    count = 128
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / count).cast("int")), lambda b: F.slice(spans, b * count + 1, F.lit(count)))
    until = lambda done, block: F.greatest(done.at, F.array_max(F.transform(block, lambda s: s.end)))
    made = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, block: F.struct(
            until(done, block).alias("at"), F.concat(done.parts, F.array(part(done.at, block, until(done, block)))).alias("parts")
        ),
        lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, made).otherwise(text)


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans`` and ``clean_text``.

    ``spans`` lists ``start``, ``end`` (in characters), ``kind`` and ``value``
    of what has to go: the entities, and as ``term`` every occurrence of a
    word that discloses one of the document's entities.  In ``clean_text``
    their kinds stand in their place.  Null texts count as empty.
    """
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    rows = docs.select(packed(docs, set(RESULT) - {text})).withColumn("entities", entities(body))
    # Equal texts disclose the same, so a digest of the text is all that has to be joined.
    # Texts without entities get keys of their own, which spread their copies.
    own = F.hex(F.monotonically_increasing_id())
    digest = F.when(F.size("entities") > 0, F.md5(body.cast("binary"))).otherwise(own)
    holders = saved(_holders(rows, body), "entity-holders")
    # Saved, so that the join below can split a text that very many documents have.
    terms = saved(word_patterns(disclosing_words(holders, rows.select(body.alias("text")))), "disclosing-words")
    # Words consist of letters and digits only, so they need no escapes.
    pattern = F.concat(F.lit(f"(?iu)(?<!{LETTERS})(?:"), F.col("terms"), F.lit(f")(?!{LETTERS})"))
    term_spans = F.when(F.col("terms").isNotNull(), _labelled(matches(body, pattern), TERM))
    spans = F.sort_array(F.concat("entities", F.coalesce(term_spans, F.filter("entities", lambda e: F.lit(False)))))
    # Merged at every size: a few words would be broadcast, many not, and needs would jump in between.
    joined = rows.withColumn("digest", digest).join(terms.hint("merge"), "digest", "left").withColumn("all", spans)
    return joined.select(
        "doc.*",
        F.transform("all", lambda s: F.struct(s.start, s.end, s.kind, s.value)).alias("spans"),
        _replaced(body, F.col("all"), lambda s: F.concat(F.lit("<"), s.kind, F.lit(">"))).alias("clean_text"),
    )
