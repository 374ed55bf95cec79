"""Finding personal data, and the terms that give it away.

Mail and network addresses, card and phone numbers are found by pattern. A word
that the corpus mostly uses next to one of them reveals it even when the
address itself is gone. How much it reveals is estimated from the corpus: the
information that the word carries about the address. Words above the disclosure
threshold are marked as well, in every text that holds them.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table, quoted

# Possessive repetition and the look behind a run of equal characters keep the
# patterns from trying the same text again from every position.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Characters on either side of an address in which words can reveal it.
REACH = 80
#: Different surroundings in which a word must stand next to an address to count.
LEAST_CONTEXTS = 3
#: Share of the documents with a word that hold the address, above which it discloses it.
DISCLOSURE = 0.5
#: Bits of information that a disclosing word carries about the address, at least.
LEAST_BITS = 4.0


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def places(text: Column, pattern: str | Column) -> Column:
    """All matches from left to right, with start and end in characters."""
    none = "named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>))"
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("value")))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), done["found"]).otherwise(F.concat(
            done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))))).alias("found"))

    found = F.aggregate(pieces, F.expr(none), add, lambda done: done["found"])
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.expr(none)["found"])


def addresses(text: Column, kind: str) -> Column:
    """The valid addresses or numbers of one kind, with start and end."""
    return F.filter(places(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))


def _distinct_words() -> Column:
    """A row for each different word of the column ``text``, in lower case."""
    return F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+")))


def _disclosing(found: DataFrame, texts: DataFrame) -> DataFrame:
    """The words that disclose an address, in the column ``term``."""
    entities = found.select("doc", "text", F.explode(F.concat(*PATTERNS)).alias("entity"))
    begin = F.greatest(F.lit(0), F.col("entity.start") - REACH)
    near = entities.select("doc", F.lower("entity.value").alias("entity"), begin.alias("begin"), F.col("entity.start").alias("start"), F.col("entity.end").alias("end"),
                           F.substring("text", begin + 1, F.col("entity.end") + REACH - begin).alias("context"))
    words = near.select("doc", "entity", "start", "end", "begin", F.xxhash64("context").alias("context"), F.explode(places(F.col("context"), r"\p{L}++")).alias("word")).select(
        "doc", "entity", "context", F.lower("word.value").alias("term"),
        (F.col("word.start") + F.col("begin")).alias("from"), (F.col("word.end") + F.col("begin")).alias("to"), "start", "end").where("to <= start OR from >= end")
    # Copies of one passage are one context, or every word of a copied text would seem to reveal its addresses.
    together = words.groupBy("term", "entity").agg(F.countDistinct("context").alias("contexts"), F.countDistinct("doc").alias("together")).where(F.col("contexts") >= LEAST_CONTEXTS)
    known = texts.select(_distinct_words().alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    holders = words.groupBy("entity").agg(F.countDistinct("doc").alias("holders"))
    total = F.broadcast(texts.agg(F.count("*").alias("total")))  # one row
    share = F.col("together") / F.greatest("n", "together")
    return (together.join(known, "term").join(holders, "entity").join(total)
            .where((share >= DISCLOSURE) & (F.log2(share * F.col("total") / F.col("holders")) >= LEAST_BITS)).select("term").distinct())


def _occurrences(text: Column, terms: Column) -> Column:
    """Where the whole words ``terms`` stand in the text, outside the addresses found there."""
    # Words are letters only, so they need no escapes. Folding case also matches a few letters that lower case keeps apart.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    words = F.transform(places(text, pattern), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value")))
    return F.filter(words, lambda w: F.array_contains(terms, w["value"]) & ~F.exists(
        F.concat(*PATTERNS), lambda m: (m["start"] < w["end"]) & (w["start"] < m["end"])))


def find_personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The personal data in every whole text.

    Returns ``doc`` (the key), ``mark`` (a hash of the text) and a list of
    (start, end, value) for each kind of ``PATTERNS`` and for ``term``, the
    words that disclose an address, wherever they stand. Positions count characters from
    0; ends are exclusive. Null texts are empty. Repeated and null keys are
    kept, a row for each input row.
    """
    rows = docs.select(F.col(quoted(key)).alias("doc"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    kinds = [addresses(F.col("text"), kind).alias(kind) for kind in PATTERNS]
    held = rows.select("doc", "text", *kinds).where(" OR ".join(f"size({kind}) > 0" for kind in PATTERNS))
    # Both tables are mostly small. Once written their size is known, and the texts need not be shuffled to meet them.
    terms = keep_table(_disclosing(held, rows), "disclosing-terms")
    holding = keep_table(rows.select("mark", _distinct_words().alias("term")).join(terms, "term")
                         .groupBy("mark").agg(F.collect_set("term").alias("terms")), "disclosing-texts")
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    return rows.join(holding, "mark", "left").select("doc", "mark", "text", "terms", *kinds).select(
        "doc", "mark", *PATTERNS, F.when(F.col("terms").isNull(), none).otherwise(_occurrences(F.col("text"), F.col("terms"))).alias("term"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of the ``spans`` (start, end, label) replaced by its label in brackets; of overlapping ones, the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], done).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["text"], kept, F.lit("["), span["label"], F.lit("]")).alias("text")))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
