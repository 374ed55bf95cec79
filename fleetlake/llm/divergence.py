"""How the sources of a language differ in the words they use.

Terms are counted per group of documents inside the tasks. Each term is packed
into numbers by its length: up to eight bytes fill one unsigned 64-bit word, up
to sixteen fill two. Packed terms are radix-sorted and equal neighbours counted
as one run, so no term becomes a Python object. Longer terms are rare; those of
one length are sorted together by their bytes.

Spark adds up the counts of all tasks. Comparing the sources is integer
arithmetic on shares, so the results don't depend on how rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table, quoted
from fleetlake.llm.words import cut, ranges

_BYTES = np.arange(256)
#: ASCII letters and all bytes of non-ASCII characters belong to a term.
LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Different packed terms that a task holds before it hands them on.
HELD_TERMS = 1 << 20
#: Cells of the table of shares that is compared at once.
BLOCK_CELLS = 1 << 20
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned ``keys``, the most significant first."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                # numpy sorts 16-bit numbers by radix.
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray]) -> np.ndarray:
    """Where runs of equal rows begin in sorted ``keys``."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def pack(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight of ``lengths`` bytes from each start as one number; missing ones are 0, which no term holds."""
    packed = np.zeros(len(starts), np.uint64)
    last = len(data) - 1
    for k in range(8):
        byte = data[np.minimum(starts + k, last)].astype(np.uint64)
        packed = (packed << np.uint64(8)) | np.where(lengths > k, byte, np.uint64(0))
    return packed


def unpack(words: list[np.ndarray]) -> pa.Array:
    """The terms that packed numbers stand for."""
    table = np.stack(words, axis=1).astype(">u8").view(np.uint8).reshape(len(words[0]), 8 * len(words))
    filled = table != 0
    ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(table), pa.py_buffer(ends), pa.py_buffer(table[filled]))


class _Packed:
    """Counts of terms that fill a fixed number of 64-bit words, by group."""

    def __init__(self, words: int) -> None:
        self.words = words
        self.parts: list[list[np.ndarray]] = []
        self.size = self.merged = 0

    def add(self, keys: list[np.ndarray], docs: np.ndarray) -> None:
        """Count terms given in the order of their documents."""
        order = radix_order(keys)
        keys, docs = [k[order] for k in keys], docs[order]
        first = _runs(keys)
        if not len(first):
            return
        # The order is stable, so a run meets each of its documents once.
        new = np.ones(len(docs), np.int64)
        new[1:] = docs[1:] != docs[:-1]
        new[first] = 1
        self._keep([k[first] for k in keys] + [np.diff(np.append(first, len(docs))), np.add.reduceat(new, first)])
        if self.size > max(2 * self.merged, HELD_TERMS // 4):
            self._merge()

    def _keep(self, part: list[np.ndarray]) -> None:
        self.parts.append(part)
        self.size += len(part[0])

    def _merge(self) -> None:
        """Add up the counts of equal terms."""
        columns = [np.concatenate(c) for c in zip(*self.parts)]
        order = radix_order(columns[:-2])
        columns = [c[order] for c in columns]
        first = _runs(columns[:-2])
        self.parts, self.size = [], 0
        self._keep([c[first] for c in columns[:-2]] + [np.add.reduceat(c, first) for c in columns[-2:]])
        self.merged = self.size

    def rows(self) -> tuple[np.ndarray, pa.Array, list[np.ndarray]]:
        """The counts held so far; none are held afterwards."""
        self._merge()
        (group, *words, n, docs), = self.parts
        self.parts, self.size, self.merged = [], 0, 0
        return group, unpack(words), [n, docs]


def _long_terms(data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray,
                docs: np.ndarray) -> tuple[np.ndarray, pa.Array, list[np.ndarray]]:
    """Counts of the terms of one length, too long to pack."""
    terms = data[ranges(starts, np.full(len(starts), length))].view(f"S{length}")
    order = np.lexsort((terms, groups))
    terms, groups, docs = terms[order], groups[order], docs[order]
    first = _runs([groups, terms])
    new = np.ones(len(docs), np.int64)
    new[1:] = docs[1:] != docs[:-1]
    new[first] = 1
    return groups[first], pa.array(terms[first].tolist(), pa.binary()).cast(pa.string()), \
        [np.diff(np.append(first, len(docs))), np.add.reduceat(new, first)]


def count_terms(docs: DataFrame, text: str, group: list[str]) -> DataFrame:
    """How often each group of documents uses each term, and in how many documents.

    Returns ``group`` (a struct of the named columns as text, null as ''),
    ``term``, ``n`` and ``docs``. A term is a run of letters; only A-Z are
    lower-cased. Every group also has a row without a term, so that groups
    whose texts are null or have no terms still appear.
    """
    rows = docs.select(F.struct(*[F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")).alias(c) for c in group]).alias("group"),
                       F.col(quoted(text)).cast("string").alias("text"))
    fields = ", ".join(f"{quoted(c)}: string" for c in group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple, int] = {}
        short, double = _Packed(1), _Packed(2)

        def batch(found: tuple[np.ndarray, pa.Array, list[np.ndarray]]) -> pa.RecordBatch:
            at, terms, (n, held) = found
            names = pa.StructArray.from_arrays([pa.array([k[i] for k in numbers], pa.string()) for i in range(len(group))], group)
            return pa.RecordBatch.from_arrays([names.take(pa.array(at.astype(np.int64))), terms, pa.array(n), pa.array(held)],
                                              names=["group", "term", "n", "docs"])

        for rows in batches:
            named = zip(*[c.to_pylist() for c in rows.column(0).flatten()])
            codes = np.array([numbers.setdefault(k, len(numbers)) for k in named], np.uint32)
            for words in cut(rows.column(1), LETTERS, lower=True):
                lengths, docs = words.ends - words.starts, words.rows()
                groups = codes[words.lo:words.hi][docs]
                for packed, part in ((short, lengths <= 8), (double, (lengths > 8) & (lengths <= 16))):
                    starts, length = words.starts[part], lengths[part]
                    if len(starts):
                        values = [pack(words.data, starts + 8 * k, length - 8 * k) for k in range(packed.words)]
                        packed.add([groups[part], *values], docs[part])
                for length in np.unique(lengths[lengths > 16]).tolist():
                    part = lengths == length
                    yield batch(_long_terms(words.data, words.starts[part], length, groups[part], docs[part]))
                for packed in (short, double):
                    if packed.merged >= HELD_TERMS:
                        yield batch(packed.rows())
        for packed in (short, double):
            if packed.size:
                yield batch(packed.rows())
        every = np.arange(len(numbers))
        yield batch((every, pa.nulls(len(every), pa.string()), [np.zeros_like(every)] * 2))

    parts = rows.mapInArrow(run, f"`group` struct<{fields}>, term string, n bigint, docs bigint")
    return parts.groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column) -> Column:
    """1 + the smoothed share in billionths, rounded down; ``total`` has the smoothing added."""
    # Counts of a large corpus times a billion need more than 64 bits.
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), total.cast("decimal(19,0)")) + 1


def _compare(terms: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum over all terms of how far their shares lie apart.

    ``terms`` has ``lang``, the ``rest`` (each source's share of an unused term) and, for the sources that
    use the term, their places ``at`` in that list with their ``shares``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            for code, name in enumerate(lang.dictionary.to_pylist()):
                rows = np.flatnonzero(lang.indices.to_numpy() == code)
                rest = batch.column(1)[int(rows[0])].values.to_numpy()
                total = sums.setdefault(name, np.zeros((len(rest), len(rest)), np.int64))
                step = max(1, BLOCK_CELLS // len(rest))
                for i in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[i:i + step]))
                    held = np.diff(part.column(2).offsets.to_numpy())
                    table = np.tile(rest, (len(held), 1))
                    table[np.repeat(np.arange(len(held)), held), part.column(2).flatten().to_numpy()] = part.column(3).flatten().to_numpy()
                    for k in range(len(rest)):
                        own = table[:, k:k + 1]
                        total[k] += ((table - own) ** 2 // (table + own)).sum(axis=0)
        for name, total in sums.items():
            a, b = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array([name] * total.size, pa.string()), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())],
                                             names=["lang", "a", "b", "value"])

    return terms.mapInArrow(run, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text: str, lang: str, source: str, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off.

    Terms in fewer than ``least_docs`` documents of a language are left out.
    A source's share of a term is smoothed and compared by
    (p - q)^2 / (p + q), in billionths rounded down. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part 'pair' has every other source of the language, the most different
      first, with the sum over all terms;
    * part 'term' has the ``top`` terms that the source uses more than its
      language does.

    Null languages, sources and texts are ''. A source without terms is
    compared too; a language without common terms gives 0 for every pair.
    """
    counts = keep_table(count_terms(docs.select(F.col(quoted(lang)).alias("lang"), F.col(quoted(source)).alias("source"), F.col(quoted(text)).alias("text")),
                                    "text", ["lang", "source"]).select("group.*", "term", "n", "docs"), "source-terms")
    # One row a term; it lists the sources that use it.
    terms = keep_table(counts.where("term IS NOT NULL").groupBy("lang", "term")
                       .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
                       .where(F.col("docs") >= least_docs).select("lang", "term", "n", "uses"), "common-terms")
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("all"))
    groups = (counts.where("term IS NULL").select("lang", "source").join(used, ["lang", "source"], "left").join(kept, "lang", "left")
              .select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.col("kept")).alias("total"), (F.col("all") + 2 * F.col("kept")).alias("lang_total")))
    groups = keep_table(groups, "source-totals")

    listed = groups.where("total IS NOT NULL").groupBy("lang", "lang_total").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    rows = terms.join(listed, "lang")
    # Each source's place in the list of its language.
    rows = rows.withColumn("uses", F.transform("uses", lambda u: F.struct(
        (F.array_position(F.col("sources.source"), u["source"]) - 1).alias("at"), u["n"].alias("n"))))
    rows = rows.withColumn("uses", F.transform("uses", lambda u: F.struct(
        u["at"].alias("at"), _share(u["n"], F.get("sources", u["at"].cast("int"))["total"]).alias("share"))))
    apart = _compare(rows.select("lang", F.transform("sources", lambda s: _share(F.lit(0), s["total"])).alias("rest"),
                                 F.col("uses.at").alias("at"), F.col("uses.share").alias("shares")))

    def at(place: str) -> Column:
        return F.get("sources.source", F.col(place).cast("int"))

    values = apart.join(listed.select("lang", "sources"), "lang").select("lang", at("a").alias("source"), at("b").alias("item"), "value")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(values, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    own = rows.select("lang", "term", _share(F.col("n"), F.col("lang_total")).alias("q"), "sources", F.explode("uses").alias("use")).select(
        "lang", F.get("sources.source", F.col("use.at").cast("int")).alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), F.col("use.share").alias("p"), "q")
    own = own.where("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
