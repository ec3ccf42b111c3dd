"""Fuzzy line deduplication across a corpus, in built-in functions only.

Lines are compared by their words in lower case, without punctuation.  Of each group of equal or nearly equal lines, the first occurrence in
the corpus stays and the others go:

1. equal lines are one entry, made by a map-side aggregate, so a line that
   fills a third of the corpus is one row afterwards;
2. entries meet on runs of three neighbouring words.  An edited word changes at
   most three runs, so if each line takes one more of its runs than the allowed
   edits can change, all in one common order, two near lines always share one
   (prefix filtering).  Longest runs come first, as they are the rarest.  Long
   lines take a fixed number of runs, of which near lines almost always share one.
   In lines of up to five words one edit can change every run, so these also meet
   on what is left when one word is taken out;
3. entries that meet are candidates if their lengths and their words' parity bits
   allow the ``similarity``, and links if their edit similarity, counted in
   words, reaches it;
4. connected groups are found in three passes.  The first two compare every entry
   of a block with some entries drawn from it that are not yet in its group, which
   joins nearly all of a large group with a few rows per entry.  The third compares all
   pairs of a block that are still in different groups, and only links leave it, so
   no large group is written out as pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapline.llm.components import connected_components
from trapline.session import shared_dir

BROADCAST_BYTES = 16 << 20
DRAWS = (8, 64)  # entries of a block that the others are compared with, pass by pass
KEYS = 8  # runs of words that a long line is found by

_LETTERS = 41  # longer words count as this long
_SHORT = 5  # words of a line in which one edit can touch every run
_PARTS = 4  # 64-bit parts of the finer parity


def line_words(line: Column) -> Column:
    """A line's words in lower case: its runs of letters and digits."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def word_codes(words: Column) -> Column:
    """A number for each word that is also a character's."""
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(0xD800 - 0x3400)) + 0x3400)


def spelled(codes: Column) -> Column:
    """One character for each word, so that an edit distance counts words."""
    return F.decode(F.unhex(F.array_join(F.transform(codes, F.hex), "")), "UTF-16BE")


def _bit(number: Column) -> Column:
    """A long with the bit set that the last six bits of ``number`` name."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def fine_parity(codes: Column) -> Column:
    """How often words of each of 256 hash values occur, odd or even, in four longs.

    64 bits cannot tell long lines apart: about half of them differ anyway."""
    def part(i: int) -> Column:
        return F.aggregate(F.filter(codes, lambda c: F.shiftright(c, 6).bitwiseAND(F.lit(_PARTS - 1)) == i),
                           F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(_bit(c)))
    return F.struct(*[part(i).alias(f"p{i}") for i in range(_PARTS)])


def _edits(words: Column, similarity: float) -> Column:
    """How many edits a line of so many words may have."""
    return F.floor(words * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")


def line_keys(rows: DataFrame, similarity: float, keys: int) -> DataFrame:
    """Every line: the hash of its words (``line``), their number (``size``), the
    ``parity`` of how often words of each of 64 hash values occur, and the keys
    to meet on (``pairs``).  ``pos`` counts from 0."""
    n = F.size("words")
    # The high bits hold a word's length, so that runs of long words, the rarest, sort first.
    code = F.transform("words", lambda w: F.shiftleft(F.least(F.octet_length(w), F.lit(_LETTERS)).cast("long"), 56)
                       .bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 8)))
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(_bit(w)))
    starts = F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0)))
    runs = F.transform(starts, lambda w, i: w + F.get("words", i + 1) + F.get("words", i + 2))
    sure = _edits(n / F.lit(similarity), similarity) * 3 + 1  # a near line can be that much longer
    some = F.slice(F.sort_array(F.array_distinct(runs), asc=False), F.lit(1),
                   F.when(sure < 2 * keys, sure).otherwise(keys))
    one_less = F.transform("words", lambda _, i: F.xxhash64(F.concat(F.slice("words", F.lit(1), i), F.slice("words", i + 2, n))))
    few = F.array_distinct(F.concat(F.array(F.xxhash64("words")), one_less, some))
    return rows.select("order", "row", F.posexplode(F.split("text", "\n")).alias("pos", "raw")) \
        .select("order", "row", "pos", line_words(F.col("raw")).alias("words")) \
        .select("order", "row", "pos", code.alias("words")) \
        .select("order", "row", "pos", F.xxhash64("words").alias("line"), n.alias("size"), parity.alias("parity"),
                F.when(n > _SHORT, some).otherwise(few).alias("pairs"))


def _small_enough(df: DataFrame, size: Column) -> DataFrame:
    """``df`` marked for broadcast if ``size``, the sum of its bytes, fits."""
    return F.broadcast(df) if (df.agg(size).first()[0] or 0) <= BROADCAST_BYTES else df


def _near_lines(found: DataFrame, similarity: float) -> DataFrame:
    """(key, size, parity, line) of lines that may have a near line, under each
    key where the two meet."""
    # Most keys have one line.  They are sorted out before whole entries move.
    shared = found.select("line", F.explode("pairs").alias("key")) \
        .groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")) \
        .where("low != high").select("key").checkpoint()
    met = found.select(F.explode("pairs").alias("key"), "size", "parity", "line") \
        .join(_small_enough(shared, F.count("*") * 32), "key").distinct().checkpoint()
    other = met.toDF("key", "near_size", "near_parity", "near_line")
    differing = F.bit_count(F.col("parity").bitwiseXOR(F.col("near_parity")))
    near = (F.col("line") != F.col("near_line")) & possibly_near(similarity, "near_size", differing)
    return met.join(other, (met.key == other.key) & near, "left_semi").checkpoint()


def possibly_near(similarity: float, other_size: str, differing: Column) -> Column:
    """False if two lines must differ in too many words.  An edit changes at most
    two parity bits, and only one if it changes the length.  ``differing`` counts these."""
    edits = _edits(F.greatest("size", other_size), similarity)
    longer = F.abs(F.col("size") - F.col(other_size))
    return (longer <= edits) & (differing <= 2 * edits - longer)


def _texts(rows: DataFrame, found: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, spelled, parity) of each of ``lines``, with the finer parity."""
    places = found.join(lines, "line").groupBy("line").agg(F.min(F.struct("row", "pos")).alias("p")) \
        .groupBy("p.row").agg(F.collect_list(F.struct("p.pos", "line")).alias("places")).checkpoint()
    return rows.join(_small_enough(places, F.sum(F.size("places") * 32 + 64)), "row") \
        .select(F.split("text", "\n").alias("lines"), F.explode("places").alias("p")) \
        .select("p.line", word_codes(line_words(F.get("lines", F.col("p.pos")))).alias("codes")) \
        .select("line", spelled(F.col("codes")).alias("spelled"), fine_parity(F.col("codes")).alias("parity")) \
        .dropDuplicates(["line"]).checkpoint()


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The candidate pairs (a, b) whose texts have the edit similarity."""
    both = pairs.distinct().join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b") \
        .withColumn("most", _edits(F.greatest(F.length("x"), F.length("y")), similarity))
    return both.where("levenshtein(x, y, most) >= 0").select("a", "b")


def _meeting(others: DataFrame, similarity: float) -> tuple[DataFrame, Column]:
    """``others``, its columns named ``other_...``, and whether one of them shares a key
    with an entry, is in a different group and may be near."""
    other = others.select(*[F.col(c).alias(f"other_{c}") for c in others.columns])
    differing = sum(F.bit_count(F.col(f"parity.p{i}").bitwiseXOR(F.col(f"other_parity.p{i}"))) for i in range(_PARTS))
    return other, (F.col("key") == F.col("other_key")) & (F.col("part") != F.col("other_part")) \
        & possibly_near(similarity, "other_size", differing)


def _drawn(entries: DataFrame, draws: int) -> DataFrame:
    """Up to ``draws`` entries of each key, drawn by their hash."""
    h = F.xxhash64(F.lit(draws), "line")
    return entries.groupBy("key", F.pmod(h, F.lit(draws)).alias("draw")) \
        .agg(F.min(F.struct(h.alias("h"), "line", "size", "parity", "part")).alias("s")).select("key", "s.*").drop("h")


def _links_across(entries: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of near entries that are still in different groups.

    Their texts are compared in the join itself, so lines that only share a
    passage are never written out as pairs."""
    other, meet = _meeting(entries, similarity)
    left = entries.join(other, meet, "left_semi").join(texts, "line").checkpoint()
    other, meet = _meeting(left, similarity)
    most = _edits(F.greatest("size", "other_size"), similarity)
    alike = F.call_function("levenshtein", F.col("spelled"), F.col("other_spelled"), most) >= 0
    return left.join(other, meet & (F.col("line") < F.col("other_line")) & alike) \
        .select(F.col("line").alias("a"), F.col("other_line").alias("b"))


def line_groups(rows: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """(line, component) for lines that are linked to another line."""
    near = _near_lines(found, similarity)
    lines = _texts(rows, found, near.select("line").distinct())
    texts = lines.select("line", "spelled")
    near = near.drop("parity").join(lines.select("line", "parity"), "line").checkpoint()
    entries, links = near.withColumn("part", F.col("line")), None
    for draws in DRAWS:
        other, meet = _meeting(_drawn(entries, draws), similarity)
        pairs = entries.join(other, meet).select(F.col("line").alias("a"), F.col("other_line").alias("b"))
        new = _alike(pairs, texts, similarity)
        links = (new if links is None else links.unionByName(new)).checkpoint()
        groups = connected_components(links, "a", "b").toDF("line", "part")
        entries = near.join(groups, "line", "left").withColumn("part", F.coalesce("part", "line")).checkpoint()
    return connected_components(links.unionByName(_links_across(entries, texts, similarity)), "a", "b") \
        .toDF("line", "component")


def _without(lines: Column, gone: Column) -> Column:
    """The text of ``lines`` without those at the sorted positions ``gone``."""
    cuts = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    kept = F.transform(F.arrays_zip(F.slice(cuts, F.lit(1), F.size(gone) + 1).alias("a"),
                                    F.slice(cuts, F.lit(2), F.size(gone) + 1).alias("b")),
                       lambda c: F.slice(lines, c["a"] + 2, c["b"] - c["a"] - 1))
    return F.array_join(F.flatten(kept), "\n")


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                similarity: float = 0.8, keys: int = KEYS) -> DataFrame:
    """``docs`` without repeated and nearly repeated lines.

    All rows and columns stay; ``text`` is replaced, and ``lines_removed``
    (int) is added or replaced.  The first occurrence is the one in the row
    with the smallest ``doc_id`` (null first), then the earliest line.  Lines
    without a letter or digit stay.  A null text stays null, with 0 removed;
    a text can become empty.  Rows with equal ``doc_id`` and text count as one
    and are edited alike.  Two texts with one ``doc_id`` are told apart.

    Lines are nearly equal if at most 1 - ``similarity`` of the longer one's
    words are edits.  A line is found by ``keys`` of its runs of three words, or by
    fewer than twice as many if these find every near line.  With 8 and a
    ``similarity`` of 0.8, no near pair of lines of up to 19 words is missed, and
    few pairs of longer lines are; more keys miss fewer.
    """
    shared_dir(docs.sparkSession)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(F.col(doc_id).alias("order"), key.alias("row"), F.col(text).alias("text"))
    found = line_keys(rows, similarity, keys).checkpoint().where("size > 0")
    groups = line_groups(rows, found, similarity)
    grouped = found.join(groups, "line", "left") \
        .select("order", "row", "pos", F.coalesce("component", "line").alias("group"))
    repeated = grouped.groupBy("group").agg(F.min(F.struct("order", "row", "pos")).alias("kept"),
                                            F.count("*").alias("n")).where("n > 1").drop("n")
    gone = grouped.join(repeated, "group").where("row != kept.row or pos != kept.pos") \
        .groupBy("row").agg(F.array_sort(F.collect_set("pos")).alias("gone")).checkpoint()
    # The caller's columns travel in one struct, so that no name can clash.
    edited = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("row")) \
        .join(_small_enough(gone, F.sum(F.size("gone") * 4 + 64)), "row", "left") \
        .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(F.col("doc").getField(text), "\n")))
    new = F.when(F.col("gone").isNull(), F.col("doc").getField(text)).otherwise(_without(F.col("lines"), F.col("gone")))
    return edited.select(*[(new if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns
                           if c != "lines_removed"],
                         F.greatest(F.size("gone"), F.lit(0)).alias("lines_removed"))
