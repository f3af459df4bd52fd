"""Find passages of benchmark items in training texts, in built-in expressions only.

1. Each item names anchors: one shingle of every ``STRETCH``. A passage without any of
   them has lost more of the item's shingles than a match may. Texts are searched for
   anchors by hash, and windows of the item's size are laid around those found.
2. A window's SimHash looks for items of its size in a multi-index: a 64-bit print is
   cut into ``BLOCKS`` blocks, and every value within ``BLOCK_RADIUS`` bits of an item's
   block is listed. Prints within ``RADIUS`` bits always meet in some block.
3. The candidates' weighted shingles are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.session import cut_lineage

SHINGLE = 5
STRETCH = 8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 5, 13, 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Windows are also tried this many words to either side, for passages with words put in or left out.
SHIFTS = 2


def words_of(text: Column) -> Column:
    """Lower-case words; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def shingles_of(words: str, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words in a column; fewer words are one run."""
    run = ", ".join(f"get({words}, at + {i})" for i in range(size))
    return F.expr(f"transform(sequence(0, greatest(size({words}) - {size}, 0)), at -> xxhash64({run}))")


def simhash(shingles: str) -> Column:
    """A 64-bit print: each bit is what most of the shingles' hashes have there."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(cast(
            2 * aggregate({shingles}, 0, (n, hash) -> n + cast(shiftrightunsigned(hash, bit) & 1L as int)) > size({shingles})
            as bigint), bit))"""
    )


def _blocks(print_: str) -> Column:
    cuts = ", ".join(
        f"struct({i} as block, cast(shiftrightunsigned({print_}, {i * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L as int) as bits)"
        for i in range(BLOCKS)
    )
    return F.explode(F.expr(f"array({cuts})")).alias("cut")


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    shared = f"""aggregate(array_intersect({a}, {b}), 0, (n, x) ->
        n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"""
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``<key>, item_id, similarity, first_word, n_words``: the closest passage for each text and item it holds.

    Passages have the item's length in words. Null or empty texts and items match
    nothing, repeated rows are searched alike, and texts without a match are left out.
    ``threshold`` is at least 0.8, for which the anchors are chosen.
    """
    if threshold < 0.8:
        raise ValueError("anchors prove matches of at least 0.8 only")
    known = cut_lineage(
        items.select(F.col(item_key).alias("item_id"), words_of(F.col(item_text)).alias("item_words"))
        .where(F.size("item_words") > 0)
        .select("item_id", F.size("item_words").alias("n"), shingles_of("item_words").alias("item_shingles"))
        .withColumn("item_print", simhash("item_shingles"))
    )
    anchors = cut_lineage(
        known.select("n", F.posexplode("item_shingles").alias("anchor_at", "shingle"))
        .where(F.col("anchor_at") % STRETCH == 0)
        .distinct()
    )
    # Repeated rows fall together; a mark tells apart different texts with one key or none.
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(key, text).alias("_mark"), words_of(F.col(text)).alias("words"))
    # Items of fewer than SHINGLE words are one shorter shingle: at most SHINGLE sizes.
    sizes = [row.size for row in known.select(F.least("n", F.lit(SHINGLE)).alias("size")).distinct().collect()]
    found = [
        texts.select("_mark", F.posexplode(shingles_of("words", size)).alias("at", "shingle"))
        .join(anchors.where(F.least("n", F.lit(SHINGLE)) == size), "shingle")
        .select("_mark", F.struct("n", (F.col("at") - F.col("anchor_at")).alias("aligned")).alias("place"))
        for size in sizes or [SHINGLE]
    ]
    # One row per text, with no more places than the text has words that start an anchor.
    places = cut_lineage(reduce(DataFrame.union, found).groupBy("_mark").agg(F.collect_set("place").alias("places")))
    first = "greatest(0, least(place.aligned + shift, size(words) - place.n))"
    starts = F.expr(
        f"""array_distinct(flatten(transform(places, place -> transform(sequence(-{SHIFTS}, {SHIFTS}), shift ->
            struct(place.n as n, {first} as first_word)))))"""
    )
    cut = F.expr("transform(starts, at -> struct(at.n as n, at.first_word as first_word, slice(words, at.first_word + 1, at.n) as words))")
    # Written, so that the joins below don't compute the prints anew.
    windows = cut_lineage(
        texts.join(places, "_mark")
        .select("_key", "words", starts.alias("starts"))
        .select("_key", F.explode(cut).alias("window"))
        .select("_key", "window.*")
        .select("_key", "n", "first_word", shingles_of("words").alias("shingles"))
        .withColumn("print", simhash("shingles"))
    )
    near = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda bits: F.bit_count(bits) <= BLOCK_RADIUS)
    index = (
        known.select("n", "item_print").distinct()
        .select("n", "item_print", _blocks("item_print"))
        .select("n", "item_print", "cut.block", "cut.bits", F.explode(near).alias("change"))
        .select("n", "item_print", "block", F.col("bits").bitwiseXOR(F.col("change")).alias("bits"))
    )
    # A passage in very many texts is looked up once.
    pairs = cut_lineage(
        windows.select("n", "print").distinct()
        .select("n", "print", _blocks("print"))
        .select("n", "print", "cut.block", "cut.bits")
        .join(index, ["n", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("n", "print", "item_print")
        .distinct()
    )
    return (
        windows.join(pairs.join(known, ["n", "item_print"]), ["n", "print"])
        .withColumn("similarity", _similarity("shingles", "item_shingles"))
        .where(F.col("similarity") >= threshold)
        .groupBy(F.col("_key").alias(key), "item_id")
        .agg(F.max_by(F.struct("similarity", "first_word", F.col("n").alias("n_words")), F.struct("similarity", -F.col("first_word"))).alias("best"))
        .select(key, "item_id", "best.*")
    )
