"""Find documents that contain passages of a benchmark, by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``SPAN - GRAM + 1`` neighbouring
hashes the smallest is kept as a fingerprint, with the windows of ``SPAN`` words it
stands for. A window that a document and an item share has the same smallest hash in
both, so joining on fingerprints misses none. The windows that a common fingerprint
stands for are then compared whole; those found make up the shared passages.

Items shorter than ``SPAN`` words count when they occur whole. A document has no
fingerprint of their length, so for them it also keeps all hashes of runs of the
length needed, and the item's smallest hash tells where it would start. All work
follows the length of the texts, however often these repeat themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.operators.lookup import attach, stage
from pacekit.sources.tables import read_table

SPAN = 13
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and all characters beyond ASCII. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, in order."""
    def run(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + F.lit(k)) for k in range(size)])

    last = F.size(words) - F.lit(size)
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array().cast("array<bigint>"))


def fingerprints(words: Column) -> Column:
    """Smallest hash of each ``SPAN - GRAM + 1`` neighbouring ones, as (mark, first, last): the windows it stands for.

    Neighbouring windows with the same smallest hash are one entry.
    """
    width = SPAN - GRAM + 1

    def smallest(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - F.lit(width - 1)), lambda i: F.array_min(F.slice(hashes, i, width)))

    def runs(least: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(least) - 1), lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1)))
        return let(starts, lambda at: F.transform(at, lambda i, n: F.struct(
            F.get(least, i).alias("mark"), i.alias("first"),
            (F.coalesce(F.get(at, n + 1), F.size(least)) - 1).alias("last"))))

    return F.when(F.size(words) >= SPAN, let(gram_hashes(words, GRAM), lambda h: let(smallest(h), runs))).otherwise(
        F.array().cast("array<struct<mark:bigint,first:int,last:int>>"))


def window_digest(words: Column, start: Column, length: Column) -> Column:
    return F.md5(F.array_join(F.slice(words, start + 1, length), " "))


def benchmark_marks(items: DataFrame) -> DataFrame:
    """What to look for in documents: ``mark``, the ``length`` of the window it belongs to and where in it the mark is."""
    words, n = F.col("item_words"), F.size("item_words")
    size = F.least(n, F.lit(GRAM))
    hashes = F.coalesce(*[F.when(size == k, gram_hashes(words, k)) for k in range(1, GRAM + 1)])
    whole = let(hashes, lambda h: F.array(F.struct(
        F.array_min(h).alias("mark"), n.alias("length"), (F.array_position(h, F.array_min(h)) - 1).cast("int").alias("at"))))
    long = F.transform(fingerprints(words), lambda f: F.struct(f["mark"].alias("mark"), F.lit(SPAN).alias("length"), F.lit(0).alias("at")))
    return items.select(F.explode(F.when(n < SPAN, whole).otherwise(long)).alias("m")).select("m.*").distinct().groupBy("mark").agg(
        F.collect_set(F.struct("length", "at")).alias("windows"))  # at most one for each length and place below SPAN


def document_marks(words: Column, short: list[int]) -> Column:
    """Fingerprints, and all hashes of runs of ``short`` words, as (mark, first, last, size); fingerprints have size 0."""
    def sized(entries: Column, size: int) -> Column:
        return F.transform(entries, lambda f: F.struct(
            f["mark"].alias("mark"), f["first"].alias("first"), f["last"].alias("last"), F.lit(size).alias("size")))

    def grams(size: int) -> Column:
        return F.transform(gram_hashes(words, size), lambda h, i: F.struct(
            h.alias("mark"), i.alias("first"), i.alias("last"), F.lit(size).alias("size")))

    return F.concat(sized(fingerprints(words), 0), *[grams(k) for k in short])


def shared_windows(df: DataFrame, marks: DataFrame, windows: DataFrame, short: list[int]) -> DataFrame:
    """``key``, ``start``, ``length`` and ``items_id`` of every window of ``df``'s texts that the benchmark has too."""
    texts = df.select("key", words_of(F.col("text")).alias("words"))
    met = attach(texts.select("key", F.explode(document_marks(F.col("words"), short)).alias("f")).select("key", "f.*"), marks, ["mark"])
    found = met.select("key", "first", "last", "size", F.explode("windows").alias("w")).where(
        (F.col("size") == 0) == (F.col("w.length") == SPAN))
    places = stage(found.groupBy("key").agg(F.collect_set(F.struct(
        (F.col("first") - F.col("w.at")).alias("first"), (F.col("last") - F.col("w.at")).alias("last"), "w.length")).alias("places")), "places")
    near = attach(texts, places, ["key"]).select("key", "words", F.explode(F.flatten(F.transform("places", lambda p: F.transform(
        F.sequence(p["first"], p["last"]), lambda i: F.struct(i.alias("start"), p["length"].alias("length")))))).alias("p"))
    near = near.where((F.col("p.start") >= 0) & (F.col("p.start") + F.col("p.length") <= F.size("words")))
    compared = near.select("key", "p.*", window_digest(F.col("words"), F.col("p.start"), F.col("p.length")).alias("digest"))
    return attach(compared, windows, ["digest"]).drop("digest")


def find_contamination(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit`` and ``items`` of every row.

    ``n_hit`` counts the words inside any passage of ``SPAN`` words, or whole
    shorter item, that the text shares with a benchmark item; ``items`` are the
    sorted keys of those items as strings. Null and empty texts and items have
    no words. Words shared with an item whose key is null count, but it isn't
    listed. Rows that share a key are one document; a null key matches nothing.
    """
    items = stage(benchmark.select(F.col(item_key).cast("string").alias("item"), words_of(F.col(item_text)).alias("item_words"))
                  .where(F.size("item_words") > 0).distinct(), "items")
    short = [r[0] for r in items.where(F.size("item_words") < SPAN).select(
        F.least(F.size("item_words"), F.lit(GRAM))).distinct().collect()]  # at most GRAM numbers
    length = F.least(F.size("item_words"), F.lit(SPAN))
    digests = items.select("item", F.explode(F.transform(F.sequence(F.lit(0), F.size("item_words") - length), lambda i: window_digest(
        F.col("item_words"), i, length))).alias("digest"))
    # Windows of the same items share one list of them.
    listed = stage(digests.groupBy("digest").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "items_id", F.md5(F.to_json("items"))), "windows")

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hits = stage(shared_windows(rows, benchmark_marks(items), listed.select("digest", "items_id"), short), "hits")
    start, end = F.col("start"), F.col("start") + F.col("length")
    earlier = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(end - F.greatest(start, F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    n_hit = hits.select("key", "start", "length").distinct().withColumn("fresh", fresh).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    named = attach(hits.select("key", "items_id").distinct(), listed.select("items_id", "items").dropDuplicates(["items_id"]), ["items_id"])
    named = named.groupBy("key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = rows.select("key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    found = attach(counted, n_hit.join(named, "key"), ["key"], how="left")
    return found.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """Whether at least one word in twenty, and at least one, lies in a shared passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats the benchmark, and which items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
