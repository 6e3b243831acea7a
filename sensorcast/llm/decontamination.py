"""Finding benchmark items in documents: windows of ten words, in DataFrame operations only.

Any window of ten words in a document contains a whole block of five words that
starts at a multiple of five. So only a fifth of a document's places are looked
up among the items' five-word runs, which are broadcast if they are few enough.
Documents with a hit are read again, and there every window is compared as text.
Items of fewer than ten words are one window, with blocks about half its length.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.stored import free_name, small, store
from sensorcast.session import read_table

WINDOW = 10
#: Everything in ASCII that is no letter or digit, for texts in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _normal(text: Column) -> Column:
    """The words of a text in lower case, each followed by one space."""
    lowered = F.translate(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), ascii_uppercase, ascii_lowercase)
    return F.ltrim(F.regexp_replace(lowered, SEPARATORS, " "))


def _n_words(normal: Column) -> Column:
    return F.octet_length(normal) - F.octet_length(F.replace(normal, F.lit(" "), F.lit("")))


def _runs(words: Column, length: int) -> Column:
    """Every run of ``length`` words: an array of (start, length, gram).

    ``words`` must be a column that holds the words already, or each run would split the text again.
    """
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    runs = F.transform(
        starts,
        lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, i + 1, length), " ").alias("gram")),
    )
    return F.coalesce(runs, F.array().cast("array<struct<start:int,length:int,gram:string>>"))


def _item_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """Each distinct window with the items that hold it, and the lengths that occur."""
    normal = items.select(F.col("item_id").cast("string").alias("item_id"), _normal(F.col("text")).alias("normal"))
    kept = normal.where("normal <> ''").select("item_id", F.split(F.rtrim("normal"), " ").alias("words"))
    kept = store(kept.withColumn("length", F.least(F.lit(WINDOW), F.size("words"))), "items")
    lengths = sorted(r.length for r in kept.select("length").distinct().collect())
    windows = [kept.where(F.col("length") == n).select("item_id", F.explode(_runs(F.col("words"), n)).alias("w")) for n in lengths]
    if not windows:
        windows = [kept.select("item_id", F.explode(_runs(F.col("words"), WINDOW)).alias("w"))]
    every = windows[0]
    for more in windows[1:]:
        every = every.unionByName(more)
    return store(every.groupBy(F.col("w.gram").alias("gram")).agg(F.collect_set("item_id").alias("items")), "item-windows"), lengths


def _seeds(words: Column, half: int) -> Column:
    """Runs of ``half`` words of a window that is long enough to hold a whole block of them."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - half + 1), lambda i: F.array_join(F.slice(words, i, half), " "))
    return F.when(F.size(words) >= 2 * half - 1, runs).otherwise(F.array().cast("array<string>"))


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document: doc_id, text_key, n_words, n_hit, items (sorted ids as strings).

    ``n_hit`` counts the words inside any occurrence of an item's window. A null
    text has no words. Repeated rows each get a row of their own.
    """
    windows, lengths = _item_windows(items)
    halves = sorted({(n + 1) // 2 for n in lengths})
    seeds = [_seeds(F.split("gram", " "), half) for half in halves]
    none = F.array().cast("array<string>")
    seeds = windows.select(F.explode(F.concat(none, *seeds)).alias("block")).select(F.xxhash64("block").alias("seed")).distinct()
    seeds = store(seeds, "seeds")

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row"), _normal(F.col("text")).alias("normal")
    )
    # The empty block stands for the document itself, so one pass also counts the words of those without a hit.
    looked_up = F.concat(F.array(F.lit("")), *(F.regexp_extract_all("normal", F.lit(rf"(?:[^ ]++ ){{{half}}}"), F.lit(0)) for half in halves))
    # The text itself must not pass through explode, which would copy it for each block.
    cut = texts.select("doc_id", "text_key", "row", _n_words(F.col("normal")).alias("n_words"), looked_up.alias("blocks"))
    places = cut.select("doc_id", "text_key", "row", "n_words", F.explode("blocks").alias("block"))
    found = places.select("doc_id", "text_key", "row", "n_words", (F.col("block") == "").alias("itself"), F.xxhash64(F.rtrim("block")).alias("place"))
    found = found.join(small(seeds), F.expr("place = seed"), "left").where("itself or seed is not null")
    counted = found.groupBy("doc_id", "text_key", "row").agg(F.max("n_words").alias("n_words"), F.max(F.expr("not itself")).alias("candidate"))
    counted = store(counted.drop("row"), "word-counts")

    candidates = small(store(counted.where("candidate").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct(), "candidates"))
    again = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    again = again.join(candidates, F.expr("text_key = _key and doc_id <=> _id"), "left_semi")
    again = again.select("doc_id", "text_key", F.split(F.rtrim(_normal(F.col("text"))), " ").alias("words"))
    every = F.concat(_runs(F.col("words"), WINDOW), *(_runs(F.col("words"), n) for n in lengths if n != WINDOW))
    hits = again.select("doc_id", "text_key", F.explode(every).alias("w")).select("doc_id", "text_key", "w.*").join(small(windows), "gram")
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    hits = (
        hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("start", "length")).alias("places"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("_id", "_key", F.size(words).alias("n_hit"), F.array_sort("items").alias("items"))
    )
    joined = counted.join(small(store(hits, "hits")), F.expr("text_key = _key and doc_id <=> _id"), "left")
    return joined.select(
        "doc_id", "text_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document of ``documents`` stands in ``benchmark``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids,
    joined by commas) and contaminated (whether any word is hit).
    """
    hits = benchmark_hits(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of any item; all columns stay."""
    of, key = free_name(docs, "_of"), free_name(docs, "_key")
    hit = store(benchmark_hits(docs, items).where("n_hit > 0").select("doc_id", "text_key").distinct(), "contaminated").toDF(of, key)
    same = (F.xxhash64(docs["text"]) == F.col(key)) & docs["doc_id"].cast("long").eqNullSafe(F.col(of))
    return docs.join(small(hit), same, "left_anti")
