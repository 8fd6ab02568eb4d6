"""Find benchmark passages in documents through a positional inverted index.

The index lists, per term, the documents and word positions that hold it. Only
the terms that a search starts from are listed: the rarest of each benchmark
window, by their number of occurrences in the whole corpus. A window can only
occur where the lists of its rarest terms, each moved back by the term's place
in the window, hold the same position. Those few places are then compared word
for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.rows import numbered
from bourse.session import broadcast_if_small, stored

#: Characters between words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Sides below this many rows of a few words each are broadcast.
SMALL_ROWS = 1_000_000


def raw_words(text: Column) -> Column:
    """The words of a text as written: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text): (window_id, words, items).

    A window is ``window`` consecutive words; shorter texts are one window,
    texts without words none. ``items`` lists the item ids as strings.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"),
                         raw_words(lower_ascii(F.col("text"))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    each = words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start") + 1, F.lit(window)).alias("words"))
    return each.groupBy("words").agg(F.collect_set("item").alias("items")).select(
        F.xxhash64("words").alias("window_id"), "words", "items")


def rarest_terms(windows: DataFrame, documents: DataFrame, terms: int = 2) -> DataFrame:
    """The ``terms`` places of each window whose words are rarest in the corpus.

    Returns (term, window_id, place, parts), parts being the number of places
    chosen. Windows with a word that no document holds are left out.
    """
    places = windows.select("window_id", F.posexplode("words").alias("place", "term"))
    wanted = broadcast_if_small(places.select("term").distinct(), SMALL_ROWS)
    counts = (
        documents.select(F.explode(raw_words(lower_ascii(F.col("text")))).alias("term"))
        .join(wanted, "term").groupBy("term").count()
    )
    rank = Window.partitionBy("window_id")
    return (
        places.join(counts, "term", "left")
        .withColumn("known", F.min(F.col("count").isNotNull()).over(rank)).where("known")
        .withColumn("rank", F.row_number().over(rank.orderBy("count", "term", "place")))
        .withColumn("parts", F.least(F.lit(terms), F.max("place").over(rank) + 1))
        .where(F.col("rank") <= terms)
        .select("term", "window_id", "place", "parts")
    )


def positional_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the given terms in (doc_id, text)."""
    return (
        documents.select("doc_id", F.posexplode(raw_words(lower_ascii(F.col("text")))).alias("position", "term"))
        .join(broadcast_if_small(terms.select("term").distinct(), SMALL_ROWS), "term")
        .select("term", "doc_id", "position")
    )


def phrase_candidates(index: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """Places (doc_id, window_id, start) where all chosen terms of a window meet.

    With ``slack`` the terms may lie up to that many words further apart than
    in the window, which gives proximity matches instead of phrases.
    """
    lists = index.join(broadcast_if_small(terms, SMALL_ROWS), "term").select(
        "doc_id", "window_id", "parts", "place", (F.col("position") - F.col("place")).alias("start"))
    if slack == 0:
        met = lists.where("start >= 0").groupBy("doc_id", "window_id", "start").agg(
            F.size(F.collect_set("place")).alias("n"), F.first("parts").alias("parts"))
        return met.where("n = parts").select("doc_id", "window_id", "start")
    near = Window.partitionBy("doc_id", "window_id").orderBy("start").rangeBetween(-slack, 0)
    return (
        lists.withColumn("n", F.size(F.collect_set("place").over(near)))
        .where("n = parts").select("doc_id", "window_id", "start").distinct()
    )


def proximity_matches(documents: DataFrame, items: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """Places (doc_id, item, start) whose rarest terms of an item lie close together."""
    windows = stored(phrase_windows(items, window), "benchmark-windows")
    terms = stored(rarest_terms(windows, documents), "benchmark-terms")
    found = phrase_candidates(positional_index(documents, terms), terms, slack)
    return found.join(windows.drop("words"), "window_id").select(
        "doc_id", F.explode("items").alias("item"), "start").distinct()


def _covered(spans: Column) -> Column:
    """Words covered by sorted spans (start, words, ..) that may overlap."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + F.size(span["words"])
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["n"] + F.greatest(F.lit(0), end - F.greatest(span["start"], seen["end"]))).alias("n"))

    return F.aggregate(spans, none, add, lambda seen: seen["n"])


def contaminated_documents(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents of (doc_id, text) that hold a window of ``items`` (item_id, text).

    Returns doc_id, n_hit (words inside any occurrence), items (sorted ids, as
    strings, of the items found) and spans (start, words). Null and empty
    texts hold nothing, and rows without doc_id give no row. Rows that share a
    doc_id count as one document whose hits are those of its most affected
    row. Other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    windows = stored(phrase_windows(items, window), "benchmark-windows")
    terms = stored(rarest_terms(windows, documents), "benchmark-terms")
    index = stored(positional_index(documents, terms), "positional-index")
    places = stored(phrase_candidates(index, terms), "benchmark-places")
    spans = places.join(broadcast_if_small(windows, SMALL_ROWS), "window_id").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "words", "items"))).alias("spans"))
    some = documents.join(broadcast_if_small(places.select("doc_id").distinct(), SMALL_ROWS), "doc_id", "left_semi")
    texts = some.select("doc_id", F.array(raw_words(lower_ascii(F.col("text")))).alias("texts"))
    same = F.flatten(F.transform("texts", lambda words: F.filter(
        "spans", lambda s: F.slice(words, s["start"] + 1, F.size(s["words"])) == s["words"])))
    return (
        texts.join(spans, "doc_id").select("doc_id", same.alias("spans")).where("size(spans) > 0")
        .select("doc_id", _covered(F.col("spans")).cast("long").alias("n_hit"),
                F.sort_array(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"])))).alias("items"),
                F.transform("spans", lambda s: F.struct(s["start"], s["words"])).alias("spans"))
        .groupBy("doc_id").agg(F.max_by(F.struct("n_hit", "items", "spans"), "n_hit").alias("r"))
        .select("doc_id", "r.*")
    )


def contamination_report(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``documents`` with its word count and what it holds of ``items``.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item
    ids, joined by commas) and contaminated (n_hit above 0). Each row is judged by
    itself, also if it has no id or shares one.
    """
    rows = numbered(documents.select("doc_id", "text"))
    found = contaminated_documents(rows.select(F.col("row_id").alias("doc_id"), "text"), items, window)
    found = found.withColumnRenamed("doc_id", "row_id")
    counted = rows.select("row_id", "doc_id", F.size(raw_words(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, "row_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
