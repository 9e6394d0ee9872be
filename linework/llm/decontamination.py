"""Passages of benchmark items in training documents, by a positional inverted index.

Every item is a set of word windows. For each window its rarest terms in the corpus are chosen, and the
index stores where documents hold these terms: a posting per occurrence. The posting list of the rarest term
is intersected with those of the others, shifted by their distance in the window, so frequent words cost
nothing as long as a window has a rare one. What is left is compared word by word with the document.
Everything is made of joins and built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import whole_text
from linework.operators.lookup import join_broadcast_inner, sized_broadcast
from linework.session import materialize

#: What separates words: ASCII characters other than digits and (lower-cased) letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text in order, with A to Z lower-cased and other letters as they are."""
    # ``lower`` also changes letters beyond ASCII, but is much faster where there are none.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_windows(items: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window_id, terms) of all items, and which item has which (window_id, item_id)."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), text_words(whole_text("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = rows.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
    cut = materialize(cut.select("item_id", F.slice("words", F.col("start"), size).alias("terms")).distinct())
    windows = materialize(cut.groupBy("terms").agg(F.count("*").alias("items")).select(
        F.monotonically_increasing_id().alias("window_id"), "terms"))
    return windows, cut.join(windows, "terms").select("window_id", "item_id")


def rarest_terms(windows: DataFrame, docs: DataFrame, count: int) -> DataFrame:
    """``windows`` that can occur, each with its ``count`` rarest different terms as ``rare``: an array of
    (documents' occurrences, place in the window, term), rarest first."""
    places = windows.select("window_id", F.posexplode("terms").alias("place", "term"))
    places = places.groupBy("window_id", "term").agg(F.min("place").alias("place"))
    used = places.select("term").distinct()
    terms = docs.select(F.explode("words").alias("term")).join(sized_broadcast(used), "term", "left_semi")
    frequency = materialize(terms.groupBy("term").agg(F.count("*").alias("occurrences")))
    known = places.join(frequency, "term", "left")  # at most one row per word of a window
    rare = known.groupBy("window_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("occurrences", "place", "term"))), 1, count).alias("rare"),
        F.count("occurrences").alias("found"), F.count("*").alias("different"))
    return windows.join(rare.where("found = different"), "window_id").select("window_id", "terms", "rare")


def shifted_intersection(postings: DataFrame, windows: DataFrame, count: int, slack: int) -> DataFrame:
    """Where the rare terms of windows stand together: doc_id, window_id, start, exact.

    ``exact`` tells whether each stands in its very place; otherwise it is up to ``slack`` words off.
    Neighbouring windows mostly share their rare terms, so these are looked up once for all of them.
    """
    # A rare term and its distance from the rarest one.
    others = F.transform(F.slice("rare", 2, count), lambda t: F.struct(
        t["term"].alias("term"), (t["place"] - F.col("rare")[0]["place"]).alias("distance")))
    keyed = windows.select("window_id", F.col("rare")[0]["term"].alias("term"), F.col("rare")[0]["place"].alias("place"),
                           others.alias("others"))
    anchors = keyed.select("term", "others").distinct()
    found = join_broadcast_inner(postings, anchors, "term").withColumn("exact", F.lit(True))
    for k in range(count - 1):
        other = F.get("others", F.lit(k))
        done = found.where(F.size("others") <= k)
        shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift")
        wanted = found.where(F.size("others") > k).select("*", shifts).select(
            "doc_id", "term", "position", "others", (F.col("exact") & (F.col("shift") == 0)).alias("exact"),
            other["term"].alias("other_term"), (F.col("position") + other["distance"] + F.col("shift")).alias("other_position"))
        there = postings.select("doc_id", F.col("term").alias("other_term"), F.col("position").alias("other_position"))
        met = wanted.join(there, ["doc_id", "other_term", "other_position"]).select(found.columns)
        found = done.unionByName(met)
    spots = found.groupBy("doc_id", "term", "others", "position").agg(F.max("exact").alias("exact"))
    return join_broadcast_inner(spots, keyed, ["term", "others"]).select(
        "doc_id", "window_id", (F.col("position") - F.col("place")).alias("start"), "exact")


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the ``spans`` (start, length), sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (state["words"] + end - F.greatest(state["end"], F.least(end, span["start"]))).alias("words"))

    return F.aggregate(spans, start, add, lambda state: state["words"])


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, rare: int = 3, slack: int = 2,
                  text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, spans, item_ids, near_item_ids.

    A window is ``size`` consecutive words of an item (item_id, text), or all words of a shorter one. ``spans``
    are the occurrences of windows (start and length in words), ``n_hit`` the words they cover and ``item_ids``
    (text, sorted, each once) the items they come from. ``near_item_ids`` are other items that have a window of at
    least ``rare`` different words whose ``rare`` rarest stand in the document at most ``slack`` words off their places.

    Null or empty texts have no words. Rows that share a doc_id are compared each by its own text, but share
    their near items. Items without an id cover words but are not listed; no rows give no rows.
    """
    words = docs.select("doc_id", text_words(whole_text(text_column)).alias("words"))
    windows, members = item_windows(items, size)
    windows = materialize(rarest_terms(windows, words, rare))
    terms = windows.select(F.explode("rare.term").alias("term")).distinct()
    postings = materialize(join_broadcast_inner(
        words.select("doc_id", F.posexplode("words").alias("position", "term")), terms, "term"))
    spots = materialize(shifted_intersection(postings, windows, rare, slack))

    # At most one candidate per word and window of a document.
    candidates = join_broadcast_inner(spots.where("exact"), windows.select("window_id", "terms"), "window_id")
    candidates = candidates.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.size("terms").alias("length"), "window_id", "terms"))).alias("candidates"))
    # Texts are shuffled at most once, as they are, and never sorted. The array of one element keeps Catalyst from
    # splitting a text again for every use of ``words``.
    candidates = candidates.hint("shuffle_hash")
    own = docs.select("doc_id", whole_text(text_column).alias("text")).join(
        candidates, docs["doc_id"].eqNullSafe(candidates["doc_id"]), "left").select(docs["doc_id"], "text", "candidates")
    own = own.select("doc_id", "candidates", F.inline(F.array(F.struct(text_words(F.col("text")).alias("words")))))
    found = F.filter("candidates", lambda c: F.slice("words", c["start"] + 1, c["length"]) == c["terms"])
    checked = own.select("doc_id", F.size("words").alias("n_words"),
                         F.coalesce(F.transform(found, lambda c: c.dropFields("terms")), F.array()).alias("found"))
    return with_items(materialize(checked.withColumn("row", F.monotonically_increasing_id())), spots, windows, members, rare)


def with_items(checked: DataFrame, spots: DataFrame, windows: DataFrame, members: DataFrame, rare: int) -> DataFrame:
    """The result rows: ``checked`` with the items of the windows found in it and near it."""
    hits = checked.select("row", F.explode(F.array_distinct("found.window_id")).alias("window_id"))
    hits = join_broadcast_inner(hits, members, "window_id").groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    clear = windows.where(F.size("rare") >= rare).select("window_id")
    near = join_broadcast_inner(spots.where("not exact").select("doc_id", "window_id").distinct(), clear, "window_id")
    near = join_broadcast_inner(near, members, "window_id").groupBy(F.col("doc_id").alias("near_id")).agg(
        F.array_sort(F.collect_set("item_id")).alias("near"))
    none = F.array().cast("array<string>")
    item_ids = F.coalesce("item_ids", none)
    return checked.join(hits, "row", "left").join(near, F.col("doc_id").eqNullSafe(F.col("near_id")), "left").select(
        "doc_id", F.col("n_words").cast("long"), covered_words(F.col("found")).cast("long").alias("n_hit"),
        F.transform("found", lambda c: c.dropFields("window_id")).alias("spans"), item_ids.alias("item_ids"),
        F.array_except(F.coalesce("near", none), item_ids).alias("near_item_ids"))
