"""Finding benchmark questions in a corpus, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import settle

# Private-use characters stand for the typed slots: a number, a name, a unit. The last joins the parts of a number.
_NUMBER, _NAME, _UNIT, _POINT = "\ue000", "\ue001", "\ue002", "\ue003"
_OWN = f"{_NUMBER}-{_POINT}"
_SLOTS = f"[{_NUMBER}{_NAME}{_UNIT}]"
_UNITS = "mm|cm|m|km|in|ft|miles?|mg|g|kg|lbs?|ml|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|km/h|mph|dollars?|euros?|percent"
#: Scripts written without spaces; each of their characters counts as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Shorter items say too little to be searched for.
SHORTEST_ITEM = 3
#: A benchmark's windows are broadcast up to this count (16 bytes each), and joined by a shuffle beyond it.
BROADCAST_WINDOWS = 1_000_000


def _tokens(text: Column, keep_values: bool = False) -> Column:
    """The words of a text with numbers and units replaced by typed slots.

    With ``keep_values`` each slot is followed by the value it replaces; the words keep their positions.
    """
    value = "$0" if keep_values else ""
    text = F.regexp_replace(text, r"(?<=\p{Nd})[.,](?=\p{Nd})", _POINT)
    text = F.regexp_replace(text, rf"(?<=\p{{Nd}} ?)(?i:{_UNITS})(?![\p{{L}}\p{{M}}])", " " + _UNIT + value)
    text = F.regexp_replace(text, rf"\p{{Nd}}[\p{{Nd}}{_POINT}]*", f" {_NUMBER}{value} ")
    text = F.regexp_replace(text, _UNSPACED, " $0 ")
    return F.array_remove(F.split(text, rf"[^\p{{L}}\p{{M}}\p{{N}}{_OWN}]+"), "")


def _free(text: Column) -> Column:
    """A text without the characters that stand for slots."""
    return F.regexp_replace(text, f"[{_OWN}]", " ")


def _folded(text: Column) -> Column:
    """A text in one case: what upper and lower case spell differently is spelled alike."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _item_words(items: DataFrame) -> DataFrame:
    """Add ``words``, an item's words with typed slots and their values.

    A word is a name if it has a capital after a lower-case word or a comma, and then also
    wherever else it has one, such as at the start of a sentence.
    """
    marked = F.regexp_replace(_free(F.col("text")), r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}\p{M}]*", _NAME + "$0")
    marked = items.withColumn("marked", _tokens(marked, True))
    names = marked.withColumn("names", F.filter("marked", lambda w: w.startswith(_NAME)))
    return names.withColumn("words", F.transform("marked", lambda w: F.when(F.array_contains("names", F.concat(F.lit(_NAME), w)), F.concat(F.lit(_NAME), w))
                                                 .otherwise(w))).drop("marked", "names")


def _typed(words: str) -> Column:
    """Words with values as they are compared: a slot by its type, a word in one case."""
    return F.transform(words, lambda w: F.when(w.rlike(f"^{_SLOTS}"), F.substring(w, 1, 1)).otherwise(_folded(w)))


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """One row per window of each item: ``window`` (a hash), ``names`` (a bit for each place of a name), place and words.

    Any word of a document may stand for a name. A window of slots alone would fit almost
    everywhere, so its names are compared as words.
    """
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    rows = (_item_words(items).select("item_id", F.xxhash64("text").alias("item_text"), "words", F.explode(starts).alias("item_at"))
            .select("item_id", "item_text", "item_at", F.slice("words", F.col("item_at") + 1, size).alias("item_words"))
            .withColumn("bare", F.forall("item_words", lambda w: w.rlike(f"^{_SLOTS}")))
            .withColumn("item_words", F.when(F.col("bare"), F.transform("item_words", lambda w: F.ltrim(w, F.lit(_NAME)))).otherwise(F.col("item_words")))
            .withColumn("typed", _typed("item_words")))
    names = sum((F.when(F.col("typed")[i] == _NAME, 1 << i).otherwise(0) for i in range(size)), F.lit(0))
    window = F.xxhash64(*[F.xxhash64(F.col("typed")[i]) for i in range(size)])
    return rows.select("item_id", "item_text", "item_at", "item_words", names.alias("names"), window.alias("window"))


def _doc_windows(docs: DataFrame, words: Column, size: int, names: list[int], *columns: str) -> DataFrame:
    """Every window of each document (``at``, ``window``), once for each set of places where items have names.

    The hashes of the words are made once; windows are put together from them row by row.
    """
    hashed = docs.select(*columns, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(0), F.size("hashes") - size))
    placed = hashed.select(*columns, "hashes", F.explode_outer(starts).alias("at")).where("at is not null")
    name = F.xxhash64(F.lit(_NAME))
    windows = [F.xxhash64(*[name if places >> i & 1 else F.get("hashes", F.col("at") + i) for i in range(size)]) for places in names]
    return placed.select(*columns, "at", (windows[0] if len(windows) == 1 else F.explode(F.array(*windows))).alias("window"))


def _occurrences(matched: DataFrame, size: str) -> DataFrame:
    """Give every matched window the occurrences of its item that it may belong to, as ``part``.

    Windows of one occurrence lie equally far from their places in the item, but for words put
    in or left out. Distances are therefore gathered in overlapping spans as wide as the item is
    long: two occurrences never share a span. Part 0 is the whole document. A window that fits
    several places of the item takes the one whose distance most other windows have.
    """
    texts = ["doc_id", "item_id", "doc_text", "item_text"]
    matched = matched.withColumn("distance", F.col("at") - F.col("item_at"))
    votes = matched.withColumn("votes", F.count("*").over(Window.partitionBy(*texts, "distance")))
    order = Window.partitionBy(*texts, "at").orderBy(F.desc("votes"), "distance")
    half = F.greatest(F.lit(1), F.floor(F.col(size) / 2))
    span = F.floor(F.col("distance") / half)
    parts = [F.xxhash64("doc_text", "item_text", span - i) for i in (0, 1)]
    return (votes.withColumn("turn", F.row_number().over(order)).where("turn = 1")
            .withColumn("part", F.explode(F.array(F.lit(0).cast("long"), *parts))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 5, similarity: float = 0.8,
                         consistency: float = 0.8) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold a benchmark item (``item_id``, ``text``).

    Both are cut into windows of ``window`` words, in which numbers and units count by their
    type and any word may stand where the item has a name; upper and lower case are alike. A
    pair counts if the document has ``similarity`` or more of the item's different windows, and
    if its slots are filled consistently: the value most often standing for each of the item's
    values must make up ``consistency`` of the slots, either in one occurrence that has
    ``similarity`` of the windows by itself or over all matched windows. Other names than the item's own need a capital, unless the passage has none at all. Returns
    ``doc_id``, ``item_id``, ``similarity``, ``consistency`` (1 for an item without slots) and
    ``same_values``, whether all values of an occurrence are the item's own.

    Items of fewer words than a window are searched whole and must have their own values; those
    below ``SHORTEST_ITEM`` words match nothing. Scripts without spaces count by character. Null
    texts and null ids match nothing. Rows that share an id count as one text. Other columns are
    not read.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).dropna()
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).dropna().distinct()
    items = settle(items.withColumn("length", F.least(F.size(_tokens(_free(F.col("text")))), F.lit(window))))
    lengths = {r[0] for r in items.select("length").distinct().collect() if r[0] >= SHORTEST_ITEM}
    found = _find_items(docs, items.where(F.col("length") == window), window, similarity, consistency)
    for length in sorted(lengths - {window}):
        found = found.union(_find_items(docs, items.where(F.col("length") == length), length, similarity, consistency).where("same_values"))
    return found


def _find_items(docs: DataFrame, items: DataFrame, window: int, similarity: float, consistency: float) -> DataFrame:
    """The search with windows of one length."""
    theirs = settle(_item_windows(items, window))
    names = sorted(r[0] for r in theirs.select("names").distinct().collect()) or [0]
    wanted = settle(theirs.select("item_id", "window").distinct())
    small = wanted.count() <= BROADCAST_WINDOWS
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("size"))
    near = settle(_doc_windows(docs, _tokens(_folded(_free(F.col("text")))), window, names, "doc_id")
                  .join(F.broadcast(wanted) if small else wanted, "window")
                  .groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("shared"))
                  .join(sizes, "item_id").where(F.col("shared") >= similarity * F.col("size"))
                  .select("doc_id", "item_id", "size", (F.col("shared") / F.col("size")).alias("similarity")))

    held = settle(docs.join(near, "doc_id", "left_semi").select("doc_id", F.xxhash64("text").alias("doc_text"), _tokens(_free(F.col("text")), True).alias("words")))
    ours = (_doc_windows(held, _typed("words"), window, names, "doc_id", "doc_text", "words")
            .select("doc_id", "doc_text", "at", "window", F.slice("words", F.col("at") + 1, window).alias("doc_words")))
    matched = _occurrences(ours.join(near, "doc_id").join(theirs.drop("names"), ["item_id", "window"]), "size")
    pair = ["doc_id", "item_id", "similarity"]
    whole = settle(matched.groupBy(*pair, "size", "part").agg(F.count_distinct("window").alias("shared"))
                   .where((F.col("part") == 0) | (F.col("shared") >= similarity * F.col("size"))).select("doc_id", "item_id", "part"))
    capital = r"^\p{Lu}"
    slots = (matched.join(whole, ["doc_id", "item_id", "part"]).withColumn("cased", F.exists("doc_words", lambda w: w.rlike(capital)))
             .select(*pair, "part", "cased", F.explode_outer(F.filter(F.arrays_zip("item_words", "doc_words"), lambda s: s.item_words.rlike(f"^{_SLOTS}"))).alias("slot"))
             .select(*pair, "part", "cased", _folded(F.col("slot.item_words")).alias("theirs"),
                     F.col("slot.item_words").startswith(_NAME).alias("name"), F.col("slot.doc_words").alias("word"))
             .withColumn("ours", _folded(F.when(F.col("name"), F.concat(F.lit(_NAME), "word")).otherwise(F.col("word"))))
             .withColumn("fits", ~F.col("name") | F.col("word").rlike(capital) | (F.col("ours") == F.col("theirs"))))
    agreed = (slots.groupBy(*pair, "part", "theirs", "ours")
              .agg(F.count("theirs").alias("count"), F.count_if("fits").alias("fitting"), F.bool_or("cased").alias("cased"))
              .groupBy(*pair, "part", "theirs")
              .agg(F.max("count").alias("most"), F.max("fitting").alias("most_fitting"), F.sum("count").alias("all"),
                   F.bool_or("cased").alias("cased"), F.bool_and(F.col("theirs") == F.col("ours")).alias("same"))
              .groupBy(*pair, "part")
              .agg(F.when(F.bool_or("cased"), F.sum("most_fitting")).otherwise(F.sum("most")).alias("most"), F.sum("all").alias("all"),
                   F.coalesce(F.bool_and("same"), F.lit(True)).alias("same_values")))
    return (agreed.withColumn("consistency", F.when(F.col("all") > 0, F.col("most") / F.col("all")).otherwise(1.0))
            .groupBy(*pair).agg(F.max("consistency").alias("consistency"), F.bool_or("same_values").alias("same_values"))
            .where(F.col("consistency") >= consistency))
