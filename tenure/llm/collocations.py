"""Word sequences that occur together more often than apart, found by growing short phrases.

Texts are cut at punctuation and line ends, and phrases of two and three words
are counted inside these pieces, separately for each language. Cutting a phrase
in two compares its frequency ``a`` with those of its parts ``l`` and ``r``:
a * a / (l * r), in millionths. A phrase scores as its lowest-scoring cut.

Counting all longer phrases of a corpus would cost more than all else here, and
nearly all of it for phrases that never reach the list. So phrases grow
best-first. A phrase of three words that starts with the words u v is at most as
frequent as u v, which bounds its score by f(u v) / f(u); the score of u v itself
has the same bound. Each pass over the texts takes the pairs with the highest
bounds and counts the phrases that begin or end with one of them. A language is
settled once its last listed phrase beats the bounds of all pairs not yet grown,
ties included.

The pairs of a pass are sent to all tasks; there are at most :data:`FRONTIER`
of them. Everything else is aggregated and joined in shuffles, and no task holds
all phrases of a language or of a word.

Defined cases: a null text has no words; a null language counts as ``und``;
repeated rows count again; a language without phrases of the least frequency has
no rows. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.tables import read, stored, whole

TOP = 2000
MIN_COUNT = 10
#: A phrase goes if a longer one that holds it is at least this frequent, in percent of its own frequency.
HELD_PERCENT = 50
#: Most pairs grown in one pass, over all languages.
FRONTIER = 200_000
#: Pairs grown in the first pass for each phrase to be listed, and how many times more in each further one.
FIRST, GROWTH = 4, 4

_BREAKS = "[.,;:!?\n-\r]"
_PHRASE = "concat_ws(' ', w1, w2, w3)"


def _pieces(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Words of each piece of text between breaks."""
    lower = F.when(F.octet_length(whole(text)) == F.length(whole(text)), F.lower(whole(text))).otherwise(
        F.translate(whole(text), ascii_uppercase, ascii_lowercase)
    )
    pieces = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.explode(F.split(lower, _BREAKS)).alias("piece"))
    bare = pieces.select("lang", F.btrim("piece", F.lit(" \t")).alias("piece")).where("piece != ''")
    return bare.select("lang", F.split("piece", "[ \t]+").alias("words"))


def _windows(pieces: DataFrame, n: int) -> DataFrame:
    """Each word with the ``n`` - 1 words after it; null beyond the end of the piece."""
    shifted = [F.slice("words", i, F.size("words")).alias(f"w{i}") for i in range(1, n + 1)]
    return pieces.select("lang", F.inline(F.arrays_zip(*shifted))).toDF("lang", *[f"w{i}" for i in range(1, n + 1)])


def _ratio(numerators: list[str], denominators: list[str]) -> Column:
    """Whole millionths of a quotient of products, exact beyond 64 bits."""
    above, below = (" * ".join(f"cast({c} as decimal(15,0))" for c in part) for part in (numerators, denominators))
    return F.expr(f"cast((1000000 * {above}) div ({below}) as long)")


def _counted(pieces: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequencies of all words, and of the pairs that have the least frequency, from one pass over the texts."""
    pairs = stored(_windows(pieces, 2).groupBy("lang", "w1", "w2").agg(F.count(F.lit(1)).alias("a")), "pair-counts")
    words = stored(pairs.groupBy("lang", "w1").agg(F.sum("a").alias("a")), "word-counts")
    return words, pairs.where((F.col("a") >= min_count) & F.col("w2").isNotNull())


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    left, right = (words.select("lang", F.col("w1").alias(w), F.col("a").alias(c)) for w, c in (("w1", "l"), ("w2", "r")))
    return pairs.join(left, ["lang", "w1"]).join(right, ["lang", "w2"]).select(
        "lang", "w1", "w2", F.lit(None).cast("string").alias("w3"), "a", "l", "r",
        _ratio(["a", "a"], ["l", "r"]).alias("score"), _ratio(["a"], ["l"]).alias("bound"),
    )


def _grown(pieces: DataFrame, batch: DataFrame, pairs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Scored phrases of three words that begin or end with a pair of ``batch``."""
    # at most FRONTIER rows
    begins = F.broadcast(batch.select("lang", "w1", "w2", F.lit(True).alias("begins")))
    ends = F.broadcast(batch.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.lit(True).alias("ends")))
    found = (
        _windows(pieces, 3).where("w3 is not null")
        .join(begins, ["lang", "w1", "w2"], "left").join(ends, ["lang", "w2", "w3"], "left")
        .where("begins or ends")
        .groupBy("lang", "w1", "w2", "w3").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_count)
    )
    first = pairs.select("lang", "w1", "w2", F.col("a").alias("l2"), F.col("l").alias("l1"))
    last = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = found.join(first, ["lang", "w1", "w2"]).join(last, ["lang", "w2", "w3"]).withColumns(
        {"s1": _ratio(["a", "a"], ["l1", "r1"]), "s2": _ratio(["a", "a"], ["l2", "r2"])}
    )
    return cuts.selectExpr(
        "lang", "w1", "w2", "w3", "a", "if(s1 <= s2, l1, l2) as l", "if(s1 <= s2, r1, r2) as r", "least(s1, s2) as score"
    )


def _surviving(pairs: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases without the pairs that a nearly as frequent longer phrase holds."""
    holders = longer.select("lang", "w1", "w2", "a").union(longer.select("lang", "w2", "w3", "a"))
    most = holders.groupBy("lang", "w1", "w2").agg(F.max("a").alias("held"))
    free = pairs.join(most, ["lang", "w1", "w2"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < HELD_PERCENT * F.col("a"))
    )
    return free.select(longer.columns).union(longer)


def _best(rows: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each language with their rank; tasks drop the others before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= n)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, min_count: int = MIN_COUNT,
    frontier: int = FRONTIER,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``n`` is the number of words of the language. Phrases are listed by score,
    frequency and then in the order of their bytes.
    """
    pieces = _pieces(docs, text, lang)
    words, frequent = _counted(pieces, min_count)
    pairs = stored(_scored_pairs(frequent, words.where(F.col("a") >= min_count)), "pairs")
    by_bound = [F.desc("bound"), F.desc("a"), F.col("w1"), F.col("w2")]
    by_score = [F.desc("score"), F.desc("a"), F.expr(_PHRASE)]

    open_langs = [r["lang"] for r in pairs.select("lang").distinct().collect()]
    grown, longer, done, step = [], [], 0, FIRST * top
    while open_langs:
        ranked = pairs.where(F.col("lang").isin(open_langs))
        stop = done + max(min(step, frontier // len(open_langs)), 1)
        batch = stored(_best(ranked, by_bound, stop + 1).where(F.col("rank") > done), "frontier")
        grown.append(batch.where(F.col("rank") <= stop))
        longer.append(stored(_grown(pieces, grown[-1], pairs, words, min_count), "phrases"))
        known = _surviving(reduce(DataFrame.union, grown), reduce(DataFrame.union, longer).distinct())
        last = _best(known, by_score, top).where(F.col("rank") == top).select("lang", F.col("score").alias("least"), F.col("a").alias("least_a"))
        ahead = batch.where(F.col("rank") == stop + 1).join(last, "lang", "left").where(
            "least is null or (bound, a) >= (least, least_a)"
        )
        open_langs, done = [r["lang"] for r in ahead.select("lang").collect()], stop
        step *= GROWTH
    if not grown:
        known = pairs.drop("bound")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return _best(known, by_score, top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.expr(_PHRASE).alias("phrase"), "a", "l", "r", "n", "score"
    )


def phrase_list(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(read(spark, folder, "documents"))
