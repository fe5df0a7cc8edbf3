"""Quality rules for documents, with a verdict on the host they come from.

Each document gets a few counts from its whole text and fails when it is too
short or mostly repeats itself. A host (the document's ``source``) is judged by
the share of its documents that fail. A host with few documents says little
about itself, so its rate is shrunk towards the corpus: the rates of all hosts
give a beta prior (by their mean and variance), and the host is rejected when
its posterior failure rate is above a limit. Documents of rejected hosts go,
whatever their own counts say.

Everything is DataFrame expressions. Host totals are partial sums, so a host
with a third of all documents costs no task more than any other.

Defined cases: a null or empty text has no words and fails. A null host gives
no evidence, so its documents are judged by their own counts alone. Repeated
rows are separate documents. An empty table gives an empty result. Columns of
the input that have the name of a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.tables import SPACES, read, stored, whole

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of :data:`COUNTS`, each a long.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the text. Windows are hashed; in a text where two
    hashes are equal, they are sorted together with their positions: one long
    holds the hash in its upper bits and, in as many lower bits as the text
    needs, the position.
    """
    t = whole(text)
    bare = F.btrim(t, F.lit(SPACES))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    out = (
        df.withColumn("__words", F.when(bare == "", F.array().cast("array<string>"))
                      .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")))
        .withColumn("__lines", lines)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .drop("__lines")
        .withColumn("__bits", F.ceil(F.log2(F.col("n_words") + 2)).cast("int"))
    )
    pairs = "zip_with(__hashes, slice(__hashes, 2, size(__hashes)), (a, b) -> xxhash64(a, b))"
    windows = F.expr(
        "if(n_words < 3, cast(array() as array<bigint>), slice("
        f"zip_with({pairs}, slice(__hashes, 3, size(__hashes)), (a, b) -> xxhash64(a, b)), 1, size(__hashes) - 2))"
    )
    placed = F.expr(
        "if(size(array_distinct(__windows)) = size(__windows), cast(array() as array<bigint>), "
        "sort_array(transform(__windows, (x, i) -> shiftleft(x, __bits) + i)))"
    )
    neighbours = "zip_with(__placed, slice(__placed, 2, size(__placed)), (a, b) -> if(shiftright(a ^ b, __bits) = 0, {}, null))"
    repeated = F.expr(
        f"sort_array(transform(array_compact(array_union({neighbours.format('a')}, {neighbours.format('b')})), "
        "x -> x & (shiftleft(1L, __bits) - 1)))"
    )
    covered = F.expr(
        "aggregate(transform(__repeated, (p, i) -> least(3L, coalesce(get(__repeated, i + 1) - p, 3L))), "
        "0L, (total, x) -> total + x)"
    )
    return (
        out.withColumn("__hashes", F.transform("__words", lambda x: F.xxhash64(x)))
        .withColumn("__windows", windows)
        .withColumn("__placed", placed)
        .withColumn("__repeated", repeated)
        .withColumn("n_repeat_words", covered)
        .drop("__words", "__bits", "__hashes", "__windows", "__placed", "__repeated")
    )


def base_failed(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT) -> Column:
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )


def host_rates(counted: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host with a name.

    The beta prior has the mean of the hosts' rates; its weight, in documents,
    follows from their variance and lies between 1 and 10,000.
    """
    hosts = counted.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("__host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var")).first()
    mean, var = prior["mean"] or 0.0, prior["var"] or 0.0
    weight = min(max(mean * (1 - mean) / var - 1, 1.0), 1e4) if var > 0 else 1e4
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge(
    counted: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to documents that carry ``base_failed``."""
    hosts = host_rates(counted, host).select("__host", "host_rate")
    return (
        counted.drop("host_rate", "kept")
        .join(hosts, F.col(host) == F.col("__host"), "left")
        .drop("__host")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))
    )


def filter_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with the columns they came with.

    The texts are counted twice, once for the hosts and once to decide, so that
    no text is written or shuffled. Asking for the row's place keeps the
    optimizer from moving the filter below the counts, where it would repeat
    them for every mention.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    counted = text_counts(docs.select(row, F.col(text).alias("__text"), F.col(host).alias("__source")), "__text")
    decided = counted.select(
        "__row", "__source", base_failed().alias("base_failed"), F.monotonically_increasing_id().alias("__place")
    )
    return judge(decided, "__source").where("kept and __place >= 0").select("__row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    counted = text_counts(docs).withColumn("base_failed", base_failed()).drop("text")
    return judge(stored(counted, "quality")).select("doc_id", *COUNTS, "base_failed", "kept", "host_rate")
