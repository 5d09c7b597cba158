"""Rule counts of a text and a likelihood-ratio filter against trusted text.

Token n-grams are hashed into a fixed number of buckets. Two multinomials over
the buckets are counted, one on trusted documents and one on the whole corpus.
A document's score is the mean log ratio of the two over its n-grams: near or
above zero for text like the trusted one, far below for markup remains, noise
and other matter that trusted text lacks. Every document is judged by the same
fixed threshold. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrays import let

SPACE = r"[ \t-\r]+"
TOKEN = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOLS = r"[#*$%&|<>]"
BLANKS = " \t\n\x0b\x0c\r"
BUCKETS = 1 << 14


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(found: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the list.

    Windows are told apart by hashes of 64 bits, less those that number the words.
    """
    mask = F.pow(F.lit(2), F.ceil(F.log2(F.size(found)))).cast("long") - 1

    def count(hashes: Column, mask: Column) -> Column:
        # Hash above, place below: equal windows are neighbours once sorted.
        packed = F.sort_array(F.transform(hashes, lambda h, at: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(at)))

        def twice(s: Column, e: Column, k: Column) -> Column:
            above = e.bitwiseOR(mask)
            near = F.coalesce(F.get(s, k + 1).bitwiseOR(mask) == above, F.lit(False))
            return near | F.coalesce(F.get(s, k - 1).bitwiseOR(mask) == above, F.lit(False))

        places = let(
            packed,
            lambda s: F.sort_array(
                F.transform(F.filter(s, lambda e, k: twice(s, e, k)), lambda e: e.bitwiseAND(mask))
            ),
        )
        # Each window adds what the next one doesn't cover.
        return let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - at, F.lit(size)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    windows = F.slice(
        F.transform(found, lambda _, at: F.xxhash64(*[F.get(found, at + k) for k in range(size)])),
        1,
        F.greatest(F.size(found) - (size - 1), F.lit(0)),
    )
    return F.when(F.size(found) <= size, F.lit(0).cast("long")).otherwise(
        let(
            windows,
            lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
                let(mask, lambda m: count(hashes, m))
            ),
        )
    )


def rule_counts(text: Column) -> Column:
    """Word, symbol, repeated-line and repeated-word counts of a text.

    Words are runs without ASCII white space, characters are code points. A
    null text counts as one without words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    by_word = let(
        words(text),
        lambda found: F.struct(F.size(found).alias("n"), repeated_words(found).alias("repeated")),
    )
    return F.struct(
        by_word.alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit("[ \t-\r]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
    )


def gram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The buckets of a text's tokens and pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return let(
        tokens,
        lambda found: F.transform(
            found,
            lambda token, at: F.struct(
                F.pmod(F.xxhash64(token), F.lit(buckets)).cast("int").alias("one"),
                F.pmod(F.xxhash64(token, F.get(found, at + 1)), F.lit(buckets)).cast("int").alias("two"),
            ),
        ),
    )


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``weights``: per bucket the log ratio of trusted to corpus share.

    Counts cover every document of ``docs``. ``trusted`` holds the ``doc_id`` of
    a bounded number of them and is sent to all tasks.
    """
    flagged = docs.join(F.broadcast(trusted.select("doc_id").distinct().withColumn("good", F.lit(1))), "doc_id", "left")
    grams = flagged.select("good", F.explode(gram_buckets(F.col("text"), buckets)).alias("gram"))
    counts = (
        grams.select("good", F.explode(F.array("gram.one", "gram.two")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("n_good"))
    )
    every = docs.sparkSession.range(buckets).join(F.broadcast(counts), F.col("id") == F.col("bucket"), "left")
    rows = every.agg(
        F.sort_array(F.collect_list(F.struct("id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_good"))))).alias("rows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("n_good"), F.lit(0)).alias("n_good"),
    )

    def share(row: Column, count: str) -> Column:
        return F.log((row[count] + 1) / (F.col(count) + buckets))

    return rows.select(F.transform("rows", lambda r: share(r, "n_good") - share(r, "n")).alias("weights"))


def verdict(
    docs: DataFrame,
    trusted: DataFrame,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    least_score: float = -0.5,
) -> Column:
    """A column over ``docs`` with the counts, ``score``, ``base_failed`` and ``kept``.

    A document is kept if it has enough words, few enough in repeated windows,
    and a mean log ratio of at least ``least_score`` per n-gram. Null and empty
    texts have no words and score 0; repeated rows count and are judged one by
    one. Without any trusted document only the rules decide.
    """
    # One number per bucket, however large the corpus; the plan carries them as a constant.
    numbers = bucket_weights(docs.select("doc_id", "text"), trusted).first()["weights"]
    weights = F.split(F.lit(" ".join(f"{n:.4f}" for n in numbers)), " ").cast("array<double>")

    def mean_weight(grams: Column) -> Column:
        total = let(
            weights,
            lambda w: F.aggregate(grams, F.lit(0.0), lambda t, gram: t + F.get(w, gram["one"]) + F.get(w, gram["two"])),
        )
        return F.when(F.size(grams) == 0, 0.0).otherwise(total / (2 * F.size(grams)))

    def judged(found: Column) -> Column:
        n, repeated, score = found["counts"]["words"]["n"], found["counts"]["words"]["repeated"], found["score"]
        failed = (n < least_words) | (100 * repeated > most_repeated_percent * n)
        return F.struct(
            n.cast("long").alias("n_words"),
            *[found["counts"][c].cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (score >= least_score)).alias("kept"),
            score.alias("score"),
        )

    text = F.col("text")
    return let(
        F.struct(rule_counts(text).alias("counts"), let(gram_buckets(text), mean_weight).alias("score")), judged
    )


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of ``verdict``; other columns are not read."""
    return docs.select("doc_id", verdict(docs, trusted).alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the verdict keeps, with all their columns."""
    return docs.where(verdict(docs, trusted)["kept"])


def trusted_documents(labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``doc_id`` of at most ``most`` documents labelled good and harmless.

    The bound keeps the list small enough to send to every task; which ones are
    taken depends on a hash of their ids alone.
    """
    good = labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
