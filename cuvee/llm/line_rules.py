"""Quality rules: counts of each text, and lines that a whole host repeats.

A line such as a licence or a menu says nothing about the document that it stands in. Lines
are normalised and hashed, and for every host the distinct documents with each line are
counted. Lines in more than ``most`` of them are removed, and a document that keeps less
than ``least_left`` of its words is rejected as depleted. Before that, the base rules reject
texts that are short or consist mainly of repeated phrases.

Defined cases: documents of one host with the same text count once, so copies don't make
their lines common; lines are compared in lower case, with numbers as 0 and white space
reduced; blank lines are never counted or removed. Null texts are empty and fail the base
rules; a null host is a host of its own. Repeated rows each get the same result, and rows that
share a doc_id are judged apart. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.text import SPACE_RUN, SPACES, filled, let, word_count, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3              # words in a phrase
LEAST_WORDS = 50
MOST_REPEATED = 0.5     # share of words in repeated phrases
MOST_DOCUMENTS = 20     # of one host that may have the same line
LEAST_LEFT = 0.5        # share of words outside common lines


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_lines(text: Column) -> Column:
    return F.split(filled(text), "\n")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(F.filter(text_lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(text: Column, window: int = WINDOW) -> Column:
    """Words that lie in a phrase of ``window`` words found twice or more in the text.

    Phrase hashes are sorted with their positions, which brings equal ones together; texts
    without a repeated phrase are told before that by their number of distinct hashes.
    """
    def covered(phrases: Column) -> Column:
        by_hash = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(placed: Column) -> Column:
            def has_equal(p: Column, at: Column) -> Column:
                return (F.coalesce(F.get(placed, at - 1)["h"] == p["h"], F.lit(False))
                        | F.coalesce(F.get(placed, at + 1)["h"] == p["h"], F.lit(False)))
            found = F.filter(placed, has_equal)
            return F.size(F.array_distinct(F.flatten(F.transform(
                found, lambda p: F.sequence(p["i"], p["i"] + (window - 1))))))
        return let(by_hash, again)

    def phrases(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - window),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(window)]))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.when(F.size(h) <= window, F.lit(0)).otherwise(
        let(phrases(h), lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0))
            .otherwise(covered(p)))))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts that the base rules use, by name."""
    whole = filled(text)
    return {
        "n_words": word_count(text),
        "word_chars": F.char_length(without(whole, SPACES)).cast("long"),
        "n_symbols": (F.char_length(whole) - F.char_length(without(whole, SYMBOLS))).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": repeated_words(text).cast("long"),
    }


def host_lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: the document's key, ``at``, ``line`` and ``size``.

    ``line`` is a hash of the host and the normalised line.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.btrim("raw", F.lit(SPACES))), SPACE_RUN, " "),
                             "[0-9]+", "0")
    return (docs.select("doc_id", "host", "version", F.posexplode(text_lines(F.col("text"))).alias("at", "raw"))
            .where(F.btrim("raw", F.lit(SPACES)) != "")
            .select("doc_id", "version", "at", word_count(F.col("raw")).alias("size"),
                    F.xxhash64(F.col("host").isNull(), "host", plain).alias("line")))


def common_lines(lines: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """Lines that more than ``most`` distinct documents of their host have.

    Repeats are dropped inside each task first, so a line that stands in most documents is
    counted from partial results.
    """
    return (lines.groupBy("line").agg(F.count_distinct("version").alias("documents"))
            .where(F.col("documents") > most))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    most: int = MOST_DOCUMENTS, least_left: float = LEAST_LEFT,
                    least_words: int = LEAST_WORDS, most_repeated: float = MOST_REPEATED) -> DataFrame:
    """doc_id, the counts of ``text_counts``, and the verdicts.

    ``base_failed``: too short or too repetitive. ``common_words``: words in common lines.
    ``kept``: the document passes the base rules and isn't depleted. ``left_text``: its text
    without common lines.
    """
    docs = docs.select("doc_id", F.col(host).alias("host"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("version"))
    lines = host_lines(docs)
    removed = (lines.join(common_lines(lines, most), "line", "left_semi")
               .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("removed")))
    judged = docs.select("doc_id", "version", "text", *[c.alias(n) for n, c in
                                                        text_counts(F.col("text")).items()])
    judged = judged.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc"))
                         & (F.col("version") == F.col("_version")), "left")
    gone = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["size"]), F.lit(0))
    failed = ((F.col("n_words") < least_words)
              | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    return judged.select(
        "doc_id", *text_counts(F.col("text")), failed.alias("base_failed"), gone.alias("common_words"),
        (~failed & (F.col("n_words") - gone >= least_left * F.col("n_words"))).alias("kept"),
        F.when(F.col("removed").isNull(), filled(F.col("text")))
        .otherwise(_without_lines(text_lines(F.col("text")), F.col("removed.at"))).alias("left_text"))


def _without_lines(lines: Column, gone: Column) -> Column:
    """The text of ``lines`` without those at the ascending positions ``gone``."""
    ends = F.concat(gone, F.array(F.size(lines)))
    between = F.transform(ends, lambda end, i: let(
        F.coalesce(F.get(gone, i - 1) + 1, F.lit(0)),
        lambda start: F.slice(lines, start + 1, end - start)))
    return F.array_join(F.flatten(between), "\n")
