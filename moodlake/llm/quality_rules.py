"""Quality rules for documents: repetition counts and how far a text's make-up is from that of written language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import let, read_documents, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Jensen-Shannon distances (0 to 1) from the nearest language reference beyond which a text is rejected.
MAX_CHARACTER_DISTANCE = 0.20
MAX_COMMON_WORD_DISTANCE = 0.28
#: Texts with fewer words than this are too short for a word histogram, and one number or name moves their character shares.
MIN_WORDS_FOR_HISTOGRAM = 100
MAX_CHARACTER_DISTANCE_SHORT = 0.235

#: Texts with more bytes beyond one a character than this share of their characters have many letters other than a to z.
#: They may be in a language without a reference here, and their common words are not held against them.
OTHER_LETTERS = 0.05

#: Share of each character class among the characters of words, in edited prose: small letters and those of scripts
#: without capitals, capitals, numbers, sentence marks. The rest is the last class.
CHARACTER_CLASSES = [r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]", r"\p{Lu}", r"\p{N}", r"[.,;:'\"!?()\-।،؛؟、。，！？：；]"]
CHARACTER_SHARES = {
    "en": [0.935, 0.025, 0.005, 0.033, 0.002],
    "de": [0.905, 0.055, 0.005, 0.033, 0.002],
    "fr": [0.930, 0.025, 0.005, 0.038, 0.002],
    "es": [0.935, 0.025, 0.005, 0.033, 0.002],
}

#: Occurrences of the commonest words per 1000 words of edited prose.
COMMON_WORDS = {
    "en": {"the": 60, "of": 30, "and": 28, "to": 26, "in": 21, "that": 11, "is": 10, "for": 9, "it": 9, "was": 9},
    "de": {"die": 33, "der": 29, "und": 26, "in": 17, "den": 11, "zu": 11, "von": 10, "das": 10, "mit": 8, "nicht": 7},
    "fr": {"de": 50, "la": 30, "le": 25, "et": 22, "les": 21, "des": 18, "en": 15, "un": 13, "du": 12, "que": 11},
    "es": {"de": 60, "la": 38, "que": 30, "el": 29, "en": 27, "y": 26, "los": 17, "se": 12, "las": 11, "por": 9},
    "it": {"di": 36, "e": 29, "la": 23, "il": 20, "che": 19, "in": 16, "a": 15, "un": 12, "per": 12, "è": 11},
    "pt": {"de": 50, "a": 35, "e": 30, "o": 30, "que": 26, "do": 18, "da": 17, "em": 14, "um": 11, "para": 10},
    "nl": {"de": 50, "van": 28, "het": 27, "een": 24, "en": 23, "in": 20, "is": 13, "dat": 12, "op": 10, "te": 10},
    "sv": {"och": 30, "i": 26, "att": 24, "en": 15, "som": 15, "det": 14, "på": 14, "är": 13, "av": 13, "för": 12},
    "da": {"og": 30, "i": 24, "at": 20, "er": 17, "det": 17, "en": 14, "til": 14, "på": 13, "af": 13, "som": 9},
    "pl": {"w": 33, "i": 30, "na": 20, "z": 18, "się": 17, "nie": 14, "do": 13, "że": 9, "to": 9, "jest": 8},
}


def _word_count_repeated(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``."""
    def covered(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(
            s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda a, x: a + x))

    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(F.array().cast("array<bigint>"))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance between two histograms of shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.lit(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _nearest(shares: Column, references: dict[str, list[float]]) -> Column:
    return let(shares, lambda s: F.least(*[_divergence(s, r) for r in references.values()]))


def _nearest_language(counts: Column, words: list[str], total: Column) -> Column:
    """Distance to the nearest language by the shares of its own common words, all other words counting as one."""
    def distance(reference: dict[str, int]) -> Column:
        own = F.array(*[F.get(counts, F.lit(words.index(w))) / total for w in reference])
        shares = let(own, lambda x: F.concat(x, F.array(1 - F.aggregate(x, F.lit(0.0), lambda a, y: a + y))))
        return _divergence(shares, [n / 1000 for n in reference.values()] + [1 - sum(reference.values()) / 1000])

    return F.least(*[distance(reference) for reference in COMMON_WORDS.values()])


def _judged(text: Column) -> Column:
    """All counts, distances and the verdict for one text, each intermediate value computed once."""
    common_words = sorted({w for counts in COMMON_WORDS.values() for w in counts}, key=lambda w: (len(w), w))
    by_length = {n: [w for w in common_words if len(w) == n] for n in sorted(set(map(len, common_words)))}

    def share(counts: Column, total: Column) -> Column:
        own = F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))
        return let(own, lambda x: F.concat(x, F.array(1 - F.aggregate(x, F.lit(0.0), lambda a, y: a + y))))

    def letter(word: Column) -> Column:
        """One character for a common word, nothing for any other; only words of the same length are compared."""
        out = F.lit("")
        for n, known in by_length.items():
            at = F.array_position(F.lit(known), word)
            out = F.when(F.length(word) == n, F.when(at > 0, F.char(at + 32 + common_words.index(known[0]))).otherwise("")).otherwise(out)
        return out

    def count(words: Column, joined: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        classes = F.array(*[F.length(joined) - F.length(F.regexp_replace(joined, c + "+", "")) for c in CHARACTER_CLASSES])
        common = F.array_join(F.transform(F.transform(words, F.lower), letter), "")
        by_word = let(common, lambda x: F.array(*[F.length(x) - F.length(F.replace(x, F.lit(chr(33 + i)), F.lit("")))
                                                  for i in range(len(common_words))]))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
            _word_count_repeated(words).cast("long").alias("n_repeat_words"),
            _nearest(share(classes, F.length(joined)), CHARACTER_SHARES).alias("character_distance"),
            F.when(F.size(words) >= MIN_WORDS_FOR_HISTOGRAM, let(by_word, lambda n: _nearest_language(n, common_words, F.size(words))))
            .alias("common_word_distance"),
            (F.octet_length(joined) - F.length(joined) > OTHER_LETTERS * F.length(joined)).alias("foreign"))

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        limit = F.when(m["n_words"] < MIN_WORDS_FOR_HISTOGRAM, MAX_CHARACTER_DISTANCE_SHORT).otherwise(MAX_CHARACTER_DISTANCE)
        near = ((m["character_distance"] <= limit)
                & ((F.coalesce(m["common_word_distance"], F.lit(0.0)) <= MAX_COMMON_WORD_DISTANCE) | m["foreign"]))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[c].alias(c) for c in names], failed.alias("base_failed"), (~failed & near).alias("kept"),
                        m["character_distance"].alias("character_distance"),
                        m["common_word_distance"].alias("common_word_distance"))

    return let(words_of(text), lambda words: let(F.array_join(words, ""), lambda joined: let(count(words, joined), judge)))


def measure(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` as struct ``row``, with counts, distances and the verdict ``kept``.

    Counts: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal
    an earlier line); ``n_repeat_words`` (words in three-word windows found
    twice or more). ``base_failed`` marks texts under 50 words or more than half
    repeated. Of the others, ``kept`` are those whose character classes and, if
    long enough, common words are near to a language reference; the limit for
    characters is looser for texts under 100 words. Texts in other scripts, or with many letters beyond a to z, may be in a language
    without a reference and are judged by their characters alone. Null and empty texts have no words and fail. Every row is
    judged by itself, so repeated rows get equal results.
    """
    return documents.select(F.struct(*documents.columns).alias("row"), _judged(F.col("text")).alias("m")).select("row", "m.*")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass all quality rules, unchanged."""
    return measure(documents).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return measure(read_documents(spark, data_dir)).select("row.doc_id", "*").drop("row")
