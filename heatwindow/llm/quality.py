"""Quality rules for documents, in built-in column expressions.

Counting rules reject documents with too few words or too much repetition.
Documents that pass them are compared with reference histograms of languages:
how their characters fall into classes, and how often the language's commonest
words occur. Text whose Jensen-Shannon distance to every reference is large
isn't running text: symbol noise, shouting, word lists. Short texts vary more,
so their limits are wider, and the shortest aren't judged so.

A corpus in other languages needs references for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20
#: Divergences reject above a limit. Pairs of a text's number of words and the limit: texts
#: with fewer than the first aren't judged, from the second on the limit stays as it is.
CHARACTER_LIMITS = (20, 0.2), (60, 0.1)
WORD_LIMITS = (60, 0.115), (150, 0.08)

#: Classes of visible characters as patterns of what isn't in them; the rest is a class too.
CLASSES = {"lower": "[^\\p{Ll}]+", "upper": "[^\\p{Lu}]+", "digit": "[^0-9]+", "symbol": "[^#*$%&|<>]+", "punctuation": "[^.,;:!?'\"()-]+"}

#: Shares of the classes in running text, in the order above.
CHARACTERS = {"en": (0.954, 0.017, 0.001, 0.0, 0.028), "de": (0.958, 0.015, 0.001, 0.0, 0.026), "fr": (0.953, 0.017, 0.001, 0.0, 0.029), "es": (0.955, 0.016, 0.001, 0.0, 0.028)}

#: The commonest words of each language and their shares among all words: English as counted in
#: the Brown Corpus, Spanish in the CREA of the Real Academia Española; German and French are estimates.
COMMON_WORDS = {
    "en": {"the": 0.069, "of": 0.036, "and": 0.028, "to": 0.026, "a": 0.023, "in": 0.021, "that": 0.010, "is": 0.010, "was": 0.010, "he": 0.009, "for": 0.009, "it": 0.009, "with": 0.007, "as": 0.007, "his": 0.007, "on": 0.007},
    "de": {"der": 0.055, "die": 0.029, "und": 0.023, "in": 0.017, "den": 0.014, "von": 0.012, "zu": 0.010, "das": 0.009, "mit": 0.008, "sich": 0.008, "des": 0.007, "auf": 0.006, "für": 0.006, "ist": 0.005, "im": 0.005, "dem": 0.005},
    "fr": {"de": 0.055, "la": 0.030, "le": 0.022, "et": 0.017, "les": 0.014, "des": 0.012, "en": 0.011, "un": 0.009, "du": 0.008, "une": 0.007, "que": 0.007, "pour": 0.006, "est": 0.006, "dans": 0.005, "qui": 0.005, "par": 0.005},
    "es": {"de": 0.066, "la": 0.041, "que": 0.031, "el": 0.030, "en": 0.028, "y": 0.027, "a": 0.021, "los": 0.017, "se": 0.013, "del": 0.012, "las": 0.011, "un": 0.011, "por": 0.010, "con": 0.010, "no": 0.010, "una": 0.009},
}


def divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence in bits (0 to 1) of an array of shares from a reference; the rest of both is a bin too."""
    rest = lambda a: F.greatest(F.lit(0.0), 1 - F.aggregate(a, F.lit(0.0), lambda s, x: s + x))
    term = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)
    expected = F.array(*map(F.lit, [*reference, max(0.0, 1 - sum(reference))]))
    terms = F.zip_with(F.concat(shares, F.array(rest(shares))), expected, lambda p, q: term(p, q) + term(q, p))
    return F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)


def beyond(value: Column, limits: tuple[tuple[int, float], tuple[int, float]]) -> Column:
    """Whether a divergence is above the limit for ``n_words``, which falls with their inverse between the two lengths."""
    (shortest, widest), (full, limit) = limits
    wider = (widest - limit) / (1 / shortest - 1 / full)
    return (F.col("n_words") >= shortest) & (value > limit + wider * F.greatest(F.lit(0.0), 1 / F.col("n_words") - 1 / full))


def repeated_words(windows: Column) -> Column:
    """Number of words inside windows that occur twice or more.

    ``windows`` has (hash, place) of each window, sorted. Each repeated one adds
    the words that the one before didn't cover.
    """
    same = lambda j, x: F.coalesce(F.get(windows, j)["hash"] == x["hash"], F.lit(False))
    found = F.filter(windows, lambda x, j: same(j - 1, x) | same(j + 1, x))
    places = F.sort_array(F.transform(found, lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    step = lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last"))
    return F.aggregate(places, start, step, lambda s: s["n"])


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``doc`` (all columns of ``docs``) and the measures and verdicts on its text.

    Measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words inside
    5-word windows that occur again in the text), ``character_divergence`` and
    ``word_divergence`` (to the nearest language). Verdicts: ``base_failed`` by
    the counting rules; ``kept``. Null and empty texts have no words and fail.
    Every row is judged by itself, so repeated rows get equal verdicts.
    """
    whole = F.coalesce(F.col("doc")[text], F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumns({
        "words": F.filter(F.split(whole, SPACE), lambda w: w != ""),
        "visible": F.regexp_replace(whole, SPACE, ""),
        "lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
    })
    word = F.col("words")
    rows = rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length("visible").cast("long"),
        "classes": F.array(*(F.length(F.regexp_replace("visible", other, "")) for other in CLASSES.values())),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform(F.slice(word, 1, F.greatest(F.size(word) - WINDOW + 1, F.lit(0))), lambda w, i: F.xxhash64(w, *(F.get(word, i + k) for k in range(1, WINDOW)))),
        "common": F.filter(F.transform(word, F.lower), lambda w: w.isin(sorted({w for words in COMMON_WORDS.values() for w in words}))),
    })
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    rows = rows.withColumn("windows", F.when(repeats, F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    count = lambda w: F.size("common") - F.size(F.array_remove("common", w))
    shares = {f"words_{lang}": F.transform(F.array(*map(F.lit, words)), lambda w: count(w) / F.greatest("n_words", F.lit(1))) for lang, words in COMMON_WORDS.items()}
    rows = rows.withColumns({
        "n_symbols": F.col("classes")[list(CLASSES).index("symbol")].cast("long"),
        "n_repeat_words": F.coalesce(repeated_words(F.col("windows")), F.lit(0)).cast("long"),
        "characters": F.transform("classes", lambda n: n / F.greatest("word_chars", F.lit(1))),
        **shares,
    })
    rows = rows.withColumns({
        "character_divergence": F.least(*(divergence(F.col("characters"), list(x)) for x in CHARACTERS.values())),
        "word_divergence": F.least(*(divergence(F.col(f"words_{lang}"), list(words.values())) for lang, words in COMMON_WORDS.items())),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
    })
    strange = beyond(F.col("character_divergence"), CHARACTER_LIMITS) | beyond(F.col("word_divergence"), WORD_LIMITS)
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_divergence", "word_divergence", "base_failed",
        (~F.col("base_failed") & ~strange).alias("kept"),
    )
    # Filters aren't moved below a generator, into the measures, which they would multiply.
    return rows.select("doc", F.inline(F.array(measures)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass all rules."""
    return judge(docs, text).where("kept").select("doc.*")
