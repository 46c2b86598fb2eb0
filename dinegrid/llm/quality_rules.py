"""Quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs fit one kind of page and punish the others.  Here every (language,
source) group keeps a mergeable quantile sketch of each text measure; a document is an
outlier when a measure lies far above what its own group shows.  The smaller a group, the
more the merged sketch of its language counts beside its own, and so on from languages to
all documents.  Only built-in functions run, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinegrid.llm.columns import field, unwrapped, wrapped
from dinegrid.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
OTHER_THAN_SYMBOLS = "[^#*$%&|<>]+"
OTHER_THAN_CAPITALS = "[^A-Z]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A group of this many documents counts half in its own cutoffs; the share rises with its size.
HALF_GROUP = 200
# A cutoff is the 75th percentile, plus this many times the distance to the median ...
SPREAD = 4.0
# ... plus a share that is never suspicious: symbols per character of words, repeated
# lines per 100 words, and capitals per character of words.
MARGIN = {"symbol_share": 0.05, "line_share": 3.0, "capital_share": 0.30}
NONE = -1.0


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    Windows are told apart by 64-bit hashes, only ever within one text.  Sorting them with
    their positions brings equal ones together, so the work stays n log n for texts of any
    length.
    """
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(w: Column) -> Column:
        m = F.size(w)
        ranked = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("window"), (i + 1).alias("at"))))
        return F.transform(F.array(ranked), lambda r: spread(r, m))[0]

    def spread(ranked: Column, m: Column) -> Column:
        later = F.zip_with(F.slice(ranked, F.lit(2), m - 1), F.slice(ranked, F.lit(1), m - 1),
                           lambda b, a: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
        at = F.array_sort(F.array_distinct(F.flatten(F.filter(later, lambda x: x.isNotNull()))))
        return F.transform(F.array(at), lambda p: F.aggregate(
            F.zip_with(F.slice(p, F.lit(2), F.size(p)), p, lambda b, a: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))), F.lit(0), lambda x, y: x + y))[0]

    # Each lambda over a one-element array binds a value, so that it is computed once per text.
    found = F.transform(F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(n >= 4, F.element_at(found, 1)).otherwise(0).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text; null and empty texts count nothing.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals (long),
    which replace input columns of their names.
    """
    whole = F.coalesce(field(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    n = F.size("words")
    return unwrapped(wrapped(docs).withColumns({"words": _words(whole), "lines": lines}), docs.columns, {
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": _length_without(whole, OTHER_THAN_SYMBOLS),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("words"), n),
        "n_capitals": _length_without(whole, OTHER_THAN_CAPITALS),
    })


def cutoffs(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, limit_<measure>...): one row per group, from merged quantile sketches."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MARGIN]
    groups = saved(measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("_n"), *sketches))
    name = lambda level: [F.kll_merge_agg_double(m).alias(f"{level}_{m}") for m in MARGIN]
    langs = groups.groupBy("_lang").agg(F.sum("_n").alias("_lang_n"), *name("lang"))
    whole = groups.agg(*name("all")).withColumn("_one", F.lit(1))
    near = (groups.join(langs.withColumnRenamed("_lang", "_l"), F.col("_lang").eqNullSafe(F.col("_l")))
            .withColumn("_one", F.lit(1)).join(whole, "_one"))
    own, wider = (F.col(n) / (F.col(n) + HALF_GROUP) for n in ("_n", "_lang_n"))
    limits = []
    for m, margin in MARGIN.items():
        def quantile(q: float) -> Column:
            group, language, every = (F.kll_sketch_get_quantile_double(F.col(c), F.lit(q)) for c in (m, f"lang_{m}", f"all_{m}"))
            return own * group + (1 - own) * (wider * language + (1 - wider) * every)

        high, middle = quantile(0.75), quantile(0.5)
        limits.append((high + SPREAD * (high - middle) + margin).alias(f"limit_{m}"))
    return near.select("_lang", "_source", *limits)


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The result of :func:`measures` with ``base_failed``, ``kept`` and ``reasons``.

    base_failed: fewer than 50 words, or over half of the words in repeated three-word
    windows.  Other documents are kept unless a measure passes the cutoff of their
    group; ``reasons`` names those measures.  A null language or source forms a group of
    its own, and repeated rows are judged alike.
    The three shares and n_capitals are left out of the result.
    """
    d = measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbol_share": F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)),
        "line_share": F.coalesce(F.try_divide(100 * F.col("n_dup_lines"), F.col("n_words")), F.lit(0.0)),
        "capital_share": F.coalesce(F.try_divide("n_capitals", "word_chars"), F.lit(0.0)),
    })
    limits = cutoffs(d, lang, source)
    joined = d.join(limits, d[lang].eqNullSafe(limits["_lang"]) & d[source].eqNullSafe(limits["_source"]), "left")
    over = F.array_compact(F.array(*[F.when(F.col(m) > F.col(f"limit_{m}"), F.lit(m)) for m in MARGIN]))
    return (joined.withColumn("reasons", over).withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
            .drop("_lang", "_source", *[f"limit_{m}" for m in MARGIN], *MARGIN, "n_capitals"))
