"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs suit one crawl and fail on the next. Here every measure is summarised in a
mergeable KLL sketch per language and source, and a document is rejected when a measure
lies far outside what its own group shows. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.storage import cut_lineage

#: Measures compared with their group: the smallest spread that counts, so that a group
#: in which nearly every document has the same value does not reject the next best one.
MEASURES = {"symbol_share": 0.01, "word_length": 0.35, "repeat_run_share": 0.04}

#: The limits of the whole language weigh as much in a group's limits as this many of its documents.
LANGUAGE_WEIGHT = 10

_SPACE = r"[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


_WORDS = f"filter(split(_text, '{_SPACE}'), x -> x <> '')"

#: Words equal to the word before them.
_RUNS = "size(filter(w, (x, i) -> i > 0 and x = w[i - 1]))"

#: Words covered by 8-word windows that occur twice or more in the text. Window hashes are
#: sorted with their place; places whose hash has an equal neighbour are the repeated ones.
_REPEATED = _let(
    "transform(sequence(1, size(w) - 7), i -> xxhash64(slice(w, i, 8)))", "h",
    "case when size(array_distinct(h)) = size(h) then 0L else " + _let(
        "array_sort(transform(h, (x, i) -> struct(x as x, i as i)))", "p", _let(
            "array_sort(transform(filter(p, (e, j) -> (j > 0 and p[j - 1].x = e.x) or "
            "(j < size(p) - 1 and p[j + 1].x = e.x)), e -> e.i))", "s",
            "aggregate(transform(s, (v, j) -> if(j = size(s) - 1, 8, least(8, s[j + 1] - v))), 0L, (a, b) -> a + b)"))
    + " end")

_LINES = _let(rf"filter(split(_text, '\\n'), x -> btrim(x, '{_BLANKS}') <> '')", "l",
              "cast(size(l) - size(array_distinct(l)) as long)")


def _without(characters: str) -> Column:
    return F.length(F.translate("_text", characters, ""))


def measures(documents: DataFrame, text: str = "text", full: bool = True) -> DataFrame:
    """``documents`` with word counts and the measures that rules compare.

    Words are separated by ASCII white space. ``full`` adds repeated lines and repeated
    8-word windows, which thresholds do not need. A null or empty text has zeros everywhere.
    """
    counted = "struct(cast(size(w) as long) as n_words, cast({} as long) as n_runs{})".format(
        _RUNS, f", case when size(w) > 8 then {_REPEATED} else 0L end as n_repeat_words" if full else "")
    out = (documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
           .withColumn("_w", F.expr(_let(_WORDS, "w", counted)))
           .withColumn("n_words", F.col("_w.n_words"))
           .withColumn("word_chars", _without(_BLANKS).cast("long"))
           .withColumn("n_symbols", (F.length("_text") - _without(_SYMBOLS)).cast("long")))
    if full:
        out = out.withColumn("n_dup_lines", F.expr(_LINES)).withColumn("n_repeat_words", F.col("_w.n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (out.withColumn("symbol_share", share("n_symbols", "word_chars"))
            .withColumn("word_length", share("word_chars", "n_words"))
            .withColumn("repeat_run_share", share("_w.n_runs", "n_words")).drop("_text", "_w"))


def thresholds(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
               reach: float = 5.0) -> DataFrame:
    """Upper limits of every measure per language and source.

    A limit is the median plus ``reach`` times the distance from the 5th percentile to the
    median. The lower half is used because junk raises these measures: a group stays
    protected while less than half of it is junk. The fewer documents a group has, the less
    they tell about its style, and the more its limits lean towards those of its language.
    """
    seen = measures(documents.select(text, F.col(language).alias("_lang"), F.col(source).alias("_source")), text, False)
    by_source = cut_lineage(seen.where("n_words > 0").groupBy("_lang", "_source").agg(
        F.count("*").alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))
    by_language = by_source.groupBy("_lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES])

    def limit(sketch: str, least: float) -> Column:
        low, mid = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.05, 0.5))
        return mid + reach * F.greatest(mid - low, F.lit(least))

    limits = []
    for name, least in MEASURES.items():
        own, whole = (limit(sketch, least) for sketch in (name, f"{name}_all"))
        limits.append(((F.col("_n") * own + LANGUAGE_WEIGHT * whole) / (F.col("_n") + LANGUAGE_WEIGHT)).alias(f"_max_{name}"))
    return (by_source.join(by_language.withColumnRenamed("_lang", "_of"), F.col("_lang").eqNullSafe(F.col("_of")))
            .select("_lang", "_source", *limits))


def quality_verdicts(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                     least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``documents`` with counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ``least_words`` words or with over ``most_repeated``
    percent of their words in repeated 8-word windows (null and empty texts fail). Others
    are kept unless a measure exceeds the limit of their language and source; null
    languages and sources are groups of their own. Repeated rows are judged alike; columns
    named like a result column are replaced.
    """
    limits = thresholds(documents, text, language, source)
    judged = measures(documents, text).join(
        limits, F.col(language).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = F.lit(False)
    for name in MEASURES:
        far = far | F.coalesce(F.col(name) > F.col(f"_max_{name}"), F.lit(False))
    return (judged.withColumn("base_failed", base).withColumn("kept", ~base & ~far)
            .drop("_lang", "_source", *[f"_max_{m}" for m in MEASURES]))
