"""Document quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.expressions import WHITE_SPACE, let, split_words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Frequent function words by language. Prose has them; word lists and code do not.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "are"],
    "de": ["der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein"],
    "fr": ["le", "la", "les", "de", "des", "et", "est", "un", "une", "que"],
    "es": ["el", "la", "los", "de", "y", "en", "que", "un", "una", "del"],
}


@dataclass(frozen=True)
class Rule:
    """Keep a document when 100 * measure lies within [at_least, at_most] percent of `per`.

    With `per` None the measure itself is compared. Integer arithmetic makes the borders exact. Documents of
    fewer than `from_words` words always pass: a ratio over so few words says little. So do those for which the
    column `only_if` is not true.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: int | None = None
    at_most: int | None = None
    from_words: int = 0
    only_if: str | None = None

    def passes(self) -> Column:
        value = F.col(self.measure) if self.per is None else 100 * F.col(self.measure)
        unit = F.lit(1) if self.per is None else F.col(self.per)
        tests = [] if self.at_least is None else [value >= self.at_least * unit]
        tests += [] if self.at_most is None else [value <= self.at_most * unit]
        exempt = F.col("n_words") < self.from_words
        if self.only_if:
            exempt |= ~F.col(self.only_if)
        return exempt | reduce(Column.__and__, tests)


BASE_RULES = [
    Rule("too few words", "n_words", at_least=10),
    Rule("repeated passages", "n_repeat_words", "n_words", at_most=20),
]
RULES = [
    *BASE_RULES,
    Rule("word length", "word_chars", "n_words", at_least=200, at_most=1500),
    Rule("symbols", "n_symbols", "n_words", at_most=25),
    Rule("repeated lines", "n_dup_lines", "n_lines", at_most=40),
    Rule("stop words", "n_stop_words", "n_words", at_least=2, from_words=60, only_if="has_stop_words"),
]


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a window of `width` words found twice or more in the same text."""

    def window_hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def repeated_starts(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        equal = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
        twice = let(ranked, lambda r: F.filter(r, lambda x, k: equal(x, F.get(r, k - 1)) | equal(x, F.get(r, k + 1))))
        return F.sort_array(F.transform(twice, lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        step = lambda a, s: F.struct(
            (a["words"] + s + width - F.greatest(s, a["end"])).alias("words"), (s + width).alias("end")
        )
        return F.aggregate(starts, state, step)["words"]

    has_repeats = lambda h: F.size(F.array_distinct(h)) < F.size(h)
    count = lambda w: let(window_hashes(w), lambda h: F.when(has_repeats(h), covered(repeated_starts(h))).otherwise(0))
    return let(words, lambda w: F.when(F.size(w) > width, count(w)).otherwise(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules refer to; columns already named like a measure are replaced.

    NULL, empty and blank texts have no words and no lines. A line counts when it holds a word, and is a
    duplicate when an earlier line of the text equals it. `has_stop_words` tells whether `lang` names a language of
    STOP_WORDS, with or without a region; documents without `lang` are in none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    stop_words = sorted({w for words in STOP_WORDS.values() for w in words})
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0)) if "lang" in docs.columns else F.lit(None)
    words, lines = F.col("_words"), F.col("_lines")
    return (
        docs.withColumns({
            "_words": split_words(F.col(text)),
            "_lines": F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != ""),
        })
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(words).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stop_words))).cast("long"),
            "has_stop_words": F.coalesce(language.isin(list(STOP_WORDS)), F.lit(False)),
        })
        .drop("_words", "_lines")
    )


def judge(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, `base_failed`, `kept`, and `failed_rules`: the names of the rules a document breaks.

    `base_failed` covers the length and repetition rules alone. Rows are judged one by one, so repeated rows
    get equal verdicts, and an empty table gives an empty result.
    """
    failed = lambda chosen: F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in chosen]))
    judged = measure(docs, text).withColumns({"base_failed": F.size(failed(BASE_RULES)) > 0, "failed_rules": failed(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def good_documents(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows that break no rule, with all their columns as they were, whatever their names.

    Rows are judged one by one: repeated rows stay or go together. NULL, empty and blank texts have no words and go.
    """
    used = [F.col(c).alias(n) for c, n in ((text, "text"), ("lang", "lang")) if c in docs.columns]
    judged = judge(docs.select(F.struct("*").alias("whole_row"), *used), rules)
    # The verdict leaves through a generator, so that the filter cannot repeat its computation.
    return judged.select("whole_row", F.explode(F.array("kept")).alias("good")).where("good").select("whole_row.*")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "failed_rules",
    )
