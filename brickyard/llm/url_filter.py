"""Judge page addresses: rules for known sites, and a linear model on character n-grams for all others."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.session import scratch_path


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with its subdomains, where the path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


SITE_RULES = [
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
]
FEATURES = 1 << 14
NGRAM_CHARS = 4
TRAINING_URLS = 20_000  # the model is fitted on at most so many distinct labelled addresses
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), ASCII_UPPER, ASCII_LOWER), part(2)


def apply_rules(urls: DataFrame, rules: list[SiteRule]) -> DataFrame:
    """Add `rule` (the longest that fits, else NULL) and `rule_verdict`."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    pick = lambda value: reduce(
        lambda chosen, r: chosen.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))), longest_first, F.when(F.lit(False), F.lit(None).cast("string"))
    )
    return urls.withColumns({"rule": pick(lambda r: r.name), "rule_verdict": pick(lambda r: r.verdict)})


def ngrams(text: Column, size: int = NGRAM_CHARS) -> Column:
    """All runs of `size` characters; the text itself when it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(text) - size + 1))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def with_grams(urls: DataFrame) -> DataFrame:
    """Character n-grams of host and path, kept apart by a prefix; digits count as one character class."""
    plain = lambda c: F.regexp_replace(F.col(c), "[0-9]+", "0")
    marked = lambda c, mark: F.transform(ngrams(F.concat(F.lit("^"), plain(c), F.lit("$"))), lambda g: F.concat(F.lit(mark), g))
    return urls.withColumn("grams", F.concat(marked("host", "h"), marked("path", "p")))


def fit(labelled: DataFrame, max_urls: int = TRAINING_URLS):
    """Logistic regression on hashed n-grams from (host, path, verdict) rows.

    Takes the distinct addresses with the smallest hashes, `max_urls` at most. None when a class is missing.
    """
    sample = (
        labelled.select("host", "path", "verdict").distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_urls)
        .withColumn("label", (F.col("verdict") == "block").cast("double"))
    )
    sample = sample.cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        stages = [
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(regParam=0.01, maxIter=25),
        ]
        # A fitted model holds on to its session, which can't be sent to executors once it has observed metrics; a
        # stored one does not.
        path = scratch_path(sample.sparkSession, "url-model")
        Pipeline(stages=stages).fit(with_grams(sample)).save(path)
        return PipelineModel.load(path)
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: list[SiteRule] = SITE_RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page's address.

    A rule decides where one fits. The model decides the rest; it learns from `labelled` (host, path, verdict),
    or from the addresses that rules decide. Without examples of both verdicts, and for addresses without a
    host, the verdict is allow. NULL addresses have an empty host and path; repeated rows get equal verdicts.
    """
    host, path = split_url(F.col("url"))
    judged = apply_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    if labelled is None:
        labelled = judged.where(F.col("rule").isNotNull()).withColumn("verdict", F.col("rule_verdict"))
    model = fit(labelled)
    if model is None:
        learned = judged.withColumn("prediction", F.lit(0.0))
    else:
        learned = model.transform(with_grams(judged))
    by_model = F.when((F.col("prediction") == 1.0) & (F.col("host") != ""), "block").otherwise("allow")
    return learned.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_model).alias("verdict"))
