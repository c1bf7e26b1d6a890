"""Judge page addresses by host and path rules, and by a learned model elsewhere.

A rule names a host and a path start. It fits its host and all subdomains when
the address's path begins with the rule's; of several that fit, the longest wins.
Addresses that no rule fits go to a logistic regression on hashed character
n-grams of host and path. It learns from a small table of labelled addresses,
passed in or built from the topics below: gambling, adult content, dubious medicine,
advertising, link farms and pirated software against ordinary ones.

A null address, or one without ``://``, has an empty host and path and is judged
by the model like any other. If there is nothing to learn from, or only one
verdict, the model answers with that verdict (``allow`` when there is none).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.storage import written

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 16
MAX_LABELLED = 20_000
# Topics of the labelled table's invented site names, and words that go with either kind.
UNWANTED_TOPICS = (
    "casino", "slots", "poker", "roulette", "jackpot", "betting", "bets", "viagra", "pills", "pharmacy", "adult", "porn",
    "xxx", "sex", "cams", "escort", "spam", "linkfarm", "ads", "banner", "clicktrack", "pixel", "prize", "loans", "payday",
    "replica", "crack", "keygen", "warez", "torrent",
)
ORDINARY_TOPICS = (
    "library", "museum", "university", "weather", "news", "garden", "recipes", "chess", "history", "railway", "hospital",
    "school", "theatre", "birds", "astronomy", "books", "physics", "orchestra", "cycling", "parliament", "archive", "journal",
    "kitchen", "travel", "maps", "letters", "harbour", "painting", "teachers", "forest", "radio", "football", "nation",
    "stories", "language", "thinkers", "science", "council", "music", "village", "example", "company", "blog", "home", "info",
    "page", "notes", "data", "group", "office", "people", "studio",
)
COMPANIONS = ("", "my-{}", "best{}", "{}-online", "{}24", "the{}", "{}-club", "free-{}", "{}world", "{}-shop", "city{}", "{}s-hub")
ADDRESS_FORMS = ("https://www.{}.com/en/12", "http://{}.net/fr/345.html", "https://blog.{}.org/de/67/", "https://{}.com/")


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def address_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address column."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _by_longest(rules: tuple[UrlRule, ...], value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        out = F.when(rule.fits(F.col("host"), F.col("path")), value(rule)).otherwise(out)
    return out


def with_ngrams(df: DataFrame, sizes: tuple[int, ...] = NGRAM_SIZES, wanted: Column | None = None) -> DataFrame:
    """Add ``ngrams``: the character n-grams of host and path, with marks at both ends.

    Rows that are not ``wanted`` get none. The text is split into characters once, so the
    time grows with its length.
    """
    text = F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"), F.lit("$"))
    text = text if wanted is None else F.when(wanted, text).otherwise("")
    # Leaving an array of one element keeps the optimizer from repeating the split for every n-gram.
    split = df.select("*", F.explode(F.array(F.split(text, ""))).alias("_chars"))

    def of(n: int) -> Column:
        following = lambda i: [F.get("_chars", i + k) for k in range(1, n)]
        return F.array_compact(F.transform("_chars", lambda c, i: F.concat(c, *following(i))))

    return split.withColumn("ngrams", F.concat(*map(of, sizes))).drop("_chars")


def fit_url_model(labelled: DataFrame, n_features: int = N_FEATURES):
    """Fit on (host, path, verdict) rows; returns a model, or a verdict if there is just one."""
    seen = [r[0] for r in labelled.select("verdict").distinct().orderBy("verdict").limit(3).collect()]
    if len(seen) < 2:
        return seen[0] if seen else "allow"
    rows = with_ngrams(labelled).withColumn("label", (F.col("verdict") == "block").cast("double"))
    stages = [
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=n_features, binary=True),
        LogisticRegression(maxIter=40, regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(rows)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: url and verdict."""
    rows = [(form.format((companion or "{}").format(topic)), verdict)
            for verdict, topics in (("block", UNWANTED_TOPICS), ("allow", ORDINARY_TOPICS))
            for topic in topics for companion in COMPANIONS for form in ADDRESS_FORMS]
    return spark.createDataFrame(rows, "url string, verdict string")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, labelled: DataFrame | None = None,
               max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Per page: page_id, host, path, the rule that decides (or null), verdict and block_probability.

    ``labelled`` has columns url and verdict (``allow`` or ``block``); of more than
    ``max_labelled`` rows, those with the smallest hashes are used. The probability is null where a rule decides or no model could be fitted.
    """
    host, path = address_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumns({
        "rule": _by_longest(rules, lambda r: F.lit(r.text)),
        "by_rule": _by_longest(rules, lambda r: F.lit(r.verdict)),
    })
    if labelled is None:
        labelled = labelled_urls(pages.sparkSession)
    known = labelled.where("verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    sample = known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
    model = fit_url_model(written(sample, "labelled-urls"))
    if isinstance(model, str):
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.lit(model)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_probability"))
    judged = model.transform(with_ngrams(ruled, wanted=F.col("rule").isNull()))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    block = F.when(F.col("rule").isNull(), vector_to_array("probability")[1])
    return judged.select("page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"),
                         block.alias("block_probability"))
