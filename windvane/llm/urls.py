"""Allow or block web addresses by host rules, and by a model where no rule fits.

The model is a logistic regression on hashed character triples of host and
path. It learns from a small table of labelled addresses; by default, those
that the rules decide.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sources.tables import read_table

#: Host and path prefix, and what to do with addresses below them. The longest rule that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Labelled addresses that the model is fitted on, at most, and slots of the hashed triples.
TRAINING_URLS, SLOTS = 20_000, 1 << 12


def host_of(url: str) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` (or a domain above it) and the start of ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                           & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def triples() -> Column:
    """The distinct runs of three characters of host and path, marked by where they stand."""
    def of(name: str, mark: str) -> Column:
        text = F.concat(F.lit("^"), F.col(name), F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - 2)),
                           lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(3))))
    return F.array_distinct(F.concat(of("host", "h"), of("path", "p")))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Every column of ``pages`` with ``host, path, rule, score`` and ``verdict``.

    ``labelled`` has ``url`` and ``verdict`` (allow or block); without it, the
    model learns from a sample of the pages that a rule decides. ``score`` is
    the model's probability of block. Null addresses and those without
    ``://`` have an empty host and path and are judged by the model. If there
    is nothing to learn from, addresses without a rule are allowed. Columns of
    the added names are replaced.
    """
    rules = rules or RULES
    parts = lambda table: table.withColumns({"host": host_of("url"), "path": path_of("url")})
    judged = parts(pages).withColumn("rule", longest_rule(rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    examples = (parts(labelled) if labelled is not None else
                judged.filter("rule is not null").withColumn("verdict", by_rule)).select("host", "path", "verdict")
    examples = (examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_URLS)
                .select(triples().alias("_triples"), (F.col("verdict") == "block").cast("double").alias("_label")).cache())
    if examples.isEmpty():
        return judged.withColumns({"score": F.lit(0.0), "verdict": F.coalesce(by_rule, F.lit("allow"))})
    model = Pipeline(stages=[
        HashingTF(inputCol="_triples", outputCol="_features", numFeatures=SLOTS, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_verdict", rawPredictionCol="_raw",
                           probabilityCol="_chances", regParam=0.001, maxIter=30)]).fit(examples)
    examples.unpersist()
    scored = model.transform(judged.withColumn("_triples", triples())).withColumn("score", vector_to_array("_chances")[1])
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))).drop(
        "_triples", "_features", "_verdict", "_raw", "_chances")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page: ``page_id, host, path, rule, verdict, score``."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
