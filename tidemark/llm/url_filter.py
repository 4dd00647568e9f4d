"""URL filtering: explicit rules first, a learned judgement for the rest.

The judgement comes from gradient-boosted trees over lexical features of the
URL alone: lengths, depth, share of digits, entropy, parameters, and how the
host's suffix fared among labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words by which public blocklists recognise gambling, drug, advertising,
#: adult and spam hosts.  URLs are labelled by them for training; the trees
#: never see the words.
BLOCKED_WORDS = "casino|poker|bets?|pills?|pharma|viagra|ads?|track(er|ing)?|adult|porn|xxx|spam|warez"
#: Labelled URLs that training reads, about; a rare label has up to half as many besides.
SAMPLE = 20_000


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains, below ``path`` (without the first slash)."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return f"{self.host}/{self.path}"


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both are empty for a null
    URL or one without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(whole.contains("://"), F.regexp_replace(whole, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Name of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(f"/{rule.path}")
        found = F.when(fits, F.lit(rule.name)).otherwise(found)
    return found


def _entropy(value: Column) -> Column:
    """Shannon entropy of a string's characters, in bits."""
    def part(c: Column) -> Column:
        share = (F.length(value) - F.length(F.replace(value, c, F.lit("")))) / F.length(value)
        return -share * F.log2(share)

    letters = F.filter(F.array_distinct(F.split(value, "")), lambda c: c != "")
    return F.aggregate(F.transform(letters, part), F.lit(0.0), lambda a, x: a + x)


def lexical_features() -> dict[str, Column]:
    """Features by name, over columns host, path and __url."""
    return {
        "url_length": F.length("__url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "labels": F.regexp_count("host", F.lit(r"\.")),
        "longest_label": F.array_max(F.transform(F.split("host", r"\."), lambda p: F.length(p))),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "host_digits": F.regexp_count("host", F.lit("[0-9]")) / F.greatest(F.length("host"), F.lit(1)),
        "digits": F.regexp_count("__url", F.lit("[0-9]")) / F.greatest(F.length("__url"), F.lit(1)),
        "entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count("__url", F.lit("[?&][^=&#]+=")),
        "secure": F.col("__url").startswith("https://").cast("int"),
    }


def _features(urls: DataFrame, suffixes: DataFrame, url: str) -> DataFrame:
    rows = urls.withColumn("__url", F.coalesce(F.col(url), F.lit("")))
    rows = rows.withColumns({f"__{name}": c.cast("double") for name, c in lexical_features().items()})
    rows = rows.withColumn("__suffix", F.substring_index("host", ".", -1)).join(suffixes, "__suffix", "left")
    return rows.withColumns({"__suffix_share": F.coalesce("__suffix_share", F.lit(0.5)),
                             "__suffix_seen": F.coalesce("__suffix_seen", F.lit(0.0))})


@dataclass
class UrlModel:
    """Fitted trees with the statistics of host suffixes that they use."""

    suffixes: DataFrame
    trees: PipelineModel | None

    def judge(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Add ``judged``: allow or block.  Without labels of both kinds to
        learn from, everything is allowed."""
        if self.trees is None:
            return urls.withColumn("judged", F.lit("allow"))
        found = self.trees.transform(_features(urls, self.suffixes, url))
        return found.withColumn("judged", F.when(F.col("__blocked") > 0.5, "block").otherwise("allow")).select(*urls.columns, "judged")


def label_by_words(urls: DataFrame, words: str = BLOCKED_WORDS) -> DataFrame:
    """Label URLs as blocked (1) if one of the host's words is in ``words``."""
    return urls.withColumn("label", F.col("host").rlike(rf"(^|[.-])({words})([.-]|$)").cast("int"))


def train(labelled: DataFrame, url: str = "url", sample: int = SAMPLE) -> UrlModel:
    """Fit trees on about ``sample`` rows of ``labelled``, which has ``host``,
    ``path`` and ``label`` (1: block).  Rows with a null label are left out.

    Each label is drawn separately, so that a rare one is not missed, and
    weighted by its share of all rows."""
    usable = labelled.where(F.col("label").isNotNull() & (F.col("host") != ""))
    suffixes = usable.groupBy(F.substring_index("host", ".", -1).alias("__suffix")).agg(
        F.avg("label").alias("__suffix_share"), F.log1p(F.count("*")).alias("__suffix_seen"))
    sizes = {r[0]: r[1] for r in usable.groupBy("label").count().collect()}
    share, weight = F.lit(0.0), F.lit(1.0)
    for label, size in sizes.items():
        part = min(1.0, max(sample / sum(sizes.values()), sample / 2 / size))
        share = F.when(F.col("label") == label, part).otherwise(share)
        weight = F.when(F.col("__label") == label, 1 / part).otherwise(weight)
    draw = F.pmod(F.xxhash64(url), F.lit(1 << 30)) / float(1 << 30)
    rows = _features(usable.where(draw < share).select(url, "host", "path", F.col("label").cast("double").alias("__label")), suffixes, url)
    columns = [f"__{name}" for name in lexical_features()] + ["__suffix_share", "__suffix_seen"]
    rows = rows.select("__label", weight.alias("__weight"), *columns).coalesce(4).cache()
    try:
        if rows.select("__label").distinct().count() < 2:
            return UrlModel(suffixes, None)
        trees = Pipeline(stages=[
            VectorAssembler(inputCols=columns, outputCol="__features"),
            GBTClassifier(labelCol="__label", featuresCol="__features", weightCol="__weight", predictionCol="__blocked",
                          maxIter=8, maxDepth=4, seed=1)])
        return UrlModel(suffixes, trees.fit(rows))
    finally:
        rows.unpersist()


def filter_urls(urls: DataFrame, rules: list[Rule], model: UrlModel, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every URL.

    The longest rule that fits decides; where none does, the model.  Columns
    of these names in the input are replaced.
    """
    clean = urls.drop("host", "path", "rule", "verdict", "judged")
    judged = model.judge(with_parts(clean, url), url).withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    verdict = F.col("judged")
    for rule in rules:
        verdict = F.when(F.col("rule") == rule.name, rule.verdict).otherwise(verdict)
    return judged.withColumn("verdict", verdict).drop("judged")
