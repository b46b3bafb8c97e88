"""A URL filter: listed hosts and paths first, a learned verdict for the rest.

A rule names a host and the start of a path; it covers the host's subdomains,
and of several rules that fit, the longest decides.  URLs that no rule covers
are judged by gradient-boosted trees on lexical features: lengths, depth,
digit share, character entropy, parameter count, and how often URLs with the
same host ending are blocked.  That last share comes from other URLs than the
one it describes: they are dealt into ``FOLDS`` parts, and each part takes it
from the rest.  The trees learn from the URLs that the rules
label, from at most ``fit_rows`` of them.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasql.llm.storage import stored
from atlasql.llm.words import bound

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 5
FEATURES = ["url_length", "host_length", "host_depth", "path_depth", "digit_share", "hyphens", "parameters", "entropy", "suffix_blocked", "suffix_share"]


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in
    lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character of a text's character distribution."""

    def bits(chars: Column) -> Column:
        n = F.size(chars)
        share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / n
        return F.aggregate(F.transform(F.array_distinct(chars), lambda c: -share(c) * F.log2(share(c))), F.lit(0.0), lambda a, b: a + b)

    return F.when(F.length(text) > 0, bound(F.filter(F.split(text, ""), lambda c: c != ""), bits)).otherwise(0.0)


def judged_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", fit_rows: int = 20_000) -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` for each row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A null URL, or one
    without ``://``, has an empty host and path, and is judged by the trees
    like any other that no rule covers.  Where the rules label URLs of one kind
    only, that kind is the verdict for all; where they label none, all URLs are
    allowed."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    rows = stored(rows.withColumn("ruled", F.get(F.array(F.element_at(verdicts, F.col("rule"))), F.lit(0))), "url-rules")
    rows = rows.withColumn("label", F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled") == "allow", 0.0))
    # the last two parts of the host, such as example.org
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -2))
    totals = rows.agg(F.count("*").alias("n"), F.count("label").alias("labelled"), F.sum("label").alias("blocked")).first()
    if not totals["labelled"] or totals["blocked"] in (0, totals["labelled"]):
        rest = F.lit("block" if totals["labelled"] and totals["blocked"] else "allow")
        return rows.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", rest).alias("verdict"))
    mean = totals["blocked"] / totals["labelled"]
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    parts = rows.groupBy("suffix", "fold").agg(F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked"), F.count("label").alias("labelled"), F.count("*").alias("n"))
    whole = Window.partitionBy("suffix")
    others = {c: F.sum(c).over(whole) - F.col(c) for c in ("blocked", "labelled")}
    suffixes = parts.select(
        "suffix",
        "fold",
        ((others["blocked"] + 20 * mean) / (others["labelled"] + 20)).alias("suffix_blocked"),
        (F.sum("n").over(whole) / float(totals["n"])).alias("suffix_share"),
    )
    length = F.length("url")
    features = rows.join(suffixes, ["suffix", "fold"]).select(
        "id",
        "host",
        "path",
        "rule",
        "ruled",
        "label",
        "url",
        length.cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_depth"),
        (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double").alias("path_depth"),
        F.when(length > 0, (length - F.length(F.translate("url", "0123456789", ""))) / length).otherwise(0.0).alias("digit_share"),
        (length - F.length(F.translate("url", "-", ""))).cast("double").alias("hyphens"),
        (length - F.length(F.translate("url", "=", ""))).cast("double").alias("parameters"),
        _entropy(F.col("url")).alias("entropy"),
        "suffix_blocked",
        "suffix_share",
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    # a hash of URL and id picks the rows to fit on, half of them of each kind
    chance = F.pmod(F.xxhash64("id", "url"), F.lit(1_000_000)) / 1e6
    blocked, allowed = (fit_rows / 2 / n for n in (totals["blocked"], totals["labelled"] - totals["blocked"]))
    share = F.when(F.col("label") == 1.0, blocked).when(F.col("label") == 0.0, allowed)
    sample = stored(vectors.where(chance < share).select("features", "label"), "url-fit")
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(sample)
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(vectors).select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))
