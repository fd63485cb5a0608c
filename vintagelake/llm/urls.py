"""URL filtering by host and path rules, and by character models where no rule fits.

URLs that a rule allows or blocks train two variable-order Markov models over
characters: the probability of a character mixes what followed the longest
context with what followed each shorter one. A URL without a rule is judged by
the mean difference of its characters' log-probabilities, against the threshold
that separates the ruled URLs best.

All steps are DataFrame aggregates and joins. Probabilities are worked out once
per distinct context and character, of which there are few, not per URL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .decontamination import ascii_lower

#: Characters of context, and the weight of the next shorter context.
ORDER, SMOOTHING = 4, 2.0
START, END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return ascii_lower(found)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _first_rule(rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host))
            & F.col("path").startswith(r.path) for r in ordered]
    return F.coalesce(*[F.when(f, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for f, r in zip(fits, ordered)])


def _windows(urls: DataFrame, *keep: str) -> DataFrame:
    """A row per character of each URL: the character behind its ORDER predecessors."""
    padded = F.concat(F.lit(START * ORDER), "host", "path", F.lit(END))
    return (urls.select(*keep, padded.alias("t"))
            .select(*keep, "t", F.explode(F.sequence(F.lit(1), F.length("t") - ORDER)).alias("i"))
            .select(*keep, F.substring("t", F.col("i"), F.lit(ORDER + 1)).alias("window")))


def log_ratios(urls: DataFrame) -> DataFrame:
    """window, ratio: log-probability of the last character where allowed, less where blocked.

    ``urls`` has host, path and verdict; those without a verdict add windows, not counts.
    """
    counts = _windows(urls, "verdict").groupBy("window").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block"))
    table = materialize(counts, "url_windows")
    ratios = table.select("window", F.lit(1 / 256).alias("p_allow"), F.lit(1 / 256).alias("p_block"))
    for order in range(ORDER + 1):
        gram = F.substring("window", ORDER + 1 - order, order + 1)
        context = F.substring("window", ORDER + 1 - order, order)
        grams = table.groupBy(gram.alias("gram"), context.alias("context")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        totals = grams.groupBy("context").agg(F.sum("allow").alias("all_allow"),
                                              F.sum("block").alias("all_block"))
        seen = grams.join(totals, "context").drop("context")
        mixed = [((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}")
                 for c in ("allow", "block")]
        ratios = ratios.withColumn("gram", gram).join(seen, "gram").select("window", *mixed)
    return materialize(ratios.select("window", (F.log("p_allow") - F.log("p_block")).alias("ratio")),
                       "url_ratios")


def threshold(scored: DataFrame) -> float:
    """The score from which allowing makes the fewest errors, both classes weighing the same.

    It lies midway between the scores it separates. Scores are counted in
    hundredths, so what is compared stays small.
    """
    bins = (scored.where("verdict is not null").groupBy(F.floor(F.col("score") * 100).alias("bin"))
            .agg(F.count_if(F.col("verdict") == "allow").alias("allow"),
                 F.count_if(F.col("verdict") == "block").alias("block")))
    below, every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)) / F.greatest(F.sum(c).over(every), F.lit(1))
    before = F.coalesce(F.lag("bin").over(Window.orderBy("bin")), F.col("bin"))
    best = (bins.select(((F.col("bin") + before) / 200).alias("middle"),
                        (share("allow", below) - share("block", below)).alias("errors"))
            .orderBy("errors", F.abs("middle")).first())
    return best["middle"] if best else 0.0


def url_verdicts(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict, score for every row of ``pages`` (page_id, url).

    The host is lower-cased and both parts are empty for a null URL or one
    without "://". Of the rules that fit, the longest decides; ``score`` is the
    models' mean log-ratio, which decides where ``rule`` is null. Without ruled
    URLs of both kinds the models cannot tell and allow. Repeated rows stay, and
    other columns are ignored.
    """
    found = _first_rule(rules)
    urls = materialize(pages.select("page_id", url_host(F.col("url")).alias("host"),
                                    url_path(F.col("url")).alias("path"))
                       .withColumn("_f", found)
                       .select("page_id", "host", "path", "_f.rule", "_f.verdict"), "urls")
    distinct = urls.groupBy("host", "path").agg(F.first("verdict").alias("verdict"))
    scored = materialize(_windows(distinct, "host", "path", "verdict").join(log_ratios(urls), "window")
                         .groupBy("host", "path", "verdict").agg(F.avg("ratio").alias("score")), "url_scores")
    judged = F.when(F.col("score") >= threshold(scored), "allow").otherwise("block")
    return (urls.join(scored.drop("verdict"), ["host", "path"])
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score"))
