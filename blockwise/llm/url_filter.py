"""URL filter: host and path rules first, then a ratio of two character language models.

The rules' own verdicts label part of the URLs.  A model of the accepted and one of the rejected
URLs are learned from all of those: variable-order Markov models over characters, where the context
shortens as far as it was not seen (Witten-Bell smoothing).  Other URLs are judged whole by the
difference of the two log-likelihoods per character, against a threshold set on labelled URLs that
the models did not see.

Spark counts the windows of characters and works out their likelihoods, order by order, in tables
that grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockwise.llm.rows import crc_remainder, written
from blockwise.session import small_side

# A character and at most so many less one before it.
ORDER = 7
# Different characters that a model reckons with.
ALPHABET = 64
# Log-likelihoods are added up as whole numbers of this size, so that sums do not depend on order.
UNIT = 1e-6


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path`` and ``rule``, the longest rule that fits or null."""
    url = F.col(url_col)
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    taken = {"host", "path", "rule"}
    out = pages.select(*[pages[c] for c in pages.columns if c.lower() not in taken], F.coalesce(F.translate(host, upper, lower), F.lit("")).alias("host"),
                       F.coalesce(path, F.lit("")).alias("path"))
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is asked first
        here = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fit = F.when(here & F.col("path").startswith(rule.path), rule.text).otherwise(fit)
    return out.withColumn("rule", fit)


def _windows(url: str) -> Column:
    """The URL's windows of ``ORDER`` characters, each ending at one character, the end included.
    Letters A-Z count as lower case and all digits as one."""
    plain = F.translate(url, "ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", "abcdefghijklmnopqrstuvwxyz000000000")
    padded = F.concat(F.lit("\1" * (ORDER - 1)), plain, F.lit("\2"))
    return F.transform(F.sequence(F.lit(1), F.char_length(url) + 1), lambda k: F.substring(padded, k, F.lit(ORDER)))


def window_ratios(windows: DataFrame) -> DataFrame:
    """(gram, ratio): for each window, the logarithm of how much likelier its last character is after
    those before it in accepted URLs than in rejected ones, in ``UNIT``.

    ``windows`` has (gram, accepted, rejected), with the number of labelled URLs' windows of each kind,
    0 for windows to be judged only.  At each order the longer context gets as much say as its counts
    against its number of different followers.
    """
    kinds = ("accepted", "rejected")
    shorter = None
    for size in range(1, ORDER + 1):
        grams = windows.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        if shorter is None:
            grams = grams.withColumns({f"p_{k}": F.lit(1 / ALPHABET) for k in kinds})
        else:
            grams = grams.withColumn("rest", F.expr(f"right(gram, {size - 1})")).join(shorter, "rest").drop("rest")
        context = Window.partitionBy(F.expr(f"left(gram, {size - 1})"))
        totals = {f"{name}_{k}": total.over(context) for k in kinds for name, total in (("total", F.sum(k)), ("others", F.count_if(F.col(k) > 0)))}
        own = {k: F.when(F.col(f"total_{k}") > 0, (F.col(k) + F.col(f"others_{k}") * F.col(f"p_{k}")) / (F.col(f"total_{k}") + F.col(f"others_{k}")))
               .otherwise(F.col(f"p_{k}")).alias(f"p_{k}") for k in kinds}
        shorter = grams.withColumns(totals).select(F.col("gram").alias("rest"), *own.values())
    return shorter.select(F.col("rest").alias("gram"), F.round((F.ln("p_accepted") - F.ln("p_rejected")) / UNIT).cast("long").alias("ratio"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``log_ratio`` (per character; over 0 speaks for
    the URL) and ``verdict`` (allow or block).

    A rule decides where one fits, else the models do, from the whole URL.  A fifth of the URLs with a
    rule, by a hash of the URL, is kept from the models and sets the threshold: the one that does best
    on both kinds of URL, weighed alike.  Null URLs and those without ``://`` have an empty host and
    path, so that no rule fits; a null URL is judged like an empty one.  Repeated rows are judged
    alike; columns of these names are replaced.
    """
    ruled = apply_rules(pages, rules, url_col).drop("log_ratio", "verdict").withColumn("__url", F.coalesce(url_col, F.lit("")))
    accepted = F.col("rule").isin([r.text for r in rules if r.verdict == "allow"])
    urls = ruled.groupBy("__url").agg(F.first(accepted).alias("accepted"), F.count(F.lit(1)).alias("n"))
    urls = written(urls.withColumn("unseen", crc_remainder(F.col("__url"), 5) == 0), "urls")

    def learned(verdict) -> Column:
        return F.sum(F.when(F.coalesce(verdict, F.lit(False)) & ~F.col("unseen"), F.col("n")).otherwise(0))

    spelled = urls.select("*", F.explode(_windows("__url")).alias("gram"))
    windows = written(spelled.groupBy("gram").agg(learned(F.col("accepted")).alias("accepted"), learned(~F.col("accepted")).alias("rejected")), "url-windows")
    ratios = small_side(window_ratios(windows))
    scored = spelled.select("__url", "gram").join(ratios, "gram").groupBy("__url").agg((F.avg("ratio") * UNIT).alias("log_ratio"))
    scored = written(urls.join(scored, "__url"), "url-scores")

    # Counted in bins of a hundredth between -5 and 5, so the driver gets at most 1001 rows.
    bins = scored.where("unseen AND accepted IS NOT NULL").groupBy(F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), "log_ratio")), 2).alias("bin")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("bad"))
    bins = bins.orderBy("bin").toPandas()
    threshold = 0.0
    if len(bins) and bins["good"].sum() and bins["bad"].sum():
        right = bins["good"][::-1].cumsum()[::-1] / bins["good"].sum() + (bins["bad"].cumsum() - bins["bad"]) / bins["bad"].sum()
        best = right[right == right.max()].index
        k = best[len(best) // 2]
        # Halfway to the next lower URLs: those to be judged are less clear than those with a rule.
        threshold = float(bins["bin"][k] + bins["bin"][max(k - 1, 0)]) / 2
    judged = ruled.join(scored.select("__url", "log_ratio"), "__url")
    allowed = F.when(F.col("rule").isNotNull(), accepted).otherwise(F.col("log_ratio") >= threshold)
    return judged.withColumn("verdict", F.when(allowed, "allow").otherwise("block")).drop("__url")
