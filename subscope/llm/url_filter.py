"""Allow or block URLs by rules, and by character language models where no rule fits.

Two smoothed models of URL characters are learned, one from the URLs that rules
allow and one from those they block.  An URL is judged by the mean difference of
its characters' log-probabilities under the two; the threshold lies halfway
between the mean scores of allowed and blocked URLs.  Everything is DataFrame
operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A character is predicted from the three before it.
_GRAM = 4
#: 26 letters, one digit class, '/', '.', '-', the start and one class for all else.
_SYMBOLS = 32
#: Weight of the next shorter context, in observations.
_BACKOFF = 4.0


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def _symbols(url: F.Column) -> F.Column:
    """The URL in the models' small alphabet, after three start marks."""
    plain = F.translate(F.translate(url, _UPPER, _LOWER), "123456789", "000000000")
    return F.concat(F.lit("^" * (_GRAM - 1)), F.regexp_replace(plain, "[^a-z0/.\\-]", "~"))


def _model(grams: DataFrame) -> DataFrame:
    """Log-probability difference of each gram's last character: columns gram, gain.

    A context's estimate is mixed with that of the next shorter one, down to a
    uniform choice of symbols.  ``grams`` has counts allowed and blocked.
    """
    for kind in ("allowed", "blocked"):
        share = F.lit(1.0 / _SYMBOLS)
        for size in range(1, _GRAM + 1):
            tail = F.substring("gram", _GRAM - size + 1, size)
            context = F.substring("gram", _GRAM - size + 1, size - 1)
            seen, before = F.sum(kind).over(Window.partitionBy(tail)), F.sum(kind).over(Window.partitionBy(context))
            share = (seen + _BACKOFF * share) / (before + _BACKOFF)
        grams = grams.withColumn(f"p_{kind}", share)
    return grams.select("gram", (F.log("p_allowed") - F.log("p_blocked")).alias("gain"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url): page_id, host, path, rule, verdict, score.

    The longest fitting rule decides; ``rule`` is its host and path.  Other URLs
    are judged by their score against the threshold.  Null URLs, and all when
    rules don't show both kinds, are allowed.  Other columns are ignored; every
    row gives a row.
    """
    host = F.translate(F.regexp_extract("url", "://([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1)
    pages = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    pages = pages.withColumn("rule", rule).withColumn("known", verdict)

    urls = pages.where("url is not null").groupBy("url").agg(F.first("known").alias("known"), F.count("*").alias("pages"))
    grams = urls.select("url", "known", "pages", F.explode(
        F.regexp_extract_all(_symbols(F.col("url")), F.lit(f"(?=(.{{{_GRAM}}}))"), F.lit(1))).alias("gram"))
    counts = grams.groupBy("gram").agg(
        *(F.sum(F.when(F.col("known") == v, F.col("pages")).otherwise(0)).alias(name)
          for v, name in (("allow", "allowed"), ("block", "blocked"))))
    # The table has at most 32 ** 4 rows, whatever the number of URLs.
    scores = grams.join(F.broadcast(_model(counts)), "gram").groupBy("url", "known", "pages").agg(F.avg("gain").alias("score"))
    means = scores.agg(*(F.sum(F.when(F.col("known") == v, F.col("score") * F.col("pages")))
                         / F.sum(F.when(F.col("known") == v, F.col("pages"))) for v in ("allow", "block")))
    threshold = means.toDF("allowed", "blocked").select(((F.col("allowed") + F.col("blocked")) / 2).alias("threshold"))
    judged = scores.select("url", "score").join(F.broadcast(threshold))
    judged = pages.join(judged, "url", "left")
    by_score = F.when(F.col("score") < F.col("threshold"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("known", by_score).alias("verdict"), "score")
