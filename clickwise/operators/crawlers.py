"""Crawlers that pose as browsers, found by the way they browse.

People load the images, styles and scripts of a page, come back to pages, and
pause for seconds or for hours.  A crawler fetches each page once, leaves out
the rest and keeps its pace.  No labels are needed: each visitor with a browser's
agent is compared with the usual such visitor, so most of them must be people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.sessions import VISITOR, valid_hits

#: Visitors with fewer requests are not judged.
MIN_REQUESTS = 20
#: Score from which a visitor counts as a crawler, in standard deviations of the usual visitor's score.
CRAWLER_SCORE = 5.0
#: The most that one habit can add or take away, so that no habit decides alone.
HABIT_LIMIT = 5.0
BROWSER_AGENT = r"^Mozilla/\d"
#: Agents that say what they are: they may look like browsers, but pose as none.
DECLARED_AGENT = r"(?i)bot\b|crawl|spider|https?://|@"
ASSET = r"(?i)^[^?#]*\.(css|js|png|jpe?g|gif|svg|webp|ico|woff2?)([?#]|\z)"
HOUR = 3600


def poses_as_browser(agent: Column) -> Column:
    return agent.rlike(BROWSER_AGENT) & ~agent.rlike(DECLARED_AGENT)


def _pages(hits: DataFrame) -> DataFrame:
    """Per visitor: requests, the share for assets, and how likely two page requests are for the same page."""
    asset = F.coalesce(F.col("request_url").rlike(ASSET), F.lit(False))
    per_url = hits.groupBy(*VISITOR, "request_url").agg(F.count(F.lit(1)).alias("n"))
    page = F.when(~asset, F.col("n").cast("double"))
    found = per_url.groupBy(*VISITOR).agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(page), F.lit(0.0)).alias("pages"),
        F.sum(page * (page - 1)).alias("same"),
    )
    return found.select(
        *VISITOR,
        "requests",
        "pages",
        (1 - F.col("pages") / F.col("requests")).alias("asset_share"),
        F.try_divide("same", F.col("pages") * (F.col("pages") - 1)).alias("return_rate"),
    )


def _pace(hits: DataFrame) -> DataFrame:
    """Per visitor: the standard deviation of the logarithm of its pauses.

    Pauses are measured within each hour, then between a visitor's hours, so no
    task sorts more than an hour's seconds or a visitor's hours.
    """
    seconds = hits.select(*VISITOR, "t", F.floor(F.col("t") / HOUR).alias("hour")).distinct()
    before = F.lag("t").over(Window.partitionBy(*VISITOR, "hour").orderBy("t"))
    hours = (
        seconds.withColumn("pause", F.ln(F.col("t") - before))
        .groupBy(*VISITOR, "hour")
        .agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            F.count("pause").alias("n"),
            F.coalesce(F.sum("pause"), F.lit(0.0)).alias("total"),
            F.coalesce(F.sum(F.col("pause") ** 2), F.lit(0.0)).alias("squares"),
        )
    )
    idle = F.ln(F.col("first") - F.lag("last").over(Window.partitionBy(*VISITOR).orderBy("hour")))
    sums = (
        hours.withColumn("idle", idle)
        .groupBy(*VISITOR)
        .agg(
            (F.sum("n") + F.count("idle")).alias("pauses"),
            (F.sum("total") + F.coalesce(F.sum("idle"), F.lit(0.0))).alias("total"),
            (F.sum("squares") + F.coalesce(F.sum(F.col("idle") ** 2), F.lit(0.0))).alias("squares"),
        )
    )
    variance = F.try_divide("squares", "pauses") - F.try_divide("total", "pauses") ** 2
    return sums.select(*VISITOR, "pauses", F.sqrt(F.greatest(variance, F.lit(0.0))).alias("pause_spread"))


def _usual(habit: str) -> Column:
    quarter = F.percentile_approx(habit, [0.25, 0.5, 0.75], 10_000)
    return F.struct(quarter[1].alias("middle"), ((quarter[2] - quarter[0]) / 1.349).alias("spread")).alias(habit)


def score_browser_agents(parsed: DataFrame) -> DataFrame:
    """Every visitor with a browser's agent, its habits, a ``score`` and whether it is a ``crawler``.

    The score adds up how far each habit falls short of the usual visitor's, in
    units of what visitors differ by and what chance explains at this number of
    requests.  Visitors with too few requests have no score and are no crawlers.
    Hits without a time, address or agent are left out; hits without a URL count as pages.
    """
    hits = valid_hits(parsed).where(poses_as_browser(F.col("user_agent"))).select(*VISITOR, "t", "request_url")
    habits = _pages(hits).join(_pace(hits), list(VISITOR))
    judged = (F.col("requests") >= MIN_REQUESTS) & (F.col("pages") > 1) & (F.col("pauses") > 1)
    usual = habits.where(judged).agg(F.struct(*map(_usual, ("asset_share", "return_rate", "pause_spread"))).alias("usual"))

    def shortfall(habit: str, chance: Column) -> Column:
        """``chance`` is the variance that the usual visitor would show by chance."""
        middle, spread = F.col(f"usual.{habit}.middle"), F.col(f"usual.{habit}.spread")
        distance = F.try_divide(middle - F.col(habit), F.sqrt(spread**2 + chance))
        return F.greatest(F.lit(-HABIT_LIMIT), F.least(F.lit(HABIT_LIMIT), F.coalesce(distance, F.lit(0.0))))

    assets, returns, pauses = (F.col(f"usual.{h}.middle") for h in ("asset_share", "return_rate", "pause_spread"))
    total = (
        shortfall("asset_share", assets * (1 - assets) / F.col("requests"))
        + shortfall("return_rate", F.try_divide(2 * returns, F.col("pages") * (F.col("pages") - 1)))
        + shortfall("pause_spread", F.try_divide(pauses**2, 2 * F.col("pauses")))
    )
    scored = habits.withColumn("usual", usual.scalar()).withColumn("score", F.when(judged, total / 3**0.5))
    return scored.select(
        *VISITOR,
        "requests",
        "asset_share",
        "return_rate",
        "pause_spread",
        "score",
        F.coalesce(F.col("score") >= CRAWLER_SCORE, F.lit(False)).alias("crawler"),
    )


def without_crawlers(parsed: DataFrame, scored: DataFrame) -> DataFrame:
    """The parsed log without the hits of visitors that ``scored`` calls crawlers."""
    return parsed.join(scored.where("crawler").select(*VISITOR), list(VISITOR), "left_anti").select(*parsed.columns)
