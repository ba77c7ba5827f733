"""Fixed-window sessions of web visitors.

A visitor is a ``(client_ip, user_agent)`` pair compared as exact strings.
Its sessions are fixed windows of ``interval`` seconds counted from its first
hit ``t0``: window ``k`` covers ``t0 + k*I`` to ``t0 + (k+1)*I`` with both ends
included, so a hit exactly on a later boundary lies in two sessions.  Idle
time does not restart a window and activity does not extend it.

The window of a hit follows from arithmetic on ``t - t0``, so the only join is
the one that brings each visitor's ``t0`` and ids to its hits, and that join
splits very active visitors over several tasks (see ``skew``).  Aggregations
group by the visitor and window index as hash aggregations combined
map-side, and never collect a visitor's hits into one place.

Ids are deterministic and unique: each visitor has a range of numbers (see
``ids``); ``client_id`` is the first of them and ``session_id`` is ``client_id``
plus the window index.  Reports that show no ids can skip the numbering of
visitors (``Sessions(..., ids=False)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.fields import epoch_seconds
from clickwise.operators import skew
from clickwise.operators.ids import number_visitors

VISITOR = ("client_ip", "user_agent")
DEFAULT_INTERVAL = 900


def check_interval(interval: int) -> int:
    if int(interval) != interval or interval <= 0:
        raise ValueError(f"session interval must be a positive whole number of seconds, got {interval!r}")
    return int(interval)


def valid_hits(parsed: DataFrame) -> DataFrame:
    """Rows that can take part in a session, with ``t`` in whole epoch seconds."""
    return parsed.where(
        F.col("timestamp").isNotNull() & F.col("client_ip").isNotNull() & F.col("user_agent").isNotNull()
    ).withColumn("t", epoch_seconds(F.col("timestamp")))


def visitor_spans(parsed: DataFrame) -> DataFrame:
    """First and last hit second of every visitor, NULL parts forming groups.

    ``hits`` counts the visitor's rows with a time.  This is one aggregation
    combined map-side, so a very active visitor costs no more than others.
    """
    return parsed.groupBy(*VISITOR).agg(
        epoch_seconds(F.min("timestamp")).alias("timestamp_start"),
        epoch_seconds(F.max("timestamp")).alias("timestamp_end"),
        F.count("timestamp").alias("hits"),
    )


@dataclass
class Sessions:
    """Sessions of one parsed log at one interval.

    ``parsed`` has the parsed-log columns.  With ``ids`` false the tables carry
    no ``session_id`` or ``client_id``, and the visitors are not numbered, which
    saves a shuffle of the visitor table.
    """

    parsed: DataFrame
    interval: int = DEFAULT_INTERVAL
    rows_per_task: int | None = None
    ids: bool = True

    def __post_init__(self) -> None:
        self.interval = check_interval(self.interval)
        self.rows_per_task = skew.rows_per_task(self.parsed.sparkSession, self.rows_per_task)

    # -- visitors -------------------------------------------------------
    @property
    def visitor_table(self) -> DataFrame:
        """Every visitor's span, and ``client_id`` if the sessions have ids."""
        return self._numbered(visitor_spans(self.parsed))

    def _numbered(self, spans: DataFrame) -> DataFrame:
        return number_visitors(spans, self.interval) if self.ids else spans

    def anchors(self) -> DataFrame:
        """Visitors that own at least one valid hit, with ``t0``.

        The filter names both ends of the span, so that every reader of this table
        needs the same aggregates and Spark computes them once.
        """
        spans = visitor_spans(self.parsed).where(
            F.col("client_ip").isNotNull() & F.col("user_agent").isNotNull() & (F.col("timestamp_start") <= F.col("timestamp_end"))
        )
        return self._numbered(spans).select(*VISITOR, *self.id_columns, F.col("timestamp_start").alias("t0"), "hits")

    @property
    def id_columns(self) -> tuple[str, ...]:
        return ("client_id",) if self.ids else ()

    def anchored(self, hits: DataFrame) -> DataFrame:
        """Attach ``client_id`` and ``t0`` to valid hits, splitting hot visitors."""
        return skew.join_split_hot_keys(
            hits,
            self.anchors(),
            VISITOR,
            weight="hits",
            salt=skew.row_salt(),
            limit=self.rows_per_task,
        ).drop("hits")

    # -- windows --------------------------------------------------------
    def windowed(self, anchored: DataFrame, closed: bool = True) -> DataFrame:
        """One row per hit and window holding it, with window index ``k``.

        With ``closed`` a hit on a later window boundary is in both windows;
        otherwise windows are half-open and each hit is in exactly one.
        """
        i = self.interval
        d = F.col("t") - F.col("t0")
        k = F.floor(d / F.lit(i)).cast("long")
        if closed:
            ks = F.when((d > 0) & (d % F.lit(i) == 0), F.array(k - 1, k)).otherwise(F.array(k))
            rows = anchored.withColumn("k", F.explode(ks))
        else:
            rows = anchored.withColumn("k", k)
        return rows.withColumn("window_start", F.col("t0") + F.col("k") * F.lit(i))

    # -- tables ---------------------------------------------------------
    def window_starts(self) -> DataFrame:
        """Every candidate window start of every visitor with a time, empty ones included."""
        i = self.interval
        v = self.visitor_table.where(F.col("timestamp_start").isNotNull())
        last_k = F.floor((F.col("timestamp_end") - F.col("timestamp_start")) / F.lit(i)).cast("long") + 1
        return v.select(
            *VISITOR,
            *self.id_columns,
            "timestamp_start",
            F.explode(F.sequence(F.lit(0).cast("long"), last_k)).alias("k"),
        ).withColumn("window_start", F.col("timestamp_start") + F.col("k") * F.lit(i))

    def grid(self) -> DataFrame:
        """One candidate session per visitor and window, with bounds and ids."""
        return self.window_starts().select(
            "client_id",
            *VISITOR,
            F.col("window_start").alias("session_start"),
            (F.col("window_start") + F.lit(self.interval)).alias("session_end"),
            (F.col("client_id") + F.col("k")).alias("session_id"),
        )

    def sessionized(self, columns: tuple[str, ...]) -> DataFrame:
        """One row per valid hit and session holding it.

        Output: ``session_id, client_id, window_start, timestamp`` (epoch
        seconds) followed by ``columns`` of the parsed log.
        """
        hits = valid_hits(self.parsed)
        rows = self.windowed(self.anchored(hits))
        return rows.select(
            (F.col("client_id") + F.col("k")).alias("session_id"),
            "client_id",
            "window_start",
            F.col("t").alias("timestamp"),
            *[c for c in columns if c != "timestamp"],
        )

    def summary(self, closed: bool = True) -> DataFrame:
        """Hit count, first and last hit and length of every non-empty session."""
        hits = valid_hits(self.parsed).select(*VISITOR, "t")
        return summarize(self.windowed(self.anchored(hits), closed), self.interval, self.ids)

    def url_first_hits(self) -> DataFrame:
        """One row per session and URL (NULL included) with its earliest hit."""
        hits = valid_hits(self.parsed).select(*VISITOR, "t", "request_url")
        rows = self.windowed(self.anchored(hits))
        return url_first_hits(rows, self.ids)

    def unique_urls(self) -> DataFrame:
        """Number of distinct non-NULL URLs per session."""
        return count_unique_urls(self.url_first_hits(), self.ids)

    def summary_with_urls(self) -> DataFrame:
        """Session summaries with ``unique_hits``, from one pass over the hits.

        Hits are aggregated per session and URL, then per session, both
        combined map-side, so summaries and distinct URL counts share one
        anchor join.
        """
        hits = valid_hits(self.parsed).select(*VISITOR, "t", "request_url")
        rows = self.windowed(self.anchored(hits))
        keys = [*VISITOR, *self.id_columns, "k", "window_start"]
        per_url = rows.groupBy(*keys, "request_url").agg(
            F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last")
        )
        per_session = per_url.groupBy(*keys).agg(
            F.sum("n").alias("counts"),
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.count("request_url").alias("unique_hits"),
        )
        return per_session.select(
            *_id_columns(self.ids),
            *VISITOR,
            "window_start",
            "session_start",
            "session_end",
            "counts",
            (F.col("session_end") - F.col("session_start")).alias("session_length"),
            "unique_hits",
        )


def _id_columns(ids: bool) -> list[Column]:
    if not ids:
        return []
    return [(F.col("client_id") + F.col("k")).alias("session_id"), F.col("client_id")]


def summarize(windowed: DataFrame, interval: int, ids: bool = True) -> DataFrame:
    """Session summaries from hit-window rows (``k, t0, t``, visitor, maybe ``client_id``).

    The visitor strings are grouping keys rather than aggregated values, so
    the aggregation stays a hash aggregation combined map-side.
    """
    del interval
    keys = [*VISITOR, *(["client_id"] if ids else []), "k", "window_start"]
    agg = windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("counts"),
        F.min("t").alias("session_start"),
        F.max("t").alias("session_end"),
    )
    return agg.select(
        *_id_columns(ids),
        *VISITOR,
        "window_start",
        "session_start",
        "session_end",
        "counts",
        (F.col("session_end") - F.col("session_start")).alias("session_length"),
    )


def url_first_hits(windowed: DataFrame, ids: bool = True) -> DataFrame:
    keys = [*VISITOR, *(["client_id"] if ids else []), "k", "window_start", "request_url"]
    agg = windowed.groupBy(*keys).agg(F.min("t").alias("first_hit"))
    return agg.select(
        *_id_columns(ids)[:1],
        *VISITOR,
        "window_start",
        "request_url",
        "first_hit",
    )


def count_unique_urls(first_hits: DataFrame, ids: bool = True) -> DataFrame:
    keys = [*(["session_id"] if ids else []), *VISITOR, "window_start"]
    return first_hits.groupBy(*keys).agg(F.count("request_url").alias("unique_hits"))


def interval_sweep(sessions: Sessions, intervals: tuple[int, ...]) -> DataFrame:
    """Session count and mean length for several window lengths in one pass.

    Hits meet their visitor's anchor once; each hit row is then expanded to
    one row per interval (two on a boundary), and a single aggregation keyed
    by interval, visitor and window index yields all the summaries.
    """
    lengths = [check_interval(i) for i in intervals]
    hits = valid_hits(sessions.parsed).select(*VISITOR, "t")
    anchored = sessions.anchored(hits).withColumn(
        "interval_s", F.explode(F.array(*[F.lit(i) for i in lengths]))
    )
    d = F.col("t") - F.col("t0")
    k = F.floor(d / F.col("interval_s")).cast("long")
    ks = F.when((d > 0) & (d % F.col("interval_s") == 0), F.array(k - 1, k)).otherwise(F.array(k))
    rows = anchored.withColumn("k", F.explode(ks))
    per_session = rows.groupBy("interval_s", *VISITOR, "k").agg(
        (F.max("t") - F.min("t")).alias("session_length")
    )
    found = per_session.groupBy("interval_s").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("session_length").alias("avg_length")
    )
    wanted = sessions.parsed.sparkSession.createDataFrame([(i,) for i in lengths], "interval_s int")
    return wanted.join(found, "interval_s", "left").select(
        "interval_s", F.coalesce("sessions", F.lit(0)).alias("sessions"), "avg_length"
    )
