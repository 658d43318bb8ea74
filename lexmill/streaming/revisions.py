"""Article revision history, maintained incrementally from duplicate and late deliveries.

A late fetch can split an existing version, so every fetch is retained in Spark's keyed state store.
The state holds each fetch's timestamp, digest and sentiment, but not its text. A batch reads and
updates only the affected keys and never scans the stored data. State is keyed by article and day,
which limits skew by spreading frequently fetched articles across many keys and tasks. There is no
watermark, so late fetches are always processed.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.dates import utc_day
from lexmill.functions.text import words
from lexmill.operators.distribution import broadcast_if_small
from lexmill.sources.binding import bind
from lexmill.sources.filesystem import Location
from lexmill.sources.news import ARTICLE_KEY, with_feed_key
from lexmill.streaming.merge_table import MergeTable

ARTICLE_DAY = (*ARTICLE_KEY, "day")
# The lexicon is inlined in the query plan to score text before the stateful aggregation.
MAX_LEXICON_WORDS = 200_000


class RevisionHistory:
    """Version history per article. A new version starts when the text changes between fetches.

    ``lexicon`` has ``word`` and ``value`` columns. For each article and UTC day, the ``history``
    table stores the ``runs`` of consecutive fetches with identical text.
    """

    SCHEMA = (
        "feed_key string, article_id string, day date, fetches int, runs array<struct<"
        "valid_from: timestamp, digest: binary, sentiment: bigint, fetches: int>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, companies: DataFrame, lexicon: DataFrame
    ):
        bind(Location(spark, folder), "settings", self.SCHEMA, lexicon)
        self.folder = folder
        self._feeds = broadcast_if_small(with_feed_key(companies).select("feed_key"))
        self._sentiment = _sum_lexicon_values(F.col("words"), lexicon)
        self._days = MergeTable(
            spark, f"{folder}/history", self.SCHEMA, _deduplicate_days
        )

    def changes(self, deliveries: DataFrame) -> DataFrame:
        """Build the stateful query that, in update mode, emits each batch's affected article-days.

        Deliveries from unknown feeds are dropped. Text comparison is null-safe.
        """
        digest = F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b"")).alias("digest")
        day = utc_day("fetched_at").alias("day")
        matched = deliveries.join(self._feeds, "feed_key", "left_semi")
        # Using a generator tokenizes the text once instead of once per distinct lexicon value.
        tokens = F.explode(F.array(words("text"))).alias("words")
        fetches = matched.select(*ARTICLE_KEY, day, "fetched_at", digest, tokens)
        fetch = F.struct("fetched_at", "digest", self._sentiment.alias("sentiment"))
        days = fetches.groupBy(*ARTICLE_DAY).agg(
            F.sort_array(F.collect_set(fetch)).alias("all")
        )
        return _collapse_into_runs(days)

    def apply(self, load: str, rows: DataFrame) -> None:
        """Write one batch of ``changes`` to the history table."""
        if self._days.has(load):
            # A replayed batch is already committed, but must still run to update the state store.
            rows.write.format("noop").mode("append").save()
        self._days.apply(load, rows)

    def read(self) -> DataFrame:
        """Return one row per article and 1-based ``version``.

        Each row has the fetch count (``fetches``), validity interval (``valid_from``,
        ``valid_to``), ``sentiment``, and sentiment change from the previous version (``shift``).
        """
        days = self._days.read()
        runs = days.join(_compute_day_boundaries(days), list(ARTICLE_DAY)).select(
            *ARTICLE_KEY,
            "runs",
            "before",
            "after",
            F.posexplode("runs").alias("place", "run"),
        )
        run_index = F.col("place")
        start = F.col("run.valid_from")
        end = F.coalesce(F.get("runs", run_index + 1)["valid_from"], "after")
        prev_sentiment = F.coalesce(
            F.get("runs", run_index - 1)["sentiment"], "before.sentiment"
        )
        version = (
            (F.col("before.versions") + run_index + 1).cast("int").alias("version")
        )
        return runs.groupBy(*ARTICLE_KEY, version).agg(
            F.sum("run.fetches").alias("fetches"),
            F.min(start).alias("valid_from"),
            F.max_by(end, start).alias("valid_to"),
            F.min("run.sentiment").alias("sentiment"),
            F.min_by(F.col("run.sentiment") - prev_sentiment, start).alias("shift"),
        )


def _sum_lexicon_values(tokens: Column, lexicon: DataFrame) -> Column:
    """Sum lexicon values over a token array, using one hash set per distinct value."""
    entries = lexicon.dropna().groupBy("word").agg(F.sum("value").alias("value"))
    nonzero_entries = entries.filter(F.col("value") != 0).take(MAX_LEXICON_WORDS + 1)
    if len(nonzero_entries) > MAX_LEXICON_WORDS:
        raise ValueError(f"a stream is scored with at most {MAX_LEXICON_WORDS:,} words")
    words_by_value = defaultdict(list)
    for word, value in nonzero_entries:
        words_by_value[value].append(word)

    def score_matches(value: int) -> Column:
        matches = F.filter(tokens, lambda word: word.isin(words_by_value[value]))
        return F.zeroifnull(F.array_size(matches)).cast("bigint") * value

    return sum(map(score_matches, sorted(words_by_value)), F.lit(0).cast("bigint"))


def _collapse_into_runs(days: DataFrame) -> DataFrame:
    """Run-length encode each day's sorted fetches (``all``) as ``runs``, with a total count."""
    n_fetches = F.size("all")

    def is_run_start(pos: Column) -> Column:
        return ~F.get("all", pos)["digest"].eqNullSafe(F.get("all", pos - 1)["digest"])

    def build_run(start: Column, run_index: Column) -> Column:
        first = F.get("all", start)
        end = F.coalesce(F.get("opening", run_index + 1), n_fetches)
        return F.struct(
            first["fetched_at"].alias("valid_from"),
            first["digest"].alias("digest"),
            first["sentiment"].alias("sentiment"),
            (end - start).alias("fetches"),
        )

    df = days.withColumn(
        "opening", F.filter(F.sequence(F.lit(0), n_fetches - 1), is_run_start)
    )
    runs = F.transform("opening", build_run).alias("runs")
    return df.select(*ARTICLE_DAY, n_fetches.alias("fetches"), runs)


def _deduplicate_days(days: DataFrame) -> DataFrame:
    """Keep the latest row per article and day, ranked by fetch count since it never decreases."""
    row_num = F.row_number().over(
        Window.partitionBy(*ARTICLE_DAY).orderBy(F.desc("fetches"))
    )
    return days.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")


def _compute_day_boundaries(days: DataFrame) -> DataFrame:
    """Compute cross-day context using a window over one narrow row per article and day.

    ``before`` holds the number of ``versions`` that ended before the day's first run, and the
    previous day's last ``sentiment``. ``after`` is the timestamp of the next day's first fetch.
    """
    first = F.element_at("runs", 1)
    last = F.element_at("runs", -1)
    boundaries = days.select(
        *ARTICLE_DAY,
        first.alias("first"),
        last.alias("last"),
        F.size("runs").alias("runs"),
    )
    window = Window.partitionBy(*ARTICLE_KEY).orderBy("day")
    adjacent_cols = {
        "previous": F.lag("last").over(window),
        "after": F.lead("first.valid_from").over(window),
    }
    is_continuation = (
        F.col("previous.digest").eqNullSafe(F.col("first.digest")).cast("int")
    )
    prior_versions = F.sum(F.col("runs") - is_continuation).over(window) - F.col("runs")
    before = F.struct(prior_versions.alias("versions"), "previous.sentiment").alias(
        "before"
    )
    return boundaries.withColumns(adjacent_cols).select(*ARTICLE_DAY, before, "after")
