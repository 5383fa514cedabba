"""Tables maintained by incremental upserts, without reprocessing history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crowdtone.functions.times import timestamp_to_utc_date, end_of_day
from crowdtone.operators.history import decay_totals
from crowdtone.operators.posts import POLL_VERSION, normalize_feed
from crowdtone.operators.scoring import explode_tagged_mentions
from crowdtone.operators.totals import entity_sentiment, total_sums
from crowdtone.schemas import POST_SCHEMA, TOTALS_SCHEMA
from crowdtone.session import materialize, materialize_as_table
from crowdtone.settings import Weighting
from crowdtone.sinks.kept_table import VersionedTable


class CurrentPosts:
    """The latest known state of each post, with the number of `polls` that returned it."""

    SCHEMA = f"{POST_SCHEMA}, community string, fetch_id bigint, fetched_at timestamp, polls bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self.SCHEMA, self._combine)

    def read(self) -> DataFrame:
        """Return the latest committed version of the table."""
        return self._table.read()

    def apply(self, polls: DataFrame) -> None:
        """Upsert a batch of polls. Late-arriving polls never overwrite newer data.

        Batches arrive in `fetch_id` order, so only polls above the high-water mark are counted,
        which makes the upsert idempotent.
        """
        watermark = self._table.notes.get("last_fetch_id")
        is_new = "true" if watermark is None else f"fetch_id > {watermark}L"
        changes = materialize(
            normalize_feed(polls)
            .groupBy("id")
            .agg(
                expr(f"max_by(struct(*), {POLL_VERSION}) AS post"),
                expr(f"count(DISTINCT if({is_new}, fetch_id, NULL)) AS polls"),
                expr("max(fetch_id) AS greatest"),
            )
        )
        (max_id,) = changes.selectExpr("max(greatest)").first()
        if max_id is not None:
            metadata = {
                "last_fetch_id": max_id if watermark is None else max(max_id, watermark)
            }
            self._table.merge(
                self._table.version + 1, changes.select("post.*", "polls"), metadata
            )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        merged = df.groupBy("id").agg(
            expr(f"max_by(struct(* EXCEPT (polls)), {POLL_VERSION}) AS post"),
            expr("sum(polls) AS polls"),
        )
        return merged.select("post.*", "polls")


class DecayedTotals:
    """Entity totals decayed to the end of the latest applied day, batched by UTC tagging date."""

    SCHEMA = f"{TOTALS_SCHEMA}, last_day date"

    def __init__(
        self, spark: SparkSession, path: str, weighting: Weighting = Weighting()
    ) -> None:
        self._table = VersionedTable(spark, path, self.SCHEMA, self._combine)
        self._weighting = weighting

    def read(self) -> DataFrame:
        """Return the latest committed version of the table."""
        return self._table.read()

    def applied_days(self) -> list[date]:
        """Return the days merged so far. Each is committed atomically with its totals."""
        return sorted(map(date.fromisoformat, self._table.notes))

    def catch_up(self, tagged_posts: DataFrame) -> None:
        """Merge unprocessed posts from `tagged_posts`, one day at a time.

        Partial days are supported. The table tracks a `post_no` high-water mark per day, and posts
        above it are merged as a new batch, decayed from their own day. Raises `ValueError` without
        modifying the table if a day has more posts at or below its mark than were merged.
        """
        watermarks = ", ".join(
            f"DATE'{day}', {max_post_no}L"
            for day, (max_post_no, _) in self._table.notes.items()
        )
        is_merged = f"post_no <= map({watermarks})[last_day]" if watermarks else "false"
        dated_posts = tagged_posts.withColumn(
            "last_day", timestamp_to_utc_date("tagged_at")
        )
        dated_posts = dated_posts.withColumn(
            "is_new", expr(f"({is_merged}) IS NOT TRUE")
        )
        daily_stats = dated_posts.groupBy("last_day").agg(
            expr("min(if(is_new, post_no, NULL)) AS first"),
            expr("max(post_no) AS last"),
            expr("count_if(is_new) AS new"),
            expr("count_if(NOT is_new) AS old"),
        )
        progress_by_day, min_post_nos = {}, []
        for day, min_post_no, max_post_no, new_count, old_count in sorted(
            daily_stats.collect()
        ):
            _, merged_count = self._table.notes.get(day.isoformat(), (None, 0))
            if old_count > merged_count:
                raise ValueError(
                    f"posts of {day} have arrived out of the order of post_no"
                )
            if new_count:
                progress_by_day[day] = (max_post_no, merged_count + new_count)
                min_post_nos.append(min_post_no)
        if not progress_by_day:
            return

        # Read full rows only for new posts, in one pass. Each merge then reads its day's totals.
        new_posts = dated_posts.filter(f"post_no >= {min(min_post_nos)}L AND is_new")
        mentions = explode_tagged_mentions(
            new_posts, self._weighting, end_of_day("last_day")
        )
        totals = entity_sentiment(mentions, by=["last_day"]).sortWithinPartitions(
            "last_day"
        )
        totals = materialize_as_table(totals)
        for day, progress in progress_by_day.items():
            self._merge(totals.filter(f"last_day = DATE'{day}'"), day, progress)

    def _merge(self, batch: DataFrame, day: date, progress: tuple[int, int]) -> None:
        stored_day = max(self.applied_days(), default=day)
        as_of = max(day, stored_day)
        stored_df = decay_totals(
            self.read(), str((as_of - stored_day).days), self._weighting
        )
        df = stored_df.unionByName(
            decay_totals(batch, str((as_of - day).days), self._weighting)
        )
        metadata = {**self._table.notes, day.isoformat(): progress}
        self._table.replace(self._table.version + 1, self._combine(df), metadata)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("entity").agg(
            *total_sums(), expr("max(last_day) AS last_day")
        )
