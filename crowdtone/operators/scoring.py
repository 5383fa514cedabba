"""Score posts and extract weighted, labelled organisation mentions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, posexplode, sort_array

from crowdtone.functions.text import combined_text, distinct_orgs, org_names_or_null
from crowdtone.functions.tone import normalize_tone, normalize_tone_strict
from crowdtone.functions.weights import post_weight
from crowdtone.operators.names import build_name_matcher
from crowdtone.operators.posts import drop_blank_text
from crowdtone.operators.tone import build_lexicon_classifier
from crowdtone.settings import Weighting

Annotator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scorer:
    """Annotates posts with entities, a tone label and a weight.

    Attributes:
        find_entities: Adds `entities`, an array of spans with `text` and `label`, from `text`.
        classify_tone: Adds `label` from `text`.
        weighting: Parameters for computing post weights.

    Both annotators can be lookup-based, as in `from_lists`, or models from `crowdtone.inference`.
    """

    find_entities: Annotator
    classify_tone: Annotator
    weighting: Weighting = Weighting()

    @classmethod
    def from_lists(
        cls, names: DataFrame, lexicon: DataFrame, weighting: Weighting = Weighting()
    ) -> "Scorer":
        """Build a scorer from an entity name table and a sentiment lexicon."""
        return cls(
            build_name_matcher(names), build_lexicon_classifier(lexicon), weighting
        )

    def score(self, posts: DataFrame, as_of: Column | None = None) -> DataFrame:
        """Add `text`, `entities`, `label` and `weight`. An unknown tone fails the job.

        `as_of` sets a per-row reference time for the weight.
        """
        annotated = self.classify_tone(self.find_entities(with_text(posts)))
        return annotated.withColumns(
            {
                "label": normalize_tone_strict("label"),
                "weight": post_weight(self.weighting, as_of),
            }
        )

    def mentions(self, posts: DataFrame, as_of: Column | None = None) -> DataFrame:
        """Score posts and return one row per organisation mention."""
        return explode_org_mentions(self.score(posts, as_of))


def with_text(posts: DataFrame) -> DataFrame:
    """Add `text`, the concatenated and trimmed title and body."""
    return posts.withColumn("text", combined_text())


def explode_entity_spans(posts: DataFrame) -> DataFrame:
    """Return one row per span in `entities`: `id`, `span_no`, `start`, `entity` and `label`."""
    # An inner explode makes Spark add a filter on the array, which would search each text twice.
    return (
        posts.selectExpr("id", "posexplode_outer(entities) AS (place, span)")
        .filter("place IS NOT NULL")
        .selectExpr(
            "id",
            "place + 1 AS span_no",
            "span.start",
            "span.text AS entity",
            "span.label",
        )
    )


def explode_org_mentions(posts: DataFrame) -> DataFrame:
    """Explode posts to one row per organisation span in `entities`, adding `span_no` and `entity`."""
    return (
        posts.select("*", posexplode(org_names_or_null()).alias("span_no", "entity"))
        .filter("entity <> ''")
        .withColumn("span_no", expr("span_no + 1"))
    )


def count_mentions_per_post(posts: DataFrame) -> DataFrame:
    """Explode posts to one row per organisation in `entities`, adding `entity` and `mentions`.

    Counts come from run-length encoding each post's sorted names, which avoids a shuffle.
    """
    run_ends_sql = "transform(_names, (name, place) -> if(name <=> get(_names, place + 1), 0, place + 1))"
    run_lengths_sql = """
        transform(_ends, (stop, run) -> struct(
            _names[stop - 1] AS entity, stop - coalesce(get(_ends, run - 1), 0L) AS mentions))
    """
    return (
        posts.withColumn("_names", sort_array(org_names_or_null()))
        .withColumn("_ends", expr(f"array_remove({run_ends_sql}, 0)"))
        .selectExpr(*posts.columns, f"inline({run_lengths_sql})")
        .filter("entity <> ''")
    )


def weight_tagged_posts(
    tagged: DataFrame, weighting: Weighting, as_of: Column | None = None
) -> DataFrame:
    """Add `label` and `weight` to posts tagged by external models, filtering out unknown tones."""
    labelled = tagged.withColumns(
        {"label": normalize_tone(), "weight": post_weight(weighting, as_of)}
    )
    return labelled.filter("label IS NOT NULL")


def explode_tagged_mentions(
    tagged: DataFrame, weighting: Weighting, as_of: Column | None = None
) -> DataFrame:
    """Return one row per organisation mention in the output of `weight_tagged_posts`."""
    return explode_org_mentions(weight_tagged_posts(tagged, weighting, as_of))


def with_orgs(posts: DataFrame) -> DataFrame:
    """Drop blank posts and add `orgs`, the distinct organisations in `entities`."""
    return drop_blank_text(posts).withColumn("orgs", distinct_orgs())


def explode_distinct_orgs(posts: DataFrame) -> DataFrame:
    """Explode non-blank posts to one row per distinct organisation, adding `entity`."""
    return drop_blank_text(posts).withColumn("entity", explode(distinct_orgs()))
