"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pyarrow.parquet as pq
import pytest

from crowdtone.jobs.datasets import store_entity_index
from crowdtone.operators.totals import entity_sentiment
from crowdtone.plans import inputs
from crowdtone.plans.catalog import QUERIES
from crowdtone.session import overridden
from crowdtone.sources.csv_archive import read_archive_csv
from crowdtone.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        df = QUERIES[query](spark, data_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_entity_sentiment_uses_two_shuffles_and_one_arrow_eval(
    spark, data_dir, plan_of
):
    mentions = inputs.load_rule_based_scorer(spark, data_dir).mentions(
        inputs.load_all_posts(spark, data_dir)
    )
    plan = plan_of(entity_sentiment(mentions))
    assert (nodes(plan, "Exchange"), nodes(plan, "ArrowEvalPython")) == (2, 1)
    assert (plan.count("find_names("), plan.count("word_balance(")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    ["extract_entities", "classify_tone", "name_list_evaluation", "tone_agreement"],
)
def test_text_udf_is_evaluated_once(plan_of, query):
    plan = plan_of(query)
    assert plan.count("find_names(") + plan.count("word_balance(") == 1


@pytest.mark.parametrize(
    "query",
    ["post_weights", "entity_sentiment", "newest_posts", "approx_engagement_quantiles"],
)
def test_unused_selftext_column_is_pruned(plan_of, query):
    assert "selftext" not in plan_of(query)


@pytest.mark.parametrize(
    "query", ["dedup_feed_posts", "normalize_archive", "entity_advice"]
)
def test_map_side_reduction_precedes_single_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (
        nodes(plan, "Exchange") == 1
        and "partial" in plan.lower()
        and "Python" not in plan
    )


@pytest.mark.parametrize("query", ["newest_posts", "top_posts_per_entity"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_filters_do_not_duplicate_json_parsing(plan_of):
    assert plan_of("source_reconciliation").count("from_json(") == 2
    assert plan_of("merge_aggregates_latest").count("from_json(") == 2


def test_topic_filter_is_pushed_down(plan_of):
    assert "EqualTo(topic,investing)" in plan_of("decode_post_messages")


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_search_does_not_shuffle_selftext(plan_of):
    assert {"id", "selftext"} & get_shuffled_columns(plan_of("search_posts")) == {"id"}


def test_raw_csv_lines_are_not_shuffled(spark, tmp_path, plan_of):
    (tmp_path / "posts.csv").write_text("id,body\na,b\n")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "line" not in get_shuffled_columns(
            plan_of(read_archive_csv(spark, str(tmp_path)))
        )


def test_index_files_are_range_partitioned_with_auto_broadcast_disabled(
    spark, data_dir, tmp_path
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store_entity_index(read_table(spark, data_dir, "tagged_posts"), str(tmp_path))
    files = sorted(tmp_path.glob("entity_index/*.parquet"))
    entities = [
        name for file in files for name in pq.read_table(file)["entity"].to_pylist()
    ]
    assert len(files) > 1 and entities == sorted(entities)
