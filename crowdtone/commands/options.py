"""Shared CLI options and factories for the objects they configure."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crowdtone.inference import models
from crowdtone.inference.steps import make_entity_annotator, make_tone_annotator
from crowdtone.learning.tone_classifier import load_tone_classifier
from crowdtone.operators.names import build_name_matcher
from crowdtone.operators.scoring import Annotator, Scorer
from crowdtone.operators.tone import build_lexicon_classifier
from crowdtone.schemas import TABLE_SCHEMAS
from crowdtone.settings import AGGREGATE_TOPIC, POST_TOPIC, AdviceRule, Weighting
from crowdtone.sources.tables import read_with_table_schema, stream_folder
from crowdtone.sources.topics import FolderTopic, KafkaTopic, Topic

Options = Callable[[ArgumentParser], Any]
Action = Callable[[SparkSession, Namespace], Any]


@dataclass(frozen=True)
class Command:
    """A subcommand handler and its options. The handler's name and docstring appear in CLI help."""

    run: Action
    options: tuple[Options, ...]


def command(*options: Options) -> Callable[[Action], Command]:
    """Return a decorator that wraps a handler in a `Command` with the given options."""
    return lambda handler: Command(handler, options)


def option(*names: str, **kwargs: Any) -> Options:
    """Define an option using the same arguments as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(*names, **kwargs)


OUT_OPTION = option(
    "--out", required=True, help="the job's own folder for results and state"
)
ALIASES_OPTION = option(
    "--aliases", required=True, help="Parquet table of company_alias and company"
)
PRODUCER_ID_OPTION = option(
    "--producer-id", help="a name that is unique among the topic's producers"
)
INCREMENTS_OPTION = option(
    "--increments", action="store_true", help="add all messages, not the newest"
)
INPUT_FORMAT_OPTION = option("--format", choices=("parquet", "json"), default="parquet")


def topic_options(default_name: str, parser: ArgumentParser) -> None:
    """Add the options used by `topic`."""
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    backend_group.add_argument(
        "--topics-dir", help="folder with one subfolder per topic"
    )
    parser.add_argument("--topic", default=default_name)
    parser.add_argument("--group-id", help="a fixed Kafka consumer group")
    parser.add_argument(
        "--partition-count", type=int, default=1, help="of a folder topic"
    )


POST_TOPIC_OPTIONS = partial(topic_options, POST_TOPIC)
AGGREGATE_TOPIC_OPTIONS = partial(topic_options, AGGREGATE_TOPIC)


def topic(spark: SparkSession, args: Namespace, name: str | None = None) -> Topic:
    """Open the command's topic, or the topic `name` on the same backend."""
    name, batch_limit = name or args.topic, vars(args).get("batch_limit")
    if args.kafka:
        return KafkaTopic(spark, args.kafka, name, args.group_id, batch_limit)
    return FolderTopic(
        spark, f"{args.topics_dir}/{name}", name, args.partition_count, batch_limit
    )


def landed(
    spark: SparkSession, args: Namespace, path: str, table_name: str
) -> DataFrame:
    """Stream files from a landing directory using the named table's schema."""
    return stream_folder(
        spark, path, TABLE_SCHEMAS[table_name], args.format, args.batch_limit
    )


def weighting_options(parser: ArgumentParser) -> None:
    """Add the options used by `weighting`."""
    parser.add_argument(
        "--as-of", type=float, help="Unix seconds to weigh by; default: now"
    )
    parser.add_argument("--score-cap", type=int, default=Weighting.score_cap)
    parser.add_argument("--comment-cap", type=int, default=Weighting.comment_cap)
    parser.add_argument(
        "--half-life", type=float, default=Weighting.half_life, help="in seconds"
    )


def weighting(args: Namespace) -> Weighting:
    """Build the post weighting config from the parsed arguments."""
    return Weighting(args.as_of, args.score_cap, args.comment_cap, args.half_life)


def rule_options(parser: ArgumentParser) -> None:
    """Add the options used by `rule`."""
    parser.add_argument("--threshold", type=float, default=AdviceRule.threshold)
    parser.add_argument("--min-mentions", type=int, default=AdviceRule.min_mentions)


def rule(args: Namespace) -> AdviceRule:
    """Build the advice rule from the parsed arguments."""
    return AdviceRule(args.threshold, args.min_mentions)


def scorer_options(parser: ArgumentParser) -> None:
    """Add the options used by `build_scorer`."""
    onnx_help = (
        "folder on every executor with model.onnx, tokenizer.json and config.json"
    )
    entity_group = parser.add_mutually_exclusive_group(required=True)
    entity_group.add_argument("--names", help="Parquet table of entity_name and label")
    entity_group.add_argument("--entity-model", help="name of a spaCy pipeline")
    entity_group.add_argument("--entity-onnx", help=onnx_help)
    tone_group = parser.add_mutually_exclusive_group(required=True)
    tone_group.add_argument("--lexicon", help="Parquet table of word and polarity")
    tone_group.add_argument(
        "--tone-learned", help="a model saved by learn_tone_classifier"
    )
    tone_group.add_argument("--tone-model", help="name of a Transformers classifier")
    tone_group.add_argument("--tone-onnx", help=onnx_help)
    parser.add_argument(
        "--tone-labels", nargs=3, help="the tones in the order of the logits"
    )
    parser.add_argument(
        "--device", default="cpu", help="where a Transformers classifier runs"
    )
    weighting_options(parser)


def build_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    """Build a `Scorer` from the selected lookup tables or models."""
    return Scorer(
        _build_entity_annotator(spark, args),
        _build_tone_annotator(spark, args),
        weighting(args),
    )


def _build_entity_annotator(spark: SparkSession, args: Namespace) -> Annotator:
    if args.names:
        return build_name_matcher(
            read_with_table_schema(spark, args.names, "entity_names")
        )
    if args.entity_onnx:
        return make_entity_annotator(
            partial(models.OnnxEntityModel.from_folder, args.entity_onnx)
        )
    return make_entity_annotator(partial(models.spacy_entities, args.entity_model))


def _build_tone_annotator(spark: SparkSession, args: Namespace) -> Annotator:
    if args.lexicon:
        return build_lexicon_classifier(
            read_with_table_schema(spark, args.lexicon, "tone_lexicon")
        )
    if args.tone_learned:
        return load_tone_classifier(spark, args.tone_learned)
    if args.tone_onnx:
        load_model = partial(models.OnnxToneModel.from_folder, args.tone_onnx)
    else:
        load_model = partial(models.transformers_tone, args.tone_model, args.device)
    return make_tone_annotator(load_model, args.tone_labels)
