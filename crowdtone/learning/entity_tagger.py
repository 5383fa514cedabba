"""Named entity tagger that finds organisations in raw text, including ones unseen in training.

Every token span shaped like a proper name is a candidate. Logistic regression classifies it using
lexical features, which recognise known names, and word shape and context features, which generalise
to unseen names.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    transform,
)

from crowdtone.functions.text import WORD_CHARACTERS, concat_title_body, strip
from crowdtone.learning.evaluation import constant_model, is_before, report_metrics
from crowdtone.operators.hot_keys import join_lookup_table
from crowdtone.operators.scoring import with_orgs
from crowdtone.session import materialize, overridden, repartition_small_scan
from crowdtone.sinks.outputs import replacing, save_table

_HASHED_FEATURES = 2**16

# Bytes of training text per task. Counting holds the examples in memory, at many times the size of
# the text. Fitting streams them, but each task sends a full gradient in every iteration.
_COUNTING_BYTES = 8 * 2**20
_FITTING_BYTES = 32 * 2**20

# Maximum tokens in a sub-span candidate. A full span is a candidate regardless of its length.
PART_TOKENS = 8

# Matches a token (a word or any other single character) along with its leading whitespace.
_SPACED_TOKEN = rf"(?sU)[\s\x1c-\x1f]*+(?:[{WORD_CHARACTERS}]+|.)"

# Token shape codes: s = short word, w = word, A = all caps, C = capitalised, n = number,
# p = punctuation.
_SHAPE = r"""
    CASE WHEN token RLIKE r'^\p{Ll}' THEN if(length(token) <= 3, 's', 'w')
         WHEN token RLIKE r'^\p{Lu}{2}' THEN 'A'
         WHEN token RLIKE r'^\p{L}' THEN 'C'
         WHEN token RLIKE r'^\p{N}' THEN 'n'
         ELSE 'p' END
"""
# Capitalised tokens, optionally separated by single connectors, as in "the Bank of X & Y, Ltd."
_NAME_SHAPE = "^s?[AC](?:[sp]?[AC])*p?"

# Feature expressions for a candidate that is `width` tokens long and starts at `tokens[2]`.
_CLUES = {
    "name": "entity",
    "first": "tokens[2], string(width > 1)",
    "last": "tokens[width + 1], string(width > 1)",
    "connector": "substr(shape, 3, width), if(substr(shape, 4, 1) IN ('s', 'p'), tokens[3], '')",
    "shape": "substr(shape, 2, width + 2)",
    "left": "tokens[1]",
    "right": "tokens[width + 2]",
    "two left": "tokens[0], tokens[1]",
    "two right": "tokens[width + 2], tokens[width + 3]",
}


def name_candidates(
    posts: DataFrame, keep_col: str, part_tokens: int = PART_TOKENS
) -> DataFrame:
    """Return each candidate's `entity` and features (`clues`), along with its post's `keep_col`."""
    # Pad both ends with two sentinel tokens so that every candidate has a full context window.
    padded = concat(lit("begin begin "), concat_title_body(), lit(" finish finish"))
    tokenised = (
        posts.select(
            keep_col, regexp_extract_all(padded, lit(_SPACED_TOKEN), 0).alias("spaced")
        )
        .withColumn("tokens", transform("spaced", lambda token: strip(token)))
        .withColumn("shapes", expr(f"transform(tokens, token -> {_SHAPE})"))
    )
    # Scan the rest of the text only at the start of a span that is longer than `part_tokens`.
    match_length = (
        f"length(regexp_extract(array_join({{}}, ''), '{_NAME_SHAPE}', 0))".format
    )
    span_limit = f"""
        if({match_length(f"slice(shapes, start + 1, {part_tokens + 2})")} > {part_tokens}
               AND array_join(slice(shapes, start - 1, 2), '') NOT RLIKE '[AC][sp]?$',
           {match_length("slice(shapes, start + 1, size(shapes))")},
           {part_tokens})
    """
    context_windows = f"""
        transform(
            transform(
                filter(sequence(2, size(shapes) - 2),
                       start -> shapes[start + int(shapes[start] = 's')] IN ('A', 'C')),
                start -> struct(start - 1 AS first, {span_limit} + 4 AS reach)),
            cut -> struct(slice(spaced, cut.first, cut.reach) AS spaced,
                          slice(tokens, cut.first, cut.reach) AS tokens,
                          array_join(slice(shapes, cut.first, cut.reach), '') AS shape,
                          cut.reach - 4 AS most))
    """
    max_width = f"length(regexp_extract(substr(shape, 3, most), '{_NAME_SHAPE}', 0))"
    full_span_widths = (
        "array(longest, longest - int(substr(shape, longest + 2, 1) = 'p'))"
    )
    widths = (
        f"array_union(sequence(1, least(longest, {part_tokens})), {full_span_widths})"
    )
    features = ", ".join(
        f"concat_ws(' ', '{name}', {exprs})" for name, exprs in _CLUES.items()
    )
    return (
        tokenised.selectExpr(keep_col, f"inline({context_windows})")
        .withColumn("longest", expr(max_width))
        .withColumn("width", expr(f"explode({widths})"))
        .filter("substr(shape, width + 2, 1) <> 's'")
        .withColumn(
            "entity", expr("tokens[2] || array_join(slice(spaced, 4, width - 1), '')")
        )
        .selectExpr(keep_col, "entity", f"array({features}) AS clues")
    )


def train_entity_tagger(posts: DataFrame) -> PipelineModel:
    """Fit the tagger using `orgs` as ground truth. With no examples, it predicts no entities."""
    spark = posts.sparkSession
    texts = posts.select("title", "selftext", "orgs")
    text_bytes = texts.select(F.sum(octet_length(concat_title_body()))).first()[0] or 0
    num_partitions = _task_count(spark, text_bytes, _COUNTING_BYTES)
    candidates = name_candidates(texts.repartition(num_partitions), "orgs")
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    labelled = hashing_tf.transform(candidates).selectExpr(
        "features", "double(array_contains(orgs, entity)) AS label"
    )
    # AQE would coalesce partitions by compressed size, which underestimates their memory usage.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        # Deduplicate candidates into weighted examples, which gives the same fit from fewer rows.
        examples = materialize(labelled.groupBy("features", "label").count())
    if examples.isEmpty():
        return constant_model(0.0)
    examples = examples.coalesce(_task_count(spark, text_bytes, _FITTING_BYTES))
    regression = LogisticRegression(
        maxIter=20, regParam=1e-3, threshold=0.4, weightCol="count"
    )
    return PipelineModel([hashing_tf, regression.fit(examples)])


def tag_organisations(posts: DataFrame, tagger: PipelineModel) -> DataFrame:
    """Return the distinct (`post_no`, `entity`) pairs predicted by the tagger."""
    texts = repartition_small_scan(posts.select("post_no", "title", "selftext"))
    predictions = tagger.transform(name_candidates(texts, "post_no"))
    return predictions.filter("prediction = 1").select("post_no", "entity").distinct()


def learn_entity_tagger(tagged: DataFrame, folder: str, split_day: date) -> DataFrame:
    """Train on posts tagged before `split_day`; save the `model`, and `predictions` for the rest.

    A predicted entity is flagged as `known` if it is labelled in the training set.
    """
    posts = with_orgs(tagged.filter("entities IS NOT NULL"))
    is_train = is_before("tagged_at", split_day)
    tagger = train_entity_tagger(posts.filter(is_train))
    with replacing(tagged.sparkSession, folder) as staging_dir:
        tagger.save(staging_dir / "model")
    train_entities = posts.filter(is_train).selectExpr(
        "explode(orgs) AS entity", "true AS known"
    )
    known_entities = materialize(train_entities.distinct())

    def with_known(entities: DataFrame) -> DataFrame:
        joined = join_lookup_table(entities, known_entities, ["entity"], "left")
        return joined.selectExpr("post_no", "entity", "known IS NOT NULL AS known")

    predicted_entities = materialize(tag_organisations(posts.filter(~is_train), tagger))
    predictions = save_table(with_known(predicted_entities), folder, "predictions")
    labels = with_known(
        posts.filter(~is_train).selectExpr("post_no", "explode(orgs) AS entity")
    )
    report_metrics(_precision_and_recall(predictions, labels), folder)
    return predictions


def _task_count(spark: SparkSession, size: int, task_size: int) -> int:
    """Return the smallest multiple of the core count that keeps each task under `task_size`."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * (size // (num_cores * task_size) + 1)


def _precision_and_recall(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    joined = predictions.selectExpr("*", "true AS found").join(
        labels.selectExpr("*", "true AS actual"), predictions.columns, "full"
    )
    return joined.fillna(False).selectExpr(
        "avg(int(actual)) FILTER (WHERE found) AS precision",
        "avg(int(found)) FILTER (WHERE actual) AS recall",
        "avg(int(found)) FILTER (WHERE actual AND NOT known) AS recall_of_new_names",
    )
