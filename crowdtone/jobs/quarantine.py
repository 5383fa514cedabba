"""Data quality checks that quarantine invalid rows, with the failure reason, for review."""

from pyspark.sql import DataFrame

from crowdtone.operators.messages import (
    deduplicate_messages,
    get_message_key_columns,
    validate_posts,
)
from crowdtone.operators.quality import (
    with_archive_outcome,
    summarize_outcomes,
    with_model_faults,
)
from crowdtone.schemas import POST_COLUMNS
from crowdtone.sinks.outputs import save_table


def quarantine_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Overwrite the `messages` table in a single pass and return the quarantined rows.

    The `verdict=accepted` partition holds parsed posts. `verdict=quarantined` holds invalid
    messages with their failure reason and raw payload.
    """
    key_columns = get_message_key_columns(messages)
    validated_df = validate_posts(deduplicate_messages(messages)).selectExpr(
        *key_columns,
        *POST_COLUMNS,
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
        "if(reason IS NULL, 'accepted', 'quarantined') AS verdict",
    )
    stored_df = save_table(validated_df, folder, "messages", partition_by="verdict")
    return stored_df.filter("verdict = 'quarantined'").select(
        *key_columns, "reason", "payload"
    )


def audit_archive(records: DataFrame, folder: str) -> DataFrame:
    """Write the `skipped` records with their outcome and return the counts per outcome."""
    audited_df = with_archive_outcome(records)
    save_table(audited_df.filter("outcome <> 'kept'"), folder, "skipped")
    return summarize_outcomes(audited_df)


def validate_model_output(
    tagged_posts: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write posts with invalid labels to `quarantine` and return one row per post and `fault`."""
    invalid_df = with_model_faults(tagged_posts, strict).filter("size(faults) > 0")
    stored_df = save_table(invalid_df, folder, "quarantine")
    return stored_df.selectExpr("post_no", "explode(faults) AS fault")
