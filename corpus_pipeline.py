"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage consumes the previous stage's output. All but the last return the `documents` schema.
Each result is materialized as Parquet on shared storage, so losing an executor only requires
recomputing part of one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from crowdtone.llm import queries
from crowdtone.llm.dedup.repeats import (
    decode_remaining_text,
    remove_duplicate_substrings,
)
from crowdtone.llm.dedup.simhash import drop_near_duplicates
from crowdtone.llm.mixing import SourceMix
from crowdtone.llm.tokens.codec import encode_and_verify
from crowdtone.session import (
    build_session,
    materialize_as_table,
    repartition_small_scan,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    scored = queries.fit_quality_model(spark, sf_dir).score(_prepare_documents(docs))
    return scored.filter(col("score") >= queries.QUALITY_THRESHOLD).select(*COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash cluster.

    Null and empty texts are treated as duplicates of each other. Rows with a null id are dropped.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a lower id.

    All rows are kept, even if no text remains. Null text becomes an empty string.
    """
    return _recompute_n_chars(
        remove_duplicate_substrings(_prepare_documents(docs)).withColumn(
            "text", decode_remaining_text()
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    Upsampled documents keep their original id. Documents with no words are never sampled,
    duplicate rows count once, and a null source is weighted like any other.
    """
    return _recompute_n_chars(
        SourceMix(_prepare_documents(docs), queries.SOURCE_WEIGHTS).documents()
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and verify that they decode to the original.

    Null or empty text produces no tokens. Duplicate rows are preserved.
    """
    encoded = encode_and_verify(
        _prepare_documents(docs), queries.load_production_vocabulary()
    )
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build the training corpus from a data directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--out", required=True, help="new Parquet table for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*COLUMNS))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


if __name__ == "__main__":
    main()
