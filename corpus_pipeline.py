"""Corpus pipeline: quality filtering, language identification, deduplication and sequence packing.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.expressions import has_word
from tillroll.llm.language import fit_language_model, filter_by_language
from tillroll.llm.line_dedup import deduplicate_lines
from tillroll.llm.packing import assemble_sequences, apply_packing_plan
from tillroll.llm.quality_rules import filter_by_quality_rules
from tillroll.llm.queries import (
    PACKING_VOCABULARY,
    build_packing_plan,
    read_corpus_table,
)
from tillroll.llm.sampling import is_held_out
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tillroll.scratch import scratch_path
from tillroll.session import build_session
from tillroll.sources.folders import Folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality_rules(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents, then drop texts in unknown languages or with no letters."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left with no words as a result, and recompute ``n_chars``."""
    doc_struct = F.struct("*").withField("text", F.lit("")).alias("document")
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", doc_struct))
    filtered_df = deduped_df.filter(
        has_word(F.col("text")) | (F.size("removed_lines") == 0)
    )
    updated_doc = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return filtered_df.select(updated_doc.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan that assigns each document chunk a position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet under the stage name.

    Output goes to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Stages with
    existing output are skipped so an interrupted run can resume. Use a different directory for different input.
    """
    docs = read_corpus_table(spark, sf_dir)
    folder = Folder(spark, output_dir or scratch_path(spark, "corpus"))
    for name, stage_fn in STAGES:
        docs = _materialize_once(
            spark, folder, name, partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


def write_training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Assemble token ID sequences from a completed run's packing plan, write them to ``sequences`` and return them."""
    folder = Folder(spark, output_dir)
    docs, plan_df = (spark.read.parquet(folder / name) for name, _ in STAGES[-2:])
    packed_df = apply_packing_plan(
        tokenize_into_pieces(docs, get_tokenizer_path(PACKING_VOCABULARY)), plan_df
    )
    return _materialize_once(
        spark, folder, "sequences", partial(assemble_sequences, packed_df)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and write the training sequences."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages and sequences; repeat it to resume a run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data, args.out)
    write_training_sequences(spark, args.out)


def _materialize_once(
    spark: SparkSession, folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a result, computing it if missing. Writes are committed by rename, so partial output is never read."""
    if name not in folder.names():
        staging_path = f"_unfinished/{name}-{uuid.uuid4().hex}"
        compute().write.parquet(folder / staging_path)
        folder.rename(staging_path, name)
    return spark.read.parquet(folder / name)


if __name__ == "__main__":
    main()
