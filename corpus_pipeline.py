"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vidlake.llm.decontamination import Decontaminator
from vidlake.llm.language_id import filter_by_language, fit_language_filters
from vidlake.llm.mixing import Mixture, cyclic_weights
from vidlake.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_corpus
from vidlake.llm.sharding import assign_shards, write_shards
from vidlake.llm.simhash import drop_near_duplicates
from vidlake.session import build_session
from vidlake.workspace import new_scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the ``lang`` labels and drop texts that are null, have no letters or match no language.

    Documents with a null ``lang`` are still classified by their text.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Null ids sort last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching spans from the rest.

    ``n_chars`` is recomputed for modified texts. Null, empty and uncontaminated texts pass through unchanged.
    """
    derived_columns = {"n_chars": length} if "n_chars" in docs.columns else {}
    return Decontaminator(read_corpus(spark, sf_dir, "benchmark")).clean(
        docs, derived_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three copies) to match the source weights. A null source sorts last."""
    return Mixture(cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``size``, ``shard`` and ``slot`` columns. Each copy of a document gets its own slot."""
    return assign_shards(docs, N_SHARDS)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory to avoid recomputation."""
    return _run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus folder into training shards, one folder of Parquet files each."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session("vidlake corpus pipeline")
    mixed_df = _run_stages(spark, args.corpus, STAGES[:-1])
    write_shards(cut_into_shards(spark, mixed_df, args.corpus), args.output)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    for name, stage in stages:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    main()
