"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Documents with null or empty text pass every filter and
are packed as a single EOS token each. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.llm.contamination import drop_contaminated
from platemark.llm.jaccard import drop_near_duplicates
from platemark.llm.packing import assemble_sequences, pack_pieces
from platemark.llm.repeated_lines import remove_repeated_lines
from platemark.llm.rows import nest_rows, stored, unnest_rows
from platemark.llm.tables import read_text_table
from platemark.llm.tokens import tokenize_pieces
from platemark.llm.toxicity import drop_toxic, train_toxicity_model
from platemark.workspace import get_or_create_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels table and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_text_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, update ``n_chars`` and drop documents that become blank."""
    deduped_df = remove_repeated_lines(
        nest_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_changed = F.col("removed_lines") > 0
    return unnest_rows(
        deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and sequence position."""
    return pack_pieces(tokenize_pieces(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each intermediate result."""
    docs = read_text_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(get_or_create_session("corpus pipeline"), args.data)
    ).write.parquet(args.out)
