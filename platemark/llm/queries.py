"""Text processing queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.llm.contamination import with_contamination
from platemark.llm.jaccard import with_similarity_groups
from platemark.llm.language import train_language_id_model, with_language
from platemark.llm.packing import pack_pieces
from platemark.llm.ppm import train_language_model, score_texts
from platemark.llm.repeated_lines import remove_repeated_lines
from platemark.llm.tables import in_fold, read_text_table
from platemark.llm.tokens import tokenize_pieces
from platemark.llm.toxicity import train_toxicity_model, with_toxicity
from platemark.llm.urls import ALLOW, BLOCK, create_url_rules, with_url_verdict

PAGE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    docs = read_text_table(spark, data_dir, "documents")
    return with_similarity_groups(docs).select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0)
    )
    model = train_language_id_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed ranges."""
    docs = read_text_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's shingles."""
    docs, items = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scored = with_contamination(docs, items)
    return scored.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labels."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_toxicity(docs, train_toxicity_model(docs, labels.filter(~in_fold(0))))
    held_out = in_fold(0).alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "n_clauses", "worst_clause"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases."""
    pages = read_text_table(spark, data_dir, "pages")
    classified = with_url_verdict(pages, create_url_rules(spark, PAGE_RULES))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences, with a checksum for each piece."""
    pieces = tokenize_pieces(read_text_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level and word-level models trained on 80% of the documents."""
    docs = read_text_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", in_fold(1).alias("held_out"), "text")
    return score_texts(docs, train_language_model(docs.filter(~F.col("held_out"))))
