"""Schemas and a reader for the text tables, plus fold assignment for train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.sources.tables import table_path

TEXT_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_NUM_FOLDS = 5


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table using its declared schema."""
    return spark.read.schema(TEXT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def in_fold(fold: int) -> Column:
    """Test membership in one of five folds, by CRC-32 of ``doc_id``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)
