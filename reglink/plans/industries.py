"""Industries of crawled pages, declared or predicted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.operators.word_rules import predicted_labels
from reglink.operators.words import words_of
from reglink.plans import inputs
from reglink.runtime import checkpointed
from reglink.sources import warc


def with_predicted_industry(pages: DataFrame) -> DataFrame:
    """``pages(wat_path, record_no, url, title, description, declared_industry)`` with ``predicted_industry``."""
    id_ = F.struct("wat_path", "record_no")
    texts = pages.select(id_.alias("id"), words_of(F.concat_ws(" ", "title", "description")).alias("words"), F.col("declared_industry").alias("own"))
    found = predicted_labels(texts).select("id.*", F.col("label").alias("predicted_industry"))
    return pages.join(found, ["wat_path", "record_no"]).select("wat_path", "record_no", "url", "declared_industry", "predicted_industry")


def predict_industry(spark: SparkSession, tables_dir: str, token: str = ".au") -> DataFrame:
    """An industry for every page with a title or description.

    Learns from the pages that declare one; what a page declares itself has no part in
    its own prediction.
    """
    records = warc.classify_records(inputs.wat_records(spark, tables_dir), token).where("is_page")
    pages = records.where("company_name != '' OR industry != ''").select(
        "wat_path", "record_no", "url", F.col("company_name").alias("title"), "description", F.lower("declared_industry").alias("declared_industry"))
    return with_predicted_industry(checkpointed(pages.dropDuplicates(["wat_path", "record_no"])))
