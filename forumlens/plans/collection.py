"""The inferred schema of the document collection, and its export with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import parse_object
from forumlens.operators.schema import distinct_names, field_counts, table_schema, typed_fields
from forumlens.operators.sizing import small_list
from forumlens.plans.common import table
from forumlens.session import checkpoint_root, work_dir


def collection_schema(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(field, type, documents, filled) of every field in the member documents.

    Writes the documents with this schema, and without the store's own ``_id``,
    as a Parquet table to ``out``/documents; a collection without any field has
    no such table.
    """
    out = out or work_dir(spark, "collection")
    checkpoint_root(spark)
    docs = table(spark, tables_dir, "member_docs")
    fields = typed_fields(field_counts(docs)).checkpoint()
    schema = table_schema(small_list(fields.select(F.struct("path", "type").alias("field")), "field"))
    if schema:
        whole = docs.where(parse_object(F.col("body")).isNotNull())
        rows = whole.select(F.from_json("body", schema).cast(distinct_names(schema)).alias("row"))
        rows.select("row.*").write.parquet(f"{out}/documents")
    return fields.select("field", "type", "documents", "filled")
