"""Loading of a till's raw CSV export, from a table of records or a folder of files, into typed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import invoice_ts
from tillwise.session import run_folder
from tillwise.sources.ingest import INVOICE_NUMBER_PATTERN
from tillwise.sources.tables import read_table

FIELDS = ["invoice", "stock_code", "description", "quantity", "date", "price", "customer", "country"]
#: Doubled quotes stand for one; line breaks inside quotes stay as they are.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "misfit"}
#: A character that no text may hold, put where one record ends and the next begins.
RECORD_END = "\uffff"


def typed_records(records: DataFrame) -> DataFrame:
    """Read each CSV text of ``record`` as an invoice line; headers are left out.

    Adds the typed columns and ``failed``, which names the first rule that a record breaks.  Failed records are null in
    all typed columns.  An empty field or ``NA`` is null; other text stays exactly as written.
    """
    schema = ", ".join(f"{name} string" for name in [*FIELDS, "misfit"])
    split = records.withColumn("f", F.from_csv("record", F.lit(schema), CSV_OPTIONS)).where("f.invoice is distinct from 'Invoice'")
    field = {name: F.when(F.col(f"f.{name}") != "NA", F.col(f"f.{name}")) for name in FIELDS}

    def breaks(name: str, pattern: str):
        return ~F.coalesce(field[name].rlike(pattern), F.lit(False))

    when = invoice_ts(field["date"])
    failed = (
        F.when(F.col("f.misfit").isNotNull() | (F.coalesce("record", F.lit("")) == ""), "fields")
        .when(breaks("invoice", INVOICE_NUMBER_PATTERN), "invoice")
        .when(when.isNull(), "date")
        .when(breaks("quantity", r"^-?[0-9]{1,18}\z"), "quantity")
        .when(breaks("price", r"^-?[0-9]+(\.[0-9]+)?\z"), "price")
        .when(field["customer"].isNotNull() & breaks("customer", r"^[0-9]{1,18}(\.0)?\z"), "customer")
    )
    typed = {
        "invoice": field["invoice"],
        "stock_code": field["stock_code"],
        "description": field["description"],
        "quantity": field["quantity"].try_cast("long"),
        "invoice_ts": when,
        "price": field["price"].try_cast("double"),
        "customer_id": F.regexp_replace(field["customer"], r"\.0\z", "").try_cast("long"),
        "country": field["country"],
    }
    judged = split.withColumn("failed", failed)
    return judged.select(*records.columns, *(F.when(F.col("failed").isNull(), c).alias(n) for n, c in typed.items()), "failed")


def till_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record but headers: typed fields, or ``failed`` naming the first broken rule.

    Typed lines and the failed records' unchanged text are also written as tables.
    """
    loaded = typed_records(read_table(spark, folder, "till_export").select("record_id", "record"))
    target = run_folder(spark, "till_export_load")
    loaded.write.parquet(f"{target}/records")
    stored = spark.read.schema(loaded.schema).parquet(f"{target}/records")
    stored.where("failed is null").drop("failed", "record").write.parquet(f"{target}/lines")
    stored.where("failed is not null").select("record_id", "record", "failed").write.parquet(f"{target}/quarantine")
    return stored.drop("record")


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``position`` and ``record`` of every CSV record in the files below ``path``; blank lines are left out.

    A line break ends a record unless an odd number of quotes comes before it.  Each file is read by one task, as a
    till writes a file per run.
    """
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    pieces = F.transform(F.split("value", '"'), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, "\n", RECORD_END)).otherwise(piece))
    records = F.split(F.array_join(pieces, '"'), RECORD_END)
    return texts.select("file", F.posexplode(records).alias("position", "record")).where("record != ''")


def load_till_files(spark: SparkSession, path: str) -> DataFrame:
    """Load a folder of till export files and report on each: records, loaded and rejected ones, invoices, dates and value.

    A record that can't be read is put into a quarantine table with its file and the first rule it breaks, and
    changes nothing else.  Typed lines are written as a table.  Files with a header alone are reported too, empty
    ones are not; without loaded lines, dates and value are null.
    """
    target = run_folder(spark, "till_files")
    loaded = typed_records(file_records(spark, path))
    loaded.write.parquet(f"{target}/records")
    stored = spark.read.schema(loaded.schema).parquet(f"{target}/records")
    good = F.col("failed").isNull()
    stored.where(good).drop("failed", "record").write.parquet(f"{target}/lines")
    stored.where(~good).select("file", "position", "record", "failed").write.parquet(f"{target}/quarantine")
    report = stored.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(good).alias("loaded"),
        F.count_if(~good).alias("rejected"),
        F.count_distinct("invoice").alias("invoices"),
        F.min("invoice_ts").alias("first_invoice_ts"),
        F.max("invoice_ts").alias("last_invoice_ts"),
        F.sum(F.abs(F.col("price") * F.col("quantity"))).alias("total_value"),
    )
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"))
    return files.join(report, "file", "left").na.fill(0, ["records", "loaded", "rejected", "invoices"])
