"""Exact duplicates by sorting the texts themselves.

Sampled splitters cut the ordered texts into ranges, each range is sorted with
spills to disk, and equal texts then lie side by side, where neighbours are
compared in full.  Only a text that makes up a notable part of all rows is cut
into pieces, which spread over many ranges; one row of each piece then goes
through the same sort again, which puts the pieces together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import filled, saved

#: Characters of a text that a splitter holds.  Texts are compared whole within a range.
SPLITTER_CHARS = 32
#: A text is cut into pieces if it has more than one in HOT_SHARE of all rows, and at least HOT_ROWS.
HOT_SHARE = 1000
HOT_ROWS = 1000
#: Pieces that the copies of such a text spread over.
PIECES = 256


def text_groups(
    docs: DataFrame, normalise=lambda text: text, keep: str = "smallest", hot_rows: int = HOT_ROWS, pieces: int = PIECES
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``normalise`` maps the text column to what is compared.  Of equal texts the
    row with the ``smallest`` or ``largest`` identifier stays; rows without one
    stay only where all copies lack it.  Rows that are equal in identifier and
    text count as copies too, and one of them stays.  A null text counts as
    empty.

    Copies are dealt to pieces in the order in which ``docs`` gives them, so it
    should be read from files, which give lost tasks the same rows again.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.max if keep == "largest" else F.min

    def first(name: str) -> Column:
        return F.col(name).desc_nulls_last() if keep == "largest" else F.col(name).asc_nulls_last()

    keyed = docs.select("doc_id", normalise(filled(F.col("text"))).alias("body")).select(
        F.substring("body", 1, SPLITTER_CHARS).alias("start"),
        F.xxhash64("body").alias("mark"),
        F.monotonically_increasing_id().alias("row_no"),
        "body",
        "doc_id",
    )
    # Fewer than HOT_SHARE rows, whatever the size of the input, so the table can be broadcast.
    many = F.greatest(F.lit(hot_rows), F.lit(docs.count() / HOT_SHARE))
    hot = keyed.groupBy("mark").agg(F.count("*").alias("copies")).where(F.col("copies") > many).select("mark", F.lit(True).alias("hot"))
    piece = F.when(F.col("hot"), F.col("row_no") % pieces).otherwise(0).cast("int")

    # The ranges keep equal texts of a piece together, so the windows need no further shuffle.
    alike = Window.partitionBy("start", "mark", "piece", "body")
    rows = saved(
        keyed.join(F.broadcast(hot), "mark", "left")
        .withColumn("piece", piece)
        .repartitionByRange("start", "mark", "piece")
        .select(
            "doc_id",
            F.min("row_no").over(alike).alias("set_no"),
            F.row_number().over(alike.orderBy(first("doc_id"))).alias("place"),
            best("doc_id").over(alike).alias("best_id"),
            F.count("*").over(alike).alias("copies"),
            F.sha2("body", 256).alias("text_sha256"),
            "start",
            "mark",
            "hot",
            "body",
        )
        .withColumn("body", F.when(F.col("hot") & (F.col("place") == 1), F.col("body"))),
        "sorted-texts",
    )
    # One row for each piece of a text in pieces.
    same = Window.partitionBy("start", "mark", "body")
    joined = saved(
        rows.where("hot and place = 1")
        .repartitionByRange("start", "mark")
        .select(
            "set_no",
            best("best_id").over(same).alias("keep_id"),
            F.sum("copies").over(same).alias("group_size"),
            (F.row_number().over(same.orderBy(first("best_id"), "set_no")) == 1).alias("leads"),
        ),
        "joined-pieces",
    )
    whole = F.col("group_size").isNull()
    return rows.join(joined, "set_no", "left").select(
        "doc_id",
        F.when(whole, F.col("best_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        ((F.col("place") == 1) & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by identical text; the largest doc_id of a group stays."""
    return text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
