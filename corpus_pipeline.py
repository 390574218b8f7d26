"""From raw documents to token ids, in stages that each read what the one before kept.

Every stage is a function of (spark, docs, folder). All but the last return the
columns of the documents table, so stages can be left out or run on their own.
``run`` writes each stage's result to shared storage before the next one starts.

Stages decide on rows, not on ids: a row without a doc_id is treated like any other, and
rows that share a doc_id are each judged, compared and masked by their own text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, encoding, personal_data, quality_rules, similarity
from orderlake.llm.queries import table, vocabulary_file
from orderlake.llm.storage import stored


#: The column by which decisions find their way back to the rows.
ROW = "row_of_stage"


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of a Parquet table with a number each, the same whenever they are read.

    A number is made of the file and the row's place in it, so nothing is written. Only
    the names of the files are sent to every task. Rows that are not read from files as
    they are get written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select("*", place.getField("file_path").alias("file_of_row"), place.getField("row_index").alias("place_of_row"))
    except AnalysisException:
        return numbered(stored(docs, "rows"))
    names = sorted(row[0] for row in placed.select("file_of_row").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "number_of_file long, file_of_row string")
    number = (F.shiftleft("number_of_file", 36) + F.col("place_of_row")).alias(ROW)
    return placed.join(F.broadcast(files), "file_of_row").select(*docs.columns, number)


def whole_rows(docs: DataFrame) -> DataFrame:
    """The rows as one column ``row``, with ``text`` beside it. Operators carry their id
    column along, so a row that serves as its own id needs no way back."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.judge(whole_rows(docs), "row").filter("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id, if any has one."""
    rows = numbered(docs)
    groups = similarity.group_similar(rows, ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    firsts = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    copies = stored(groups.select(ROW).join(firsts, ROW, "left_anti"), "copies")
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows = numbered(docs)
    found = decontamination.find_contamination(rows, table(spark, folder, "benchmark"), ROW)
    hit = stored(found.filter("n_hit > 0").select(ROW), "contaminated")
    return rows.join(hit, ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind in place of every piece of personal data, e.g. ``<email>``."""
    found = personal_data.find_personal_data(whole_rows(docs), "row").withColumn("text", F.col("row.text"))
    pieces = F.aggregate(
        F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("done")),
        lambda so_far, s: F.struct(
            F.when(
                s["start"] >= so_far["done"],
                F.concat(
                    so_far["text"],
                    F.substring("text", so_far["done"] + 1, s["start"] - so_far["done"]),
                    F.lit("<"),
                    s["kind"],
                    F.lit(">"),
                ),
            )
            .otherwise(so_far["text"])
            .alias("text"),
            F.greatest(so_far["done"], s["end"]).alias("done"),
        ),
        lambda last: F.concat(last["text"], F.substring("text", last["done"] + 1, F.length("text"))),
    )
    masked = F.when(F.size("spans") == 0, F.col("text")).otherwise(pieces)
    changed = {"text": masked}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(masked).cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and their number."""
    found = encoding.encode_and_decode(docs, vocabulary_file("word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
