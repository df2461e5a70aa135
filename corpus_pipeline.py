"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists (name, function) in order.  A function takes the session, the
documents so far and the data folder, and returns the next documents with the
same columns; the last returns sequence pieces.  ``run`` applies all of them to
a folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.language import UNDETERMINED, language_prototypes, with_language
from lakemart.llm.mixing import mix_sources, repeat_documents, word_count
from lakemart.llm.packing import pack_documents
from lakemart.llm.private_data import find_private_data, mask_spans
from lakemart.llm.queries import tokenizer_file
from lakemart.llm.similarity_join import similar_groups
from lakemart.session import fresh_folder, table_path

LEAST_LANGUAGE_SCORE = 0.1


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the whole row in ``_row``, so that no other column can clash with an operator's own."""
    return docs.select(*columns, F.struct("*").alias("_row"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus's labelled texts make known.

    Texts without letters, NULL texts and texts unlike every known language go.
    If no document names its language, only the first two go.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = with_language(_with_row(docs, "text"), prototypes)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return judged.filter(known).select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the least id.

    Rows with the same id are one document, and the first text in binary order stays.  Rows without an id stay.
    """
    groups = similar_groups(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    kept = _with_row(docs, "doc_id").join(first, F.col("doc_id") == F.col("_kept"))
    once = kept.withColumn("_number", F.row_number().over(Window.partitionBy("doc_id").orderBy("_row.text"))).filter("_number = 1")
    return once.select("_row.*").unionByName(docs.filter("doc_id IS NULL"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets; ``n_chars`` follows the new text."""
    found = find_private_data(_with_row(docs, "text")).withColumn("_masked", mask_spans(F.col("text"), F.col("private_spans")))
    row = F.col("_row").withField("text", F.col("_masked"))
    if "n_chars" in docs.columns:
        changed = F.size("private_spans") > 0
        length = F.when(changed, F.length("_masked")).otherwise(F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", length)
    return found.select(row.alias("_row")).select("_row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: not at all, once or twice."""
    size = word_count(F.col("text"))
    mixed, _, _ = mix_sources(_with_row(docs, "doc_id", "text", "source"), F.array("source"), size, ["doc_id", "text"])
    return repeat_documents(mixed, size).select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2,048 tokens that hold every document once."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", drop_unknown_languages),
    ("near_copies", drop_near_copies),
    ("private_data", mask_private_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is written and read again."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
