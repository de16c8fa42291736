"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame.  All but the last return the
columns of ``documents``.  Nulls, repeated rows and empty tables pass through
every stage; what each does with them is said there.

    run(spark, "s3a://lake/tables").write.parquet("s3a://lake/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import byte_bpe, decontamination, language_id, near_duplicates, quality
from hopline.llm.queries import bpe_model, piece_vocabulary
from hopline.llm.staging import staged
from hopline.sources.tables import read_table

#: A text whose best language is less probable than this has none.
LEAST_LANGUAGE_SCORE = 0.5

#: Words of a benchmark item that a document must share to be dropped: fewer occur in any text.
LEAST_LEAKED_WORDS = 5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't among ``ids``, null being an id like any other."""
    gone = ids.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are short, repeat themselves or are little but page furniture.

    Null and blank texts are short; rows that share an id are judged together."""
    return without(docs, quality.judge(docs).where("NOT kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach, and fill in missing labels.

    A text without letters has no language.  Without any label nothing can be
    taught, and all texts with letters stay as they are."""
    model = language_id.train(docs, "text", "lang", piece_vocabulary())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_id.identify(F.col("text"), model).alias("found"))
    known = found.where((F.col("found.lang_pred") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    named = known.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "found.lang_pred")))
    return named.select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id.

    Of rows that repeat this id, any one stays."""
    groups = staged(near_duplicates.near_duplicate_groups(docs, shingle_words=3, radius=3), "groups")
    kept = without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id"))
    same = kept["doc_id"].eqNullSafe(repeated["repeated_id"])
    # Ids seldom repeat: then the second part is empty and the texts aren't shuffled.
    return without(kept, groups.groupBy("doc_id").count().where("count > 1")).unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"])
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none.

    Items of a few words don't count, as they would take every text that uses these words."""
    found = decontamination.leaks(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]))
    return without(docs, found.where(F.col("n_equal") >= LEAST_LEAKED_WORDS))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each text's ``token_ids``, their number ``n_tokens``, and ``intact``:
    whether they decode to the text.  A null text counts as empty."""
    return byte_bpe.with_tokens(docs, "text", bpe_model())


STAGES = [
    ("quality rules", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``documents`` through all stages, each written to shared storage and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
