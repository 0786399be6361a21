"""Jobs of the training corpus over a folder of tables: functions of (spark, tables_dir).

Each applies one operator to a whole table and gives one row per text (or per find), with
counts and digests that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrend.llm.decontaminate import find_contamination
from geotrend.llm.language import identify_language, train_language_model
from geotrend.llm.licenses import find_licenses
from geotrend.llm.near_duplicates import group_near_duplicates
from geotrend.llm.neighbours import nearest_neighbours
from geotrend.llm.outliers import judge_quality
from geotrend.llm.personal_data import KINDS, find_personal_data
from geotrend.llm.phrases import mine_collocations
from geotrend.llm.pieces import encode_pieces
from geotrend.llm.replies import format_conversations, learned_texts, messages_of_turns, read_turns
from geotrend.llm.substrings import remove_repeated_passages
from geotrend.llm.token_files import read_token_files, write_token_files
from geotrend.session import scratch_path
from geotrend.sources.tables import table_path

END_OF_TEXT = 2


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all texts into token files, and reads from them where each text's ids are, with a checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that hold an item of the benchmark, with up to one edit in 20 characters."""
    return find_contamination(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each text repeat an earlier passage of 20 words, and a digest of those that stay."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"), "removed"
    )


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets of each text: counts by kind and all places."""
    found = find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint")
    by_rule = F.filter("spans", lambda x: x["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_spans_text(by_rule), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and reads turns and learned texts back from the output."""
    learned = F.array_join("_learned", "")
    read = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(messages_of_turns(conversations))
        .withColumns({"_turns": read_turns(F.col("formatted")), "_learned": learned_texts(F.col("formatted"), F.col("loss_spans"))})
        .select(
            F.col("tree_id").alias("conv_id"),
            F.size("_turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
            F.length(learned).cast("bigint").alias("loss_chars"),
            F.sha2(learned, 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each text."""
    starts = F.transform("phrases", lambda x: x["start"])
    named, noticed = F.transform("phrases", lambda x: x["label"]), F.transform("notices", lambda x: x["label"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda x: x["containment"])), F.lit(0.0))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return find_licenses(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(best).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text, from a model that learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_language(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of texts that share 80 % of their runs of four words; the one with the smallest id stays."""
    groups = group_near_duplicates(documents(spark, tables_dir), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each text, with length and checksum of what they decode to."""
    return pieces_of(documents(spark, tables_dir))


def pieces_of(docs: DataFrame) -> DataFrame:
    """As piece_ids, for the texts of docs."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), read_back=True).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", F.length("text").alias("n_chars"), F.crc32("text").alias("text_crc32")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each text and whether the quality rules keep it."""
    return judge_quality(documents(spark, tables_dir)).drop("text_hash")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = mine_collocations(documents(spark, tables_dir)).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return found.where(F.col("rank") <= 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(table.select("vec_id", F.col("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query")))
