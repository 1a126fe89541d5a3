"""Named training-data queries, configured with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import mark_contaminated
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.language_id import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.near_dedup import group_near_duplicates
from tallyhouse.llm.packing import SEQUENCE_LENGTH, pack_documents
from tallyhouse.llm.sharding import assign_shards, shard_for_key
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.parallelism import repartition_if_small
from tallyhouse.workspace import Workspace

EOS_TOKEN_ID = 2
NUM_SHARDS = 8
COUNTING_TOKENIZER = "piece_bpe_32k.model"
EXPORT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(
        repartition_if_small(_load(spark, data_dir, "documents"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = extract_main_text(repartition_if_small(_load(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, across all documents."""
    deduplicated = remove_duplicate_lines(
        repartition_if_small(_load(spark, data_dir, "documents"))
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    documents = repartition_if_small(_load(spark, data_dir, "documents"))
    flagged = mark_contaminated(documents, _load(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read them back and compute checksums."""
    output_dir = Workspace(spark, "tokens").path("files")
    documents = _load(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, get_tokenizer_path(EXPORT_TOKENIZER), EOS_TOKEN_ID
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    documents = _load(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards by id, and also report the assignment with nine shards."""
    sharded = assign_shards(
        _load(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = repartition_if_small(_load(spark, data_dir, "documents"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    documents = repartition_if_small(_load(spark, data_dir, "documents"))
    return count_tokens(documents, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def _load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
