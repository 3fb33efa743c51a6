"""Queries that run each operator on a directory of Parquet tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from loadloom.llm.bpe import encode_documents
from loadloom.llm.chat import format_chats
from loadloom.llm.decontamination import flag_contamination
from loadloom.llm.exact_dedup import Deduplicator
from loadloom.llm.jaccard import cluster_near_duplicates
from loadloom.llm.prefix_trie import build_prefix_trie
from loadloom.llm.quality import classify_quality
from loadloom.llm.repair import repair_conversations
from loadloom.llm.substring_dedup import remove_duplicate_spans
from loadloom.llm.suffix_tree import score_texts
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.toxicity import score_toxicity
from loadloom.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_validated_rules
from loadloom.llm.vocabulary import get_tokenizer_path
from loadloom.session import apply_runtime_defaults

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `conversations` table."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, using a CRC32 of its id so that other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def score_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `classify_quality` on documents without URLs, using `source` as the host and `lang` as the path."""
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark items."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to association rules.

    Association rules are mined from `labelled` (`url`, `blocked`) if given, otherwise from the `URL_RULES` verdicts.
    """
    mined_rules = None if labelled is None else mine_validated_rules(labelled)
    return filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, mined_rules
    ).drop("url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return (
        Deduplicator(spark, f"{data_dir}/documents.parquet")
        .catch_up()
        .decisions()
        .drop("locator")
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the spans used to compute the loss."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    held_out = in_fold(3, 1)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed `CONTEXT_TOKENS`."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_file or get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        width=4,
        similarity=0.85,
        count_links=False,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether to keep it."""
    return score_document_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and decoded text for external comparison."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file or get_tokenizer_path(ENCODING_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on six of seven folds."""
    return score_texts(read_table(spark, data_dir, "documents"), train=~in_fold(7, 2))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that also appears in an earlier document, and hash the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, with the number of characters saved by prefix sharing."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's errors and apply the minimum-cost repair so that user and assistant turns alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))
