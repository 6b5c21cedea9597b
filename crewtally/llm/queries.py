"""Queries that run each corpus operator on a full table in a directory, with production settings.

Where the output would be as large as the corpus, the query returns a digest per document instead,
so that runs can be compared cheaply. The underlying operators return the full texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.llm import bpe
from crewtally.llm.decontamination import score_contamination
from crewtally.llm.embedding_dedup import find_near_duplicate_vectors
from crewtally.llm.importance import importance_sample
from crewtally.llm.line_dedup import dedup_lines
from crewtally.llm.near_dedup import find_near_duplicate_groups
from crewtally.llm.secret_scan import BASE_RULES, scan_secrets
from crewtally.llm.sharding import assign_shards, write_shards
from crewtally.llm.substring_dedup import dedup_substrings
from crewtally.llm.support.tokenizer_files import tokenizer_path
from crewtally.llm.token_counts import count_tokens, read_pieces
from crewtally.llm.top_k import quantise_vectors, top_k
from crewtally.llm.toxicity import ToxicityModel, train_toxicity
from crewtally.sources.scratch import new_scratch_path

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "byte_bpe_50k.json"

# Hold out 20% of the labels from training for evaluation.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_documents(docs, tokenizer_dir).drop("token_ids")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from the documents, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir, "documents")).drop("removed_lines")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 64, output: str | None = None
) -> DataFrame:
    """Write document shards to a new directory and return each document's slot and shard."""
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents"), range(shards)
    )
    output = output or new_scratch_path(spark)
    write_shards(sharded_docs, output)
    return (
        spark.read.schema(sharded_docs.schema)
        .parquet(output)
        .select("doc_id", "slot", "shard")
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    pieces = read_pieces(tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), pieces)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for full, partial or edited copies of benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return score_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, similarity=0.85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model_with_holdout(docs, data_dir).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "* EXCEPT (doc_id, score)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a text digest."""
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"), window=13)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a digest for base kinds, plus all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(span_strings, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_spans(*base_kinds)), "base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for every 50th id."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark similarity and its rank in a 25% importance sample."""
    docs = read_table(spark, data_dir, "documents")
    return importance_sample(docs, read_table(spark, data_dir, "benchmark"), percent=25)


def train_toxicity_model_with_holdout(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(f"NOT ({_IS_HELD_OUT})"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text."""
    return bpe.round_trip(docs, tokenizer_path(BPE_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.col("packed_ids"), "ids_sha256"),
        _sha256(F.col("decoded_text"), "decoded_sha256"),
        "token_ids",
    )


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(name)
