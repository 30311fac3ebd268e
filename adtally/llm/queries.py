"""Entry points that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents`` (doc_id, text, source and more), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.embedding_dedup import mark_similar_vectors
from adtally.llm.encoding import resolve_tokenizer_path
from adtally.llm.exact_dedup import normalise_text, mark_exact_duplicates
from adtally.llm.frames import text_or_empty
from adtally.llm.licenses import scan_licenses
from adtally.llm.line_dedup import drop_duplicate_lines
from adtally.llm.mixing import mix_sources
from adtally.llm.near_dedup import mark_near_duplicates
from adtally.llm.packing import split_into_pieces, pack_pieces, packed_length
from adtally.llm.personal_data import FINDERS
from adtally.llm.sanitising import sanitise
from adtally.llm.token_counts import count_tokens
from adtally.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from adtally.llm.toxicity_training import train_on_documents
from adtally.sources.dataset import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Return byte and token counts per document, flagging those over ``limit`` tokens."""
    counts_df = count_tokens(
        read_documents(spark, folder), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mixture manifest, with one row for each time a document is sampled."""
    return build_mixture(
        read_documents(spark, folder).select("doc_id", "source", "text")
    ).drop("text")


def build_mixture(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` towards balanced sources, with their training token count as the budget."""
    return mix_sources(docs, packed_length(resolve_tokenizer_path(TRAINING_TOKENIZER)))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all masked spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FINDERS
        ),
        F.sha2(format_spans(filter_spans(*FINDERS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and score, with base license phrase positions."""
    base_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction, spans and holdout flag."""
    scored_df = score_toxicity(
        read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out 25% as a test set."""
    labels_df = spark.read.parquet(table_path(folder, "labels")).filter(~_is_held_out())
    return train_on_documents(read_documents(spark, folder), labels_df)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine similarity 0.98."""
    vectors_df = spark.read.parquet(table_path(folder, "embeddings"))
    marked_df = mark_similar_vectors(vectors_df, group_col="label")
    return marked_df.select("vec_id", "n_links", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line.

    ``n_links`` counts links from the document's lines to distinct earlier line texts, so each link
    is counted once.
    """
    n_links = F.aggregate(
        "removed.links", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return drop_duplicate_lines(read_documents(spark, folder)).select(
        "doc_id",
        "n_lines",
        F.size("removed").alias("n_removed"),
        n_links.alias("n_links"),
        "removed",
        "text",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest in each group as kept."""
    digest = F.sha2(normalise_text("text", ignore_case=True), 256)
    docs = read_documents(spark, folder).withColumn("text_sha256", digest)
    marked_df = mark_exact_duplicates(docs, ignore_case=True, keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    marked_df = mark_near_duplicates(read_documents(spark, folder))
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_documents(spark, folder))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the pieces of ``docs`` into sequences, replacing their token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    pieces_df = split_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    ).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)
