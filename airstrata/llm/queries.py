"""Entry points `(spark, data_dir)` that run each corpus operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import bpe, codebooks, infill, url_filter, warc
from airstrata.llm.exact_dedup import mark_duplicates, without_white_space
from airstrata.llm.frames import stored, sanitize_text, with_lookup_columns
from airstrata.llm.html_examples import generate_training_pages
from airstrata.llm.jaccard import mark_near_duplicates
from airstrata.llm.language import fit_language_model, identify_languages
from airstrata.llm.main_text import extract_main_text, fit_extractor
from airstrata.llm.mixing import mix_sources, word_count
from airstrata.llm.neighbours import find_top_inner_products
from airstrata.llm.pii import detect_pii, fit_tagger
from airstrata.llm.pii_examples import generate_training_examples
from airstrata.llm.pii_patterns import PATTERN_KINDS
from airstrata.llm.quality import fit_quality_model, score_quality
from airstrata.llm.vectors import quantize
from airstrata.session import new_scratch_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Make the mixture as uniform as possible while capping each source at 1.25 epochs.
MIXTURE_PARAMS = {"target_entropy": 0.999, "max_epochs": 1.25}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,256-token byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that selects one fold of a deterministic split by id. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, after quantising to steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating identical payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether `URL_RULES` allows each page, directly or through its aliases."""
    pages = read_table(spark, data_dir, "pages")
    links = url_filter.extract_declared_links(pages).union(
        url_filter.infer_redirect_links(pages)
    )
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES), links
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, load_standard_vocabulary(), packed=True, offsets=False, verify=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The labels of the 20% marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    weights = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, weights, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the corpus's word count under `MIXTURE_PARAMS`, with one row per document occurrence."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_tokens", word_count(sanitize_text("text"))
    )
    mixed = mix_sources(docs, tokens=F.col("n_tokens"), **MIXTURE_PARAMS)
    return mixed.select(
        "doc_id",
        "source",
        "epoch",
        F.col("position.block").alias("block_order"),
        "n_tokens",
        "weight",
        "exponent",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_white_space(sanitize_text("text")), 256)
    marked = mark_duplicates(
        read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern matches.

    `n_tagged` counts the spans added by the tagger, and `n_spans` counts all spans.
    """
    detections = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_training_examples(spark)),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_spans(*PATTERN_KINDS)))
        .cast("long")
        .alias("n_tagged"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.85 on four-word shingles)."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with digests of the output and the restored text."""
    return infill.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code, squared error (1/1024 scale), per-label total error and codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    encoded, centroids = codebooks.compress(
        vectors.withColumn("embedding", quantize(F.col("embedding")))
    )
    total_error = F.when(F.bool_and(F.isnotnull("error")), F.try_sum("error"))
    label_errors = stored(
        encoded.groupBy(F.struct("label").alias("key")).agg(total_error.alias("total"))
    )
    enriched = with_lookup_columns(
        encoded,
        F.struct("label"),
        label_errors,
        "key",
        lambda row: {"label_error": row["total"]},
    )
    digest = hashlib.sha256(
        ",".join(map(str, centroids.ravel().tolist())).encode()
    ).hexdigest()
    return enriched.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_training_pages(spark)),
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")
