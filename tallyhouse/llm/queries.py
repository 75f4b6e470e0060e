"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html) are read from ``<name>.parquet``. Vocabulary files are loaded
from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``. Queries that produce files write them to the new
directory ``output``, which defaults to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    size,
    transform,
    zeroifnull,
)

from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.license_markup import LicenseTemplate
from tallyhouse.llm.license_scan import load_standard_templates, with_license_scan
from tallyhouse.llm.mixing import MixPlan, SourceMixer, assign_cyclic_weights
from tallyhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tallyhouse.llm.pivot_index import PivotIndex, quantize
from tallyhouse.llm.site_quality import SitePriors
from tallyhouse.llm.subspace_join import find_duplicate_embeddings
from tallyhouse.llm.text_classifier import TextClassifier
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokenization import Vocabulary, resolve_tokenizer_path
from tallyhouse.llm.warc import read_archive, resolve_revisits, write_archive
from tallyhouse.scratch import materialize, create_scratch_folder
from tallyhouse.sources.dataset import Dataset

# Maps each license label to a short phrase that identifies it.
KEY_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
SOURCE_WEIGHT_CYCLE = [1.0, 2.0, 3.0]

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses using key phrases only (the ``base`` columns) and using all templates.

    ``score`` is the highest fraction of exact template words in any match, or 0 if there are no matches.
    """
    phrases = [
        LicenseTemplate(label, phrase, name="key phrase")
        for label, phrase in KEY_PHRASES.items()
    ]
    scanned = with_license_scan(
        _documents(spark, data_dir), phrases + load_standard_templates()
    )
    matches = col("license_scan.matches")
    phrase_matches = F.filter(matches, lambda match: match.template == "key phrase")
    exact_ratios = transform(matches, lambda match: match.n_exact / match.n_words)
    return scanned.select(
        "doc_id",
        "license_scan.n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.first_word).alias("first_word"),
        array_max(phrase_matches.first_word).alias("last_word"),
        _join_distinct_labels(phrase_matches.label).alias("base_labels"),
        _join_distinct_labels(matches.label).alias("labels"),
        zeroifnull(array_max(exact_ratios)).alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and duplicate group within its label, at cosine similarity >= 0.93."""
    return find_duplicate_embeddings(
        Dataset(spark, data_dir).table("embeddings"), min_cosine=0.93, within="label"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text score, site prior, combined quality score and keep flag."""
    documents = _documents(spark, data_dir)
    classifier = fit_classifier(documents, data_dir)
    evidence_df = documents.select(
        "doc_id", "source", "lang", classifier.evidence("text").alias("evidence")
    )
    return score_quality(
        materialize(evidence_df, "evidence"), col("evidence"), classifier
    ).drop("evidence")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by integer inner product for each embedding whose id is divisible by 50."""
    vectors = (
        Dataset(spark, data_dir)
        .table("embeddings")
        .withColumn("embedding", quantize("embedding", 256))
    )
    neighbors = PivotIndex.build(vectors).search(
        vectors.where(col("vec_id") % 50 == 0), k=5
    )
    return neighbors.withColumnRenamed("neighbor_id", "vec_id")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, look each up by id, and return its location, length and checksum."""
    documents = _documents(spark, data_dir)
    output = output or create_scratch_folder(spark, "token-store")
    TokenStore.write(
        documents,
        output,
        Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)),
        end_id=2,
    )
    return _with_checksum(TokenStore.open(output, spark).lookup(documents))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its checksum and its position in a training sequence."""
    return pack_documents(_documents(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix with a budget equal to the corpus size."""
    allocations = plan_mix(_documents(spark, data_dir)).documents()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the pages through a WARC archive and return each page's record with its resolved payload size."""
    output = output or create_scratch_folder(spark, "warc")
    write_archive(Dataset(spark, data_dir).table("pages"), output)
    records = read_archive(spark, output).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    resolved = resolve_revisits(records.drop("payload", "url"), "payload_bytes")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(_documents(spark, data_dir)).groups()


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    vocabulary = Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    counts = with_token_counts(_documents(spark, data_dir), vocabulary)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    spark.conf.set(
        _ARROW_BATCH_CONFIG_KEY,
        spark.conf.get(_ARROW_BATCH_CONFIG_KEY, str(_ARROW_BATCH_BYTES)),
    )


def fit_classifier(documents: DataFrame, data_dir: str) -> TextClassifier:
    return TextClassifier.fit(
        documents, Dataset(documents.sparkSession, data_dir).table("labels")
    )


def score_quality(
    documents: DataFrame, evidence: Column, classifier: TextClassifier
) -> DataFrame:
    """Score documents with site priors. They have no URL, so ``source`` serves as host and ``lang`` as path."""
    host, path = col("source"), col("lang")
    priors = SitePriors.fit(documents, host, path, evidence, classifier.base_log_odds)
    return priors.judge(documents, host, path, evidence)


def plan_mix(documents: DataFrame) -> MixPlan:
    return SourceMixer(budget_share=1.0, max_epochs=3).plan(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    vocabulary = Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return pack_pieces(
        _with_checksum(
            tokenize_into_pieces(
                documents, vocabulary, end_id=0, capacity=SEQUENCE_TOKENS
            )
        ),
        SEQUENCE_TOKENS,
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return Dataset(spark, data_dir).table("documents")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
