"""Queries that run the text operators on full tables with production settings, plus DuckDB SQL where expressible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.line_dedup import dedup_lines
from barsmith.llm.mixing import assign_cyclic_weights, plan_mix
from barsmith.llm.near_dedup import near_duplicates
from barsmith.llm.packing import pack_documents
from barsmith.llm.quality import evaluate_quality, train_quality_model
from barsmith.llm.tables import read_table
from barsmith.llm.token_counts import count_tokens
from barsmith.llm.token_files import read_tokens, write_tokens
from barsmith.llm.tokenizing import TokenizerFile
from barsmith.llm.top_k import quantize, top_k
from barsmith.llm.url_filters import UrlRule, evaluate_urls, create_rule_table
from barsmith.sources.folders import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SITE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Fallback when no site rule matches: block hostnames that contain one of these words.
HOST_WORD_RULES = tuple(
    UrlRule("block", f"*^{word}^*", priority=-1)
    for word in ("adult", "casino", "porn", "spam", "xxx")
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus, and report the runs removed from each document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "removed_runs.n_lines",
        F.lit(0).cast("bigint"),
        lambda acc, n_lines: acc + n_lines,
    )
    return deduplicated.select(
        "doc_id", "text", n_removed.alias("n_removed_lines"), "removed_runs"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict, its matching site ``rule`` if any, and the site or host-word ``pattern`` used."""
    verdicts = evaluate_urls(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, SITE_RULES + HOST_WORD_RULES),
    )
    site_rule = F.when(F.col("priority") >= 0, F.col("rule")).alias("rule")
    return verdicts.select(
        "page_id", "host", "path", site_rule, "verdict", F.col("rule").alias("pattern")
    )


URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), judged AS (
    SELECT page_id, host, path, site || prefix AS rule, verdict,
           (SELECT '*^' || arg_max(word, (length(word), word)) || '^*'
            FROM unnest(['adult', 'casino', 'porn', 'spam', 'xxx']) AS words(word)
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS by_word
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(by_word IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, by_word) AS pattern
FROM judged
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), similarity=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, probability of being high quality, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, TokenizerFile.read(WORD_TOKENIZER), end_id=1, capacity=CONTEXT_TOKENS
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        TokenizerFile.read(WORD_TOKENIZER),
        end_id=2,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), TokenizerFile.read(PIECE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
