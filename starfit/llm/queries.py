"""Predefined queries that apply each corpus operator to a full table with its default settings.

Every query takes ``(spark, data_dir)`` and returns one row per document or page; the ``describe_`` functions do the
same for an input DataFrame. Large operator outputs are replaced by a SHA-256 digest, which is enough to compare two
runs. The ``..._SQL`` constants are DuckDB reference implementations. They are not designed to scale and are only run
by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from starfit.llm.decontamination import find_contamination
from starfit.llm.digests import id_list_digests, int_array_sha256, sha256, words_sha256
from starfit.llm.expressions import extract_words
from starfit.llm.hmm import HiddenMarkovModel
from starfit.llm.html_text import extract_main_text
from starfit.llm.line_crf import LineCrf, fit_line_crf
from starfit.llm.line_frequency import remove_frequent_lines
from starfit.llm.periodic_runs import collapse_runs, most_repeated_run
from starfit.llm.pieces import PieceModel, encode
from starfit.llm.prefix_trie import build_prefix_trie
from starfit.llm.sharding import write_shards
from starfit.llm.simhash import group_near_duplicates
from starfit.llm.substrings import remove_repeated_passages
from starfit.llm.tables import read_table, store, text_or_empty
from starfit.llm.text_rules import apply_text_rules
from starfit.llm.toxicity import ToxicityModel, fit_toxicity
from starfit.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from starfit.operators.joins import with_join_hint
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import create_scratch_folder

N_SHARDS = 8
# Each rule is (host suffix, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Advertising, adult, gambling, pharmacy and spam sites, under each top-level domain they use.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)
LABEL_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics; a document is ``kept`` unless it fails the text rules or is mostly boilerplate."""
    evaluated = apply_text_rules(
        remove_frequent_lines(read_table(spark, data_dir, "documents"))
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        expr("NOT base_failed AND NOT depleted AS kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        sha256(col("clean_text")).alias("clean_sha256"),
    )


LINE_QUALITY_RULES_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, first, words[first:first + 4] AS run FROM docs, unnest(range(1, len(words) - 3)) AS firsts(first)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS n FROM windows, range(5) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g'), '[0-9]+', '0', 'g')) AS normal
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS number
        FROM docs
    )
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS n,
           count(DISTINCT doc_id) FILTER (normal != '') OVER (PARTITION BY source) AS n_on_host,
           normal != '' AND (n > 50 OR n >= 4 AND n > 0.05::DOUBLE * n_on_host) AS removed
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS clean_text,
           count(worded) - count(DISTINCT worded) AS n_dup_lines
    FROM (SELECT *, CASE WHEN regexp_matches(line, '[^\x20\x09-\x0D]') THEN line END AS worded FROM judged)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 2 * length(clean_text) >= length(text) AS kept,
       n_removed_lines, sha256(clean_text) AS clean_sha256
FROM docs JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in :data:`URL_RULES`, falling back to :data:`BLOCKED_DOMAINS`."""
    rules = create_literal_df(spark, URL_RULES, RULES_SCHEMA)
    blocklist = create_literal_df(spark, zip(BLOCKED_DOMAINS), "domain string")
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules, blocklist)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, if(EXISTS (
           SELECT 1 FROM unnest({list(BLOCKED_DOMAINS)}) AS blocked(name) WHERE ends_with('.' || host, '.' || name)
       ), 'block', 'allow')) AS verdict
FROM addresses LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules(domain, prefix, ruling)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents, write them to shards balanced by row count, and return a manifest of the written rows."""
    written = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark)}/shards",
        N_SHARDS,
    )
    text_bytes = text_or_empty(written).cast("binary")
    return written.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram of a benchmark item, and hash the ids of the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), probes AS (
    SELECT id AS item_id, words[first:first + 12] AS run
    FROM worded, unnest(range(1, greatest(len(words) - 11, 2))) AS firsts(first) WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, first, words[first:first + size - 1] AS run
    FROM worded, (SELECT DISTINCT len(run) AS size FROM probes),
         unnest(range(1, len(words) - size + 2)) AS firsts(first)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR) FILTER (item_id NOTNULL)) AS items
    FROM runs JOIN probes USING (run), unnest(range(first, first + len(run))) AS places(place) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default SentencePiece model and decode the token ids back to text."""
    return tokenize_round_trip(
        read_table(spark, data_dir, "documents"), PieceModel.load(spark)
    ).drop("ids")


def tokenize_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the token ``ids``."""
    return encode(
        docs.select("doc_id", "text"), model, decoding=True, keep_text=False
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        int_array_sha256(col("ids")).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from :func:`train_quality_model` and flag the held-out fold."""
    scored = train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select("doc_id", _is_held_out(LABEL_FOLDS), "score", "predicted")


def train_quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line classifier on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(LABEL_FOLDS))
    return fit_line_crf(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in an earlier document, and hash each document's remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words_df = cleaned.select(
        "doc_id",
        "n_removed",
        extract_words(coalesce("clean_text", lit(""))).alias("kept"),
    )
    digest = sha256(array_join("kept", " ")).alias("kept_sha256")
    return words_df.select(
        "doc_id", expr("size(kept) + n_removed AS n_words"), "n_removed", digest
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeated AS (
    SELECT doc_id, first, array_to_string(words[first:first + 49], ' ') AS run
    FROM docs, unnest(range(1, len(words) - 48)) AS firsts(first)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, first + step AS place FROM repeated, range(50) AS steps(step)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov model, excluding the held-out fold, and compute every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    model = HiddenMarkovModel.train(docs.where(~_is_held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        *("doc_id", _is_held_out(LANGUAGE_MODEL_FOLDS), "n_tokens", "n_known"),
        *(
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from :func:`train_toxicity_model` and flag the held-out fold."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    n_passages = size("passages").cast("long").alias("n_passages")
    return scored.select(
        "doc_id", _is_held_out(LABEL_FOLDS), "score", "predicted", n_passages
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(LABEL_FOLDS))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def describe_trie(conversations: DataFrame) -> DataFrame:
    """Return one row per node of the prefix trie of serialized conversations.

    Each row includes a digest of the ids of the conversations ending at that node. One byte counts as one token.
    """
    trie = build_prefix_trie(conversations)
    digests = store(id_list_digests(trie.ends, "node_id", "conv_id"))
    return trie.nodes.join(with_join_hint(digests), "node_id", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_bytes").alias("saved_tokens"),
        coalesce("sha256", sha256(lit(""))).alias("ends_sha256"),
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the remaining words."""

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    collapsed = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "best", most_repeated_run(col("runs"))
    )
    return collapsed.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(
            "best.start",
            "best.length",
            "best.period",
            expr("1000 * best.length DIV best.period AS exponent_milli"),
        ),
        sha256(array_join(transform("runs", format_run), "")).alias("runs_sha256"),
        words_sha256(col("clean_text")).alias("collapsed_sha256"),
    )


def _is_held_out(n_folds: int) -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
