"""Predefined queries that run each operator over a full corpus.

A corpus is a directory with the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality) and `embeddings` (vec_id, embedding). Several queries replace large
operator outputs with digests, so that results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe
from marketlake.llm.chunk_dedup import remove_repeated_chunks
from marketlake.llm.collocations import count_phrases, top_collocations
from marketlake.llm.language import identify_language, train_language_models
from marketlake.llm.line_dedup import remove_similar_lines
from marketlake.llm.neighbours import nearest_neighbours
from marketlake.llm.packing import pack_sequences
from marketlake.llm.periodic_runs import collapse_runs, most_repeated_run
from marketlake.llm.quality import QualityNetwork, score_quality, train_quality_network
from marketlake.llm.simhash import near_duplicate_groups
from marketlake.llm.suffix_dedup import remove_repeated_strings
from marketlake.llm.tight_packing import chunk_documents, assign_sequence_offsets

QUALITY_THRESHOLD = 0.7

# End-of-document token ids for tiered packing and tight packing, respectively.
SEPARATOR_ID = 2
TIGHT_SEPARATOR_ID = 1

# DuckDB SQL equivalent of `collocations`.
COLLOCATIONS_SQL = r"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), windows AS (
    SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS ahead FROM clauses
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([ahead[1:k] FOR k IN range(len(ahead) + 1)]) AS words FROM windows)
    GROUP BY ALL HAVING f >= 100
), absorbed AS (
    SELECT lang, f, unnest([words[2:], words[:-2]]) AS words FROM counts WHERE len(words) > 2
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM counts ANTI JOIN absorbed USING (lang, words, f)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l,
           tail.f AS r, total.f AS n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    JOIN counts total ON total.lang = cuts.lang AND len(total.words) = 0
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def held_out() -> Column:
    """Flag rows in the 25% holdout set. Rows with a null id are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def quality_network(spark: SparkSession, folder: str) -> QualityNetwork:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return train_quality_network(_read_texts(spark, folder), labels)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the holdout set."""
    models = train_language_models(
        read_table(spark, folder, "documents").where(~held_out())
    )
    return identify_language(_read_texts(spark, folder), models).select(
        "doc_id", held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen chunks from each document and report how much was removed."""
    deduplicated = remove_repeated_chunks(_read_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        "text",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and an output digest."""
    return remove_repeated_strings(_read_texts(spark, folder), as_bytes=True).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near duplicates of earlier lines from each document and report the line counts."""
    deduplicated = remove_similar_lines(_read_texts(spark, folder))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    chunks = pack_sequences(_read_texts(spark, folder), SEPARATOR_ID)
    with_checksums = chunks.withColumn("token_ids", F.crc32("token_ids"))
    return with_checksums.withColumnRenamed("token_ids", "ids_crc32")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    scored = score_quality(_read_texts(spark, folder), quality_network(spark, folder))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode_and_decode(_read_texts(spark, folder)).select(
        "doc_id",
        (F.length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def tightly_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position and token checksum, splitting only oversized documents."""
    chunks = chunk_documents(_read_texts(spark, folder), TIGHT_SEPARATOR_ID)
    return assign_sequence_offsets(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2000 collocations per language (2 to 5 words, at least 100 occurrences)."""
    return top_collocations(count_phrases(read_table(spark, folder, "documents")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and run and output digests."""
    collapsed = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "worst", most_repeated_run()
    )
    run_lines = F.transform(
        "runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "worst.*",
        F.expr("1000 * worst.length div worst.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.array_append(run_lines, ""), "\n"), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
