"""Similarity queries over documents, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.jaccard import JaccardJoin
from widelogit.llm.neighbours import VectorIndex
from widelogit.llm.tables import read_corpus_table
from widelogit.llm.warc import read_records, resolve_revisits, write_archives
from widelogit.storage.scratch import new_scratch_folder


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest Euclidean neighbours of every 100th vector, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return VectorIndex(embeddings).search(queries, k=10, recall=0.95)


def warc_revisits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and read the records back.

    Archives are written to the new directory ``output``. By default, they go to a scratch
    directory that exists for the lifetime of the application.
    """
    output = output or new_scratch_folder(spark, "archives").path
    write_archives(read_corpus_table(spark, data_dir, "pages"), output, min_bytes=0)
    records = resolve_revisits(read_records(spark, output, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.8 on five-word shingles)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(documents, threshold=0.8, width=5).components()


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
