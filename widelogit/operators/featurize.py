"""Convert text and dense vectors to sparse training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import entry, sum_or_zero
from widelogit.operators.samples import pack_vectors
from widelogit.plans.layout import task_count

WORD_PATTERN = "[A-Za-z]+"
NUM_HASHED_FEATURES = 1 << 20
# Counting the words of each text takes many times the memory of the text itself.
TEXT_BYTES_PER_TASK = 8 << 20


def hash_word_features(
    texts: DataFrame, num_features: int = NUM_HASHED_FEATURES
) -> DataFrame:
    """Replace each sample's ``text`` with a hashed bag of words weighted by ``log10(1 + count)``.

    A word is a run of ASCII letters, lowercased. Its feature id is the first 60 bits of its MD5
    modulo ``num_features``, which other systems can reproduce at serving time.
    """
    metadata_columns = [name for name in texts.columns if name != "text"]
    word = F.explode_outer(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias(
        "word"
    )
    digest = F.conv(F.substring(F.md5(F.lower("word")), 1, 15), 16, 10).cast("bigint")
    text_bytes = texts.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    num_partitions = task_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_TASK)
    # Repartition by sample so both aggregations share a single shuffle.
    words = texts.repartition(num_partitions, "sample_id").select(
        *metadata_columns, word
    )
    counts = words.groupBy(
        *metadata_columns, (digest % num_features).alias("feature_id")
    ).count()
    return pack_vectors(
        counts.withColumn("value", F.log10(1 + F.col("count"))), *metadata_columns
    )


def dense_to_sparse(vector: Column | str) -> Column:
    """Convert a dense array to a sparse vector, using zero-based positions as feature ids."""
    return F.transform(vector, lambda value, position: entry(position, value))
