"""Order MinHash: fingerprints sensitive to edits and reordered passages (Marçais et al., 2019).

Standard MinHash treats a text as a set. Here repeated k-mers are numbered by occurrence, so counts
matter, and each signature slot hashes several lowest-ranked k-mers in text order, so order matters
too.

Each slot uses its own random permutation. As in one-permutation hashing (Li, Owen and Zhang, 2012),
an initial hash partitions the k-mers across slots. A slot ranks its own k-mers first, by that hash,
followed by all others by a slot-specific hash. One sort therefore serves all slots, and only short
texts need the additional hashes. No shuffle is required.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.llm.expressions import bind, lower_bound, search_strides
from widelogit.llm.rows import doc_id

# Each entry is a sortable long: a hash in the upper 32 bits and a text position in the lower 32.
POSITION_MASK = (1 << 32) - 1
HASH_MASK = ~POSITION_MASK
# Count up to this many earlier occurrences of a k-mer by linear scan, then use binary search.
_FEW_REPEATS = 4
_BY_KMER = "_signature_by_kmer"
_RANKED = "_signature_ranked"


def fingerprint_documents(documents: DataFrame, **settings) -> DataFrame:
    """Return ``doc_id`` and ``signature`` per row, keeping duplicates; see ``with_signature``."""
    texts = documents.select(doc_id(), "text")
    return with_signature(texts, F.col("text"), "signature", **settings).drop("text")


def with_signature(
    rows: DataFrame,
    text: Column,
    name: str,
    k: int = 8,
    tuple_size: int = 2,
    places: int = 64,
    token_pattern: str | None = None,
) -> DataFrame:
    """Add a column ``name`` with the signature of the full text, as an array of ``places`` ints.

    A k-mer is ``k`` consecutive code points, which works for any script, or ``k`` consecutive
    matches of ``token_pattern`` if given. A shorter text forms a single k-mer, and null is treated
    as empty. Identical texts have identical signatures. Empty input returns no rows.
    """
    if min(k, tuple_size, places) < 1:
        raise ValueError("k, tuple_size and places must be positive")
    text = F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
    # Spark only uses codegen to sort an array of longs at the top level of a projection.
    by_kmer = F.sort_array(_kmers(text, k, token_pattern))
    ranked = F.sort_array(_bind_with_strides(F.col(_BY_KMER), _rehash_repeated_kmers))

    def build_signature(ranked: Column, strides: Column) -> Column:
        return F.transform(
            _minimal_tuples(ranked, strides, tuple_size, places), _tuple_hash
        )

    staged = rows.withColumn(_BY_KMER, by_kmer).withColumn(_RANKED, ranked)
    return staged.withColumn(
        name, _bind_with_strides(F.col(_RANKED), build_signature)
    ).drop(_BY_KMER, _RANKED)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    digits = F.transform(
        signature, lambda x: F.lpad(F.hex(x.bitwiseAND(POSITION_MASK)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(HASH_MASK).bitwiseOR(position)


def _rehash_entry(entry: Column, salt: Column) -> Column:
    return _pack_entry(
        F.xxhash64(_pack_entry(entry, salt)), entry.bitwiseAND(POSITION_MASK)
    )


def _bind_with_strides(
    entries: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to sorted entries and their search strides, binding each once per row."""
    strides = search_strides(entries)
    return bind(entries, lambda bound: bind(strides, lambda steps: func(bound, steps)))


def _kmers(text: Column, k: int, token_pattern: str | None) -> Column:
    """Return one packed (hash, position) entry per k-mer."""

    def hash_char_kmers(utf32: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(utf32) - 4 * k + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            starts,
            lambda pos: _pack_entry(F.xxhash64(F.substring(utf32, pos, 4 * k)), pos),
        )

    def hash_token_kmers(tokens: Column) -> Column:
        def hash_kmer(pos: Column) -> Column:
            return _pack_entry(
                F.xxhash64(*(F.get(tokens, pos + offset) for offset in range(k))), pos
            )

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))), hash_kmer
        )

    if token_pattern is None:
        # UTF-32 is fixed-width, so a k-mer can be sliced without scanning from the start.
        return bind(F.encode(text, "UTF-32"), hash_char_kmers)
    return bind(F.regexp_extract_all(text, F.lit(token_pattern), 0), hash_token_kmers)


def _rehash_repeated_kmers(by_kmer: Column, strides: Column) -> Column:
    """Rehash each repeated k-mer, salted with its number of earlier occurrences."""

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(HASH_MASK)

        def has_earlier(count: int) -> Column:
            return F.get(by_kmer, index - count) >= kmer

        n_earlier = index - lower_bound(by_kmer, kmer, strides)
        for count in range(_FEW_REPEATS, 0, -1):
            n_earlier = F.when(has_earlier(count + 1), n_earlier).otherwise(count)
        # This runs for every k-mer, and Spark interprets ``if`` faster than ``when``.
        return F.call_function(
            "if", has_earlier(1), _rehash_entry(entry, n_earlier), entry
        )

    return F.transform(by_kmer, rehash_if_repeated)


def _minimal_tuples(ranked: Column, strides: Column, size: int, places: int) -> Column:
    """Select the ``size`` lowest-ranked entries under each slot's permutation."""
    min_hashes = [((slot << 32) // places - (1 << 31)) << 32 for slot in range(places)]
    starts = F.transform(
        F.lit(min_hashes), lambda min_hash: lower_bound(ranked, min_hash, strides)
    )

    def select_smallest(slot: Column, start: Column, end: Column) -> Column:
        others = F.concat(
            F.slice(ranked, 1, start), F.slice(ranked, end + 1, F.size(ranked))
        )
        others = F.sort_array(
            F.transform(others, lambda entry: _rehash_entry(entry, slot))
        )
        densified = F.slice(
            F.concat(F.slice(ranked, start + 1, end - start), others), 1, size
        )
        slot_entries = F.array(*(ranked[start + offset] for offset in range(size)))
        return F.when(end - start >= size, slot_entries).otherwise(densified)

    return bind(
        F.array_append(starts, F.size(ranked)),
        lambda bounds: F.transform(
            F.sequence(F.lit(0), F.lit(places - 1)),
            lambda slot: select_smallest(slot, bounds[slot], bounds[slot + 1]),
        ),
    )


def _tuple_hash(chosen: Column) -> Column:
    """Hash the selected occurrence-numbered k-mers in text order."""
    swapped = F.transform(
        chosen, lambda e: _pack_entry(F.shiftleft(e, 32), F.shiftrightunsigned(e, 32))
    )
    return F.hash(
        F.transform(
            F.sort_array(swapped), lambda entry: entry.bitwiseAND(POSITION_MASK)
        )
    )
