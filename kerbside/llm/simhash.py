"""Near-duplicate detection with SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from xxhash import xxh64_intdigest

from kerbside.llm.components import label_components
from kerbside.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document_key,
    stage,
    stage_with_metrics,
)
from kerbside.llm.hamming import link_fingerprints
from kerbside.llm.texts import to_byte_buffer, make_text_udf, split_words
from kerbside.operators.graph import relabel
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.windows import with_key_totals
from kerbside.storage.scratch import release

SEED = 42


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Shingles are space-joined, ASCII-lowercased word n-grams, and every occurrence counts. A text shorter
    than `shingle_words` is a single shingle. Nulls and texts with no words have fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words), "long", 2**21
    )(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Documents are linked if their fingerprints are within Hamming distance `radius`. Null and empty texts
    are therefore duplicates of each other, as are repeated rows. `component_id` is null only if every id in
    the component is null. Only `doc_id` and `text` are read, and empty input produces empty output.
    """
    components = _assign_components(docs, shingle_words, radius)
    labeled = with_key_totals(
        components, ["group"], "key_id", component_id=(F.min, col("doc_id"))
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per `group_near_duplicates` group, keeping the minimum id.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *DOCUMENT_KEY)
    components = _assign_components(docs, shingle_words, radius)
    ranked = with_key_totals(components, ["group"], "key_id", best=(F.min, sort_key))
    key_counts = ranked.groupBy(
        *DOCUMENT_KEY, (sort_key == col("best")).alias("stays")
    ).count()
    dup_keys, metrics = stage_with_metrics(
        key_counts.filter("NOT stays OR count > 1"), repeated=count_if("stays")
    )
    release(components)
    deduped = join_by_document_key(docs, dup_keys, "anti")
    if metrics["repeated"]:
        deduped = deduped.union(
            join_by_document_key(docs, dup_keys.filter("stays"), "semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's id, key, fingerprint and `group` (the representative fingerprint of its component)."""
    fingerprints = stage(
        docs.select(
            "doc_id",
            *document_key(docs),
            fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    edges = link_fingerprints(fingerprints, radius)
    labels = label_components(edges)
    components = stage(
        relabel(
            fingerprints.withColumn("group", col("fingerprint")),
            "group",
            broadcast_if_small(labels),
        )
    )
    release(fingerprints, edges, labels)
    return components


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower=True)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    buffer, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.spelled(), empty, space)
    )
    text_indices, starts, lengths = words.windows(shingle_words)
    shingle_slices = map(
        slice, offsets[starts].data, (offsets[starts + lengths] - 1).data
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(buffer.tobytes().__getitem__, shingle_slices),
            repeat(SEED),
        ),
        "<u8",
    )

    # Deriving bit counts from a histogram of each byte is much cheaper than counting each bit separately.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
