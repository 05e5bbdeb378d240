"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Texts with the same words, ignoring case and punctuation, are deduplicated.
2. Texts with a matching sketch share a bucket. Each is aligned with the bucket's hub, the member with
   the most sketch collisions. This resolves a group of duplicates with one comparison per duplicate.
3. A bucket whose other members are still in different clusters may contain more links. Its pairs aren't
   enumerated. Near duplicates must share one of their rarest k-mers, so only texts that do are compared
   (the prefix filter of Xiao, Wang, Lin and Yu, 2008). Texts that only share boilerplate need no comparison.
4. The clusters are the connected components of the links.

Bucket sizes aren't capped, so any two near duplicates with a matching sketch end up in the same cluster. Skewed
texts, buckets, k-mers and clusters are salted wherever they are used as join keys.
Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    chunked_udf,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from tallyhouse.llm.ragged import to_binary_array
from tallyhouse.llm.verification import WORD_HASH_DTYPE, verified_links
from tallyhouse.llm.words import LOWER_ALPHANUMERIC, Words
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import (
    estimate_size_bytes,
    semi_join,
    lookup,
    with_join_hint,
)
from tallyhouse.operators.salting import SaltingPlan, skew_aware_join
from tallyhouse.operators.sieve import sieved
from tallyhouse.workspace import materialize, materialize_and_measure, run_concurrently

DEFAULT_METHOD = OrderMinHash()


def cluster_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
    slice_kmers: int = 2**17,
) -> DataFrame:
    """Return each row's id and ``class_id``, the minimum id in its near-duplicate cluster.

    A null text forms its own cluster, and a text without words only matches identical texts. Duplicate rows
    get the same result; an id must not refer to different texts, or their clusters may be merged. A row with
    a null id gets the cluster of the texts with the same words, or null if none of them has an id.
    ``slice_kmers`` limits how much text a task compares at a time, and doesn't affect the result.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return_schema = "digest binary, length long, sketches array<long>"
    sketch_udf = chunked_udf(
        documents.sparkSession,
        lambda chunk: _sketch_texts(chunk, method),
        return_schema,
    )
    sketched = with_struct_fields(texts, sketch_udf(sanitize_text("text")))
    sketched = sketched.withColumn(
        "digest", F.when(F.col("text").isNotNull(), F.col("digest"))
    ).drop("text")
    sketched = materialize(sketched, "sketches")
    sketch_aggs = [F.first(name).alias(name) for name in ("length", "sketches")]
    deduped = (
        sketched.dropna(subset=["id", "digest"])
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *sketch_aggs)
    )
    deduped, digest_salting = run_concurrently(
        documents.sparkSession,
        lambda: materialize(deduped, "texts"),
        lambda: SaltingPlan.measure(sketched, ["digest"]),
    )

    entries = deduped.select("id", "length", F.explode("sketches").alias("bucket"))
    bucket_salting = SaltingPlan.measure(entries, ["bucket"])
    hub_pairs = materialize(_pair_with_bucket_hubs(entries, bucket_salting), "spokes")
    words = _materialize_candidate_words(texts, hub_pairs)
    hub_links = materialize(
        verified_links(
            *_get_hub_candidates(hub_pairs, method), words, method, slice_kmers
        ),
        "hub-links",
    )
    unresolved = materialize(
        _get_unresolved_texts(hub_pairs, hub_links, bucket_salting), "undecided"
    )
    prefixes = materialize(
        _select_prefix_kmers(unresolved, words, method), "rarest-kmers"
    )
    prefix_links = verified_links(
        *_get_prefix_candidates(prefixes), words, method, slice_kmers
    )

    members = connected_components(hub_links.unionByName(prefix_links)).select(
        "node.id", F.col("leader.id").alias("of")
    )
    clusters = skew_aware_join(
        members, members.groupBy("of").agg(F.min("id").alias("class_id")), ["of"]
    ).hint("merge")
    digest_clusters = lookup(deduped, clusters, ["id"]).select(
        "digest", F.coalesce("class_id", "id").alias("class_id")
    )
    clustered = digest_salting.lookup(sketched.select("id", "digest"), digest_clusters)
    return clustered.select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
) -> DataFrame:
    """Keep one unchanged row per cluster, the one with the minimum id. All rows with a null id are kept."""
    clusters = (
        cluster_near_duplicates(documents, doc_id, text, method)
        .toDF("id", "class_id")
        .dropna()
    )
    should_drop = F.min("class_id") != F.col("id")
    is_duplicate_id = F.count("*") > 1
    id_flags = (
        clusters.groupBy("id")
        .agg(should_drop.alias("goes"), is_duplicate_id.alias("repeats"))
        .where("goes or repeats")
    )
    id_flags, metrics = materialize_and_measure(
        id_flags,
        "fates",
        size=estimate_size_bytes(id_flags),
        repeats=F.bool_or("repeats"),
    )

    drop_id_col = temp_column_name()
    ids_to_drop = with_join_hint(
        id_flags.where("goes").select(F.col("id").alias(drop_id_col)), metrics["size"]
    )
    deduped = documents.join(
        ids_to_drop, F.col(doc_id) == F.col(drop_id_col), "left_anti"
    )
    if not metrics["repeats"]:
        return deduped
    return (
        deduped.dropna(subset=[doc_id])
        .dropDuplicates([doc_id])
        .union(deduped.where(F.col(doc_id).isNull()))
    )


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), LOWER_ALPHANUMERIC)


def _sketch_texts(texts: pa.Array, method: OrderMinHash) -> tuple[list, list, list]:
    words = _split_words(texts)
    digests, lengths, sketches = [], [], []
    for row_index, (start, end) in enumerate(pairwise(words.bounds)):
        hashes = words.hashes[start:end]
        kmers = method.kmers(hashes.astype(WORD_HASH_DTYPE))
        digests.append(
            xxhash.xxh3_128_digest(
                hashes if kmers else texts[row_index].as_py().encode()
            )
        )
        lengths.append(len(kmers))
        sketches.append(method.sketch(kmers) if kmers else [])
    return digests, lengths, sketches


def _pack_words(texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    return to_binary_array(
        words.hashes.astype(WORD_HASH_DTYPE).view(np.uint8),
        WORD_HASH_DTYPE.itemsize * words.bounds,
    )


def _min_required_matches(length: Column, method: OrderMinHash) -> Column:
    return F.ceil(length * method.threshold - ROUNDING_TOLERANCE)


def _pair_with_bucket_hubs(
    entries: DataFrame, bucket_salting: SaltingPlan
) -> DataFrame:
    """Pair the ``hub`` of each ``bucket`` with every other ``text`` in it. Text structs sort most central first."""
    collisions = bucket_salting.lookup(
        entries, entries.groupBy("bucket").count().where("count > 1"), "inner"
    )
    collision_count = F.sum(F.col("count") - 1).over(Window.partitionBy("id"))
    members = collisions.select(
        "bucket",
        F.struct((-collision_count).alias("rank"), "id", "length").alias("text"),
    )
    hubs = members.groupBy("bucket").agg(F.min("text").alias("hub"))
    # With a plain inequality, Spark would infer a filter on only one side of the join and compute the members twice.
    return bucket_salting.lookup(members, hubs, "inner").where(
        "text.id is distinct from hub.id"
    )


def _materialize_candidate_words(texts: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Materialize the word hashes of texts that share a bucket, deduplicated to one row per text."""
    ids = hub_pairs.select(
        F.explode(F.array("text.id", "hub.id")).alias("id")
    ).distinct()
    ids, id_metrics = materialize_and_measure(
        ids, "candidates", count=F.count("*"), size=estimate_size_bytes(ids)
    )
    candidates = semi_join(
        sieved(texts, ids, id_metrics["count"]),
        with_join_hint(ids, id_metrics["size"]),
        ["id"],
    )
    pack_udf = chunked_udf(texts.sparkSession, _pack_words, "binary")
    packed = candidates.select("id", pack_udf(sanitize_text("text")).alias("words"))
    words, word_metrics = materialize_and_measure(
        packed, "candidate-words", count=F.count("*")
    )
    return (
        words
        if word_metrics["count"] == id_metrics["count"]
        else materialize(words.distinct(), "candidate-words")
    )


def _get_hub_candidates(
    hub_pairs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the hubs and the texts to compare with them: the bucket members that pass the length filter."""
    length_cols = "text.length", "hub.length"
    pairs = hub_pairs.where(
        F.least(*length_cols) >= _min_required_matches(F.greatest(*length_cols), method)
    )

    def select_side(col_name: str) -> DataFrame:
        return pairs.selectExpr(
            "hub.id as meeting", f"{col_name} as text", f"{col_name} as label"
        ).distinct()

    return select_side("hub"), select_side("text")


def _get_unresolved_texts(
    hub_pairs: DataFrame, hub_links: DataFrame, bucket_salting: SaltingPlan
) -> DataFrame:
    """Return the texts in buckets that may contain undiscovered links.

    A text's ``label`` is the first hub it matches, or the text itself if there is none. Its ``family`` is the first
    hub it shares such a bucket with, whether or not they match, and therefore groups similar texts.
    """
    matched = hub_links.groupBy(F.col("a").alias("text")).agg(F.min("b").alias("label"))
    labelled = lookup(hub_pairs, matched.hint("merge"), ["text"]).withColumn(
        "label", F.coalesce("label", "text")
    )
    buckets = labelled.groupBy("bucket").agg(
        (F.min("label.id") != F.max("label.id")).alias("mixed")
    )
    unresolved = bucket_salting.lookup(labelled, buckets.where("mixed"), "inner")
    return unresolved.groupBy("text", "label").agg(F.min("hub")["id"].alias("family"))


def _select_prefix_kmers(
    unresolved: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Select every ``kmer`` that could be the rarest one a text shares with a differently labelled near duplicate.

    ``reach`` is the maximum number of k-mers the pair could then share, and ``needed`` is the minimum required.
    """

    def label_kmers(packed: pa.Array) -> list[np.ndarray]:
        return [
            method.kmers(np.frombuffer(buf, WORD_HASH_DTYPE)).labelled.view(np.int64)
            for buf in packed.to_pylist()
        ]

    keyed_texts = unresolved.withColumn("id", F.col("text.id")).hint("merge")
    kmer_array = chunked_udf(words.sparkSession, label_kmers, "array<long>")("words")
    kmers = words.join(keyed_texts, "id").select(
        "id", F.col("label.id").alias("label"), F.explode(kmer_array).alias("kmer")
    )
    kmer_counts = kmers.groupBy("kmer").agg(
        F.count("*").alias("texts"), (F.min("label") != F.max("label")).alias("mixed")
    )
    repeated_kmers = materialize(kmer_counts.where("texts > 1"), "repeated-kmers")
    kmer_salting = SaltingPlan.measure(repeated_kmers, ["kmer"], weight="texts")
    shared_kmers = kmer_salting.lookup(
        kmers.drop("label"), repeated_kmers.where("mixed").drop("mixed"), "inner"
    )

    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("texts"), "kmer")
    )
    ranked = shared_kmers.withColumn("reach", max_overlap).join(keyed_texts, "id")
    required_overlap = _min_required_matches(F.col("text.length"), method).alias(
        "needed"
    )
    return ranked.select(
        "kmer", "text", "label", "family", "reach", required_overlap
    ).where("reach >= needed")


def _get_prefix_candidates(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each family's members and its probes: texts that share a prefix k-mer with a lower-labelled member."""
    prefix_index = prefixes.groupBy("kmer", F.col("family").alias("meeting")).agg(
        F.min("label").alias("first_label"),
        F.max("reach").alias("best_reach"),
        F.min("needed").alias("least_needed"),
    )
    candidate_filter = (
        "label > first_label and reach >= least_needed and best_reach >= needed"
    )
    probes = (
        prefixes.join(prefix_index.hint("merge"), "kmer")
        .where(candidate_filter)
        .select("meeting", "text", "label")
    )
    return (
        prefixes.select(F.col("family").alias("meeting"), "text", "label").distinct(),
        probes.distinct(),
    )
