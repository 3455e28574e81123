"""Distributed training and scoring for an n-gram language model with Katz backoff (1987).

    P(word | context) = (count - discount(count)) / total(context)    if the n-gram was seen
                      = weight(context) * P(word | shorter context)   otherwise

The model uses Good-Turing discounting. A context's backoff weight is its discounted probability
mass divided by the mass that the shorter context assigns to words unseen after it, so every
distribution sums to exactly 1. If none of a context's counts are discounted, its total is
incremented by one to reserve some mass. All out-of-vocabulary words are treated as a single word
that receives the mass discounted from the unigram counts. No n-grams are pruned.

The tables for each order are partitioned by first word into shards of bounded size, and frequent
words are salted across shards in proportion to their counts. Scoring routes each n-gram to its
shard and backs off to the next lower order if it is not found.
"""

import json
import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm import katz_shards
from subledger.llm.katz_shards import LOOKUPS, Metric, Sharding
from subledger.llm.lexicon import (
    MAX_DISCOUNTED,
    Lexicon,
    count_words,
    good_turing_discounts,
)
from subledger.llm.packets import PACKET_SCHEMA, Routing, map_shards, route_packets
from subledger.operators.skew import lookup_join, salted_join, scan_position
from subledger.session import (
    materialize,
    get_shuffle_partitions,
    override_settings,
    resolve_warehouse_folder,
)
from subledger.sources.folders import Folder

_MANIFEST = "model.json"

# Sentinel for a null document ID inside packets.
_NO_ID = -(1 << 63)

# Shuffle files are no longer needed once their output table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class KatzModel:
    """A model stored as tables: `words`, plus `ngrams` and `contexts` by order and shard."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict | None = None):
        """Load the model that `train` saved to `folder`."""
        self._spark, self.folder = spark, folder
        self._manifest = manifest or json.loads(
            Folder(spark, folder).read_text(_MANIFEST)
        )
        self.lexicon = Lexicon(self._read("words"), self._manifest["frequent_words"])
        num_tasks = self._manifest["tasks"]
        shard_tokens = self._manifest["shard_tokens"]
        shards_per_task = max(
            1, math.ceil(self.lexicon.tokens / (num_tasks * shard_tokens))
        )
        # Give every task the same number of shards, unless the shards would be too small.
        num_shards = min(
            num_tasks * shards_per_task, 16 * self.lexicon.tokens // shard_tokens + 1
        )
        self._routing = Routing(num_shards, self._manifest["fan_out"])
        self._sharding = Sharding(self.lexicon, self._routing)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        shard_tokens: int = 2_500_000,
        frequent_words: int = 1 << 18,
        fan_out: int = 4096,
    ) -> "KatzModel":
        """Count all n-grams up to `order` in all texts and save the model to a new `folder`.

        Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token to each
        text. Null text is treated as empty, and duplicate rows are all counted. A model trained on
        empty input gives every token probability 1. The last three parameters only tune
        performance and do not affect scores.
        """
        spark = docs.sparkSession
        texts = docs.select("text")
        folder = resolve_warehouse_folder(spark, folder)
        params = {
            "shard_tokens": shard_tokens,
            "frequent_words": frequent_words,
            "fan_out": fan_out,
        }
        with override_settings(spark, _SHUFFLE_CLEANUP_CONF):
            count_words(texts).write.parquet(f"{folder}/words")
            model = cls(
                spark,
                folder,
                params | {"tasks": get_shuffle_partitions(spark), "levels": []},
            )
            route_fn = partial(katz_shards.route_rare_words, sharding=model._sharding)
            model._store_counts(
                model._read("words").mapInArrow(route_fn, PACKET_SCHEMA), 1
            )
            for length in range(2, order + 1):
                count_fn = partial(
                    katz_shards.count_ngrams, sharding=model._sharding, order=length
                )
                model._store_counts(texts.mapInArrow(count_fn, PACKET_SCHEMA), length)
                model._store_weights(length)
        Folder(spark, folder).create_text(_MANIFEST, json.dumps(model._manifest))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` and its `score`: the log10 probability of its text and end token.

        Null text is treated as empty. Rows with the same ID, including null, form one document and
        their scores are summed. Other columns are ignored. Empty input returns no rows.
        """
        lexicon = self.lexicon
        order = len(self._manifest["levels"])
        log_prob = Metric(
            ["score"], lambda counts: np.log10(lexicon.probabilities(counts)), np.log10
        )
        return self._sum_over_tokens(docs, order, log_prob)

    def word_scores(self, docs: DataFrame, alpha: float = 0.5) -> DataFrame:
        """Compute a unigram baseline for `score`, using additive smoothing with `alpha`.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `base_score`.
        """
        total = self.lexicon.tokens + alpha * (self.lexicon.distinct + 1)
        baseline = Metric(
            ["n_tokens", "n_known", "base_score"],
            lambda counts: np.stack(
                [counts >= 0, counts > 0, np.log10((counts + alpha) / total)]
            ),
        )
        sums = self._sum_over_tokens(docs, 1, baseline)
        return sums.withColumns(
            {name: F.col(name).cast("long") for name in baseline.names[:2]}
        )

    def score_rows(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, returning the columns of `word_scores` and `score`.

        Rows with null or duplicate IDs are preserved. Their distinct texts are scored using a hash
        as a surrogate key.
        """
        rows = docs.select(F.col("doc_id").cast("long"), "text").fillna("", "text")
        duplicate_ids = rows.groupBy("doc_id").count().where("count > 1")
        rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left", "text")
        is_unique = F.isnotnull("doc_id") & F.isnull("count")
        join_key = F.when(is_unique, F.col("doc_id")).otherwise(
            F.xxhash64("doc_id", "text")
        )
        surrogate_text = F.when(~is_unique, F.col("text"))
        keys = materialize(
            rows.select("doc_id", join_key.alias("key"), surrogate_text.alias("text"))
        )

        surrogate_docs = keys.select("key", "text").dropna().distinct()
        texts = rows.where(is_unique).select("doc_id", "text").union(surrogate_docs)
        scores = self.word_scores(texts).join(self.score(texts), "doc_id")
        scores = scores.withColumnRenamed("doc_id", "key")
        return salted_join(
            keys.drop("text"), scores, ["key"], "inner", scan_position()
        ).drop("key")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.folder}/{table}")

    def _store_counts(self, packets: DataFrame, order: int) -> None:
        """Write one page of counts per shard and record the order's discounts and hot shards."""
        schema = f"{PACKET_SCHEMA}, tokens long, rare array<long>"
        pages = map_shards(
            route_packets(packets, self._routing), katz_shards.merge_counts, schema
        )
        pages.write.parquet(f"{self.folder}/ngrams/order={order}")

        pages = self._read(f"ngrams/order={order}")
        counts_of_counts = pages.select(
            [F.sum(F.col("rare")[r]) for r in range(MAX_DISCOUNTED + 1)]
        ).first()
        # A single hot n-gram cannot be split across shards, so replicate its shard across tasks.
        max_load = 2 * self.lexicon.tokens / self._manifest["tasks"]
        hot_shards = (
            pages.where(F.col("tokens") > max_load).select("shard", "tokens").collect()
        )
        self._manifest["levels"].append(
            {
                "discounts": good_turing_discounts(
                    [count or 0 for count in counts_of_counts]
                ),
                "replicas": [
                    (shard, math.ceil(tokens / max_load))
                    for shard, tokens in hot_shards
                ],
            }
        )

    def _store_weights(self, order: int) -> None:
        """Write the totals and backoff weights of the contexts served by each shard."""
        pages = self._read(f"ngrams/order={order}").select("packet")
        sharding = self._sharding
        discounts = self._manifest["levels"][order - 1]["discounts"]
        context_totals = (
            pages.mapInArrow(
                partial(katz_shards.sum_contexts, discounts=discounts),
                "owner long, first long, total long, spared double",
            )
            .groupBy("owner")
            .agg(F.max("first"), F.sum("total"), F.sum("spared"))
            .toDF("owner", "first", "total", "spared")
        )
        mass_metric = Metric(["covered"], self.lexicon.probabilities)
        request_fn = partial(
            katz_shards.request_suffix_ngrams, sharding=sharding, measure=mass_metric
        )
        covered_mass = self._evaluate(
            pages.mapInArrow(request_fn, PACKET_SCHEMA), order - 1, mass_metric
        )

        pseudocount = (F.col("spared") == 0).cast("long")
        total = F.col("total") + pseudocount
        weight = (F.col("spared") + pseudocount) / total / (1 - F.col("covered"))
        packets = (
            context_totals.join(covered_mass, "owner")
            .select("first", "owner", total.alias("total"), weight.alias("weight"))
            .sortWithinPartitions("owner")
            .mapInArrow(
                partial(katz_shards.route_contexts, sharding=sharding), PACKET_SCHEMA
            )
        )
        contexts = map_shards(
            route_packets(packets, self._routing),
            katz_shards.join_contexts,
            PACKET_SCHEMA,
        )
        contexts.write.parquet(f"{self.folder}/contexts/order={order}")

    def _sum_over_tokens(
        self, docs: DataFrame, order: int, measure: Metric
    ) -> DataFrame:
        texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("owner"), "text")
        request_fn = partial(
            katz_shards.request_text_ngrams, self._sharding, order, measure
        )
        sums = self._evaluate(
            texts.mapInArrow(request_fn, PACKET_SCHEMA), order, measure
        )
        return sums.select(
            F.nullif("owner", F.lit(_NO_ID)).alias("doc_id"), *measure.names
        )

    def _evaluate(self, packets: DataFrame, order: int, measure: Metric) -> DataFrame:
        """Resolve lookups at this order, recursively backing off to lower orders on a miss.

        Returns each `owner` with the sum of `measure` over its lookups.
        """
        packets = route_packets(packets, self._routing)
        if order == 0:
            schema = ", ".join(
                ["owner long", *(f"{name} double" for name in measure.names)]
            )
            return map_shards(
                packets, partial(katz_shards.merge_sums, measure=measure), schema
            )
        level = self._manifest["levels"][order - 1]
        lookup_fn = partial(
            katz_shards.serve_lookups, self._sharding, level["discounts"], measure
        )
        shard_inputs = self._beside_pages(packets, order, level["replicas"])
        return self._evaluate(
            map_shards(shard_inputs, lookup_fn, PACKET_SCHEMA), order - 1, measure
        )

    def _beside_pages(
        self, packets: DataFrame, order: int, hot_shards: list
    ) -> DataFrame:
        """Union packets with this order's pages, giving each hot shard replica its own shard ID."""
        replicas = F.lit(1)
        if hot_shards:
            replica_map = F.create_map(
                *(F.lit(value) for entry in hot_shards for value in entry)
            )
            replicas = F.coalesce(F.try_element_at(replica_map, "shard"), replicas)
        pages = self._read(f"ngrams/order={order}").select(packets.columns)
        if order > 1:
            pages = pages.union(self._read(f"contexts/order={order}"))
        replica_id = F.when(
            F.col("kind") == LOOKUPS, F.pmod(F.hash("packet"), replicas)
        ).otherwise(0)
        rows = packets.withColumn("copy", replica_id).union(
            pages.withColumn("copy", F.explode(F.sequence(F.lit(0), replicas - 1)))
        )
        shard = F.col("shard") + F.col("copy") * (self._routing.shards + 1)
        return rows.withColumn("shard", shard).drop("copy")
