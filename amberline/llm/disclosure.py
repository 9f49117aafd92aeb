"""Find terms that disclose too much about an entity in their document, using only Spark built-ins.

The result is the same as scoring every co-occurring entity-term pair. A directory of n people has
n * n such pairs, so most are pruned before they are generated:

- A term is dropped if it would not exceed the threshold even if it always occurred with the entity.
- Documents with the same rarest entity give a lower bound on a term's co-occurrence count with that
  entity. If the bound already exceeds the threshold, the term is flagged without further counting.
- If a term needs more co-occurrences than it has high-fanout documents, every relevant pair appears
  in one of its other documents. Only those pairs are looked up in the high-fanout ones (prefix
  filtering).

The remaining pairs of a high-fanout document are salted to spread them over many tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    log2,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from amberline.operators.relational import lookup, with_match_flag
from amberline.sources.scratch import materialize

# A set of k documents is high-fanout for a term if each has at least k times this many entities.
# Looking pairs up is then cheaper than generating them. This value does not affect results.
_HIGH_FANOUT_THRESHOLD = 8

_PAIR_KEY = ["entity", "term"]


class DisclosureThreshold(NamedTuple):
    """Maximum fraction of an entity's information a term may disclose, for a given corpus size."""

    max_disclosure: float
    n_documents: int

    def is_exceeded(self, cooccurrences: Column, entity_freq: Column) -> Column:
        """Check the threshold on rows that have `with_term`. Rarer entities exceed it sooner."""
        information = log(lit(self.n_documents) / entity_freq)
        conditional_prob = (cooccurrences + 0.5) / (col("with_term") + 1)
        disclosed_fraction = try_divide(
            log(conditional_prob) + information, information
        )
        return (disclosed_fraction > self.max_disclosure).eqNullSafe(True)


def find_disclosing_terms(
    uses: DataFrame, mentions: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    """Return the sorted `terms` of each `row` that exceed the threshold for one of its entities.

    `uses` holds each `term` of each `row` and its document frequency, `with_term`. `mentions` holds
    each `entity` of each `row` and its document frequency, `with_entity`.
    """
    mentions = materialize(mentions, "mentions")
    uses = _flag_proven_disclosures(
        _filter_candidate_uses(uses, mentions, threshold), threshold
    )
    planned = materialize(_assign_join_strategy(uses, threshold), "planned-terms")
    pairs = materialize(_pairs(planned, mentions, threshold), "entity-term-pairs")
    disclosures = _find_disclosing_occurrences(
        pairs, planned.filter("is_looked_up"), mentions, threshold
    )
    disclosures = disclosures.union(planned.filter("is_proven").select("row", "term"))
    return disclosures.groupBy("row").agg(
        sort_array(collect_set("term")).alias("terms")
    )


def _filter_candidate_uses(
    uses: DataFrame, mentions: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    """Keep the term uses that could exceed the threshold.

    Adds the fanout level `crowding`: the document has about `2 ** crowding` entities.
    """
    doc_stats = mentions.groupBy("row").agg(
        floor(log2(count("*"))).alias("crowding"),
        F.min(struct("with_entity", "entity"))["entity"].alias("rarest"),
        F.min("with_entity").alias("with_rarest"),
        F.max("with_entity").alias("with_commonest"),
    )
    may_exceed = threshold.is_exceeded(
        least("with_commonest", "with_term"), col("with_rarest")
    )
    return materialize(uses.join(doc_stats, "row").filter(may_exceed), "possible-terms")


def _flag_proven_disclosures(
    uses: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    lower_bounds = uses.groupBy("rarest", "term", "with_rarest", "with_term").count()
    proven = lower_bounds.filter(
        threshold.is_exceeded(col("count"), col("with_rarest"))
    )
    flagged = with_match_flag(
        uses, proven.select("rarest", "term"), "is_proven", salted=True
    )
    return materialize(flagged, "proven-terms")


def _assign_join_strategy(uses: DataFrame, threshold: DisclosureThreshold) -> DataFrame:
    """Flag each use as `is_paired` or `is_looked_up`, or neither if its term is proven everywhere.

    Proven uses still contribute to the co-occurrence counts of the others. Window functions run
    over only the few fanout levels of each term.
    """
    fanout_levels = uses.groupBy("term", "with_term", "crowding").agg(
        count("*").alias("uses"),
        F.min(when(~col("is_proven"), col("with_rarest"))).alias("with_rarest_open"),
    )
    term_window = Window.partitionBy("term")
    fanout_window = term_window.orderBy(desc("crowding"))
    cumulative_uses = F.sum("uses").over(fanout_window)
    may_exceed_alone = threshold.is_exceeded(
        cumulative_uses, F.min("with_rarest_open").over(fanout_window)
    )
    prefer_lookup = ~may_exceed_alone & (
        _HIGH_FANOUT_THRESHOLD * cumulative_uses <= F.pow(lit(2), "crowding")
    )
    has_unproven = count("with_rarest_open").over(term_window) > 0
    flags = {
        "is_paired": has_unproven & ~prefer_lookup,
        "is_looked_up": has_unproven & prefer_lookup,
    }
    plan = fanout_levels.withColumns(flags)
    n_looked_up = F.sum(col("uses") * col("is_looked_up").cast("int")).over(term_window)
    plan = plan.select(
        "term", "crowding", "is_paired", "is_looked_up", n_looked_up.alias("unseen")
    )
    return lookup(uses, plan, ["term", "crowding"], salted=True)


def _pairs(
    planned: DataFrame, mentions: DataFrame, threshold: DisclosureThreshold
) -> DataFrame:
    n_salts = ceil(sqrt(F.pow(lit(2), "crowding") / _HIGH_FANOUT_THRESHOLD))
    uses = planned.filter("is_paired").withColumn(
        "salt", pmod(xxhash64("term"), n_salts)
    )
    doc_salts = uses.groupBy("row").agg(collect_set("salt").alias("salt"))
    salted_mentions = mentions.join(doc_salts, "row").withColumn(
        "salt", explode("salt")
    )
    # Both inputs are small relative to the join output, so AQE would coalesce their partitions.
    n_partitions = int(planned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uses, salted_mentions = (
        df.repartition(n_partitions, "row", "salt") for df in (uses, salted_mentions)
    )
    may_exceed = threshold.is_exceeded(
        least("with_entity", "with_term"), col("with_entity")
    )
    pairs = uses.join(salted_mentions, ["row", "salt"]).filter(may_exceed)
    return pairs.select("row", *_PAIR_KEY, "with_entity", "with_term", "unseen")


def _find_disclosing_occurrences(
    pairs: DataFrame,
    lookup_uses: DataFrame,
    mentions: DataFrame,
    threshold: DisclosureThreshold,
) -> DataFrame:
    """Return the `row` and `term` of each occurrence of a pair that exceeds the threshold."""
    group_keys = pairs.columns[1:]
    entity_freq = col("with_entity")
    may_exceed = threshold.is_exceeded(col("count") + col("unseen"), entity_freq)
    candidates = (
        pairs.filter("unseen > 0").groupBy(group_keys).count().filter(may_exceed)
    )
    matched = lookup_uses.select("row", "term").join(candidates, "term")
    matched = matched.join(mentions, ["row", "entity"], "left_semi").select(
        pairs.columns
    )
    pairs = pairs.union(materialize(matched, "looked-up-pairs"))
    disclosing = (
        pairs.groupBy(group_keys)
        .count()
        .filter(threshold.is_exceeded(col("count"), entity_freq))
    )
    return lookup(
        pairs, disclosing.select(_PAIR_KEY), _PAIR_KEY, "left_semi", salted=True
    ).select("row", "term")
